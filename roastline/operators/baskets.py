"""Which items lead customers to add a further one."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.session import materialize


def order_baskets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The distinct items of each order; orders without lines have no basket."""
    return lines.join(orders.select("order_id"), "order_id", "left_semi") \
        .groupBy("order_id").agg(F.array_sort(F.collect_set("menu_item_id")).alias("items"))


def basket_rules(baskets: DataFrame, share: int = 1000, confidence: int = 10) -> DataFrame:
    """Rules from a set of items, of any size, to one further item.

    A rule's items are together in at least one of ``share`` baskets, and the further item is in
    at least one of ``confidence`` baskets that hold the set. Sets are found by FP-growth, whose
    prefix trees Spark deals out by item. The limits are compared in whole numbers.
    """
    baskets = materialize(baskets.select("items"))
    total = baskets.count()
    if not total:
        least = 1.0
    else:  # half a basket below the limit, so that rounding can't move it
        least = (-(-total // share) - 0.5) / total
    found = FPGrowth(itemsCol="items", minSupport=least).fit(baskets).freqItemsets
    sets = materialize(found.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("own"))
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("a"))
    rules = sets.where(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("consequent")) \
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    sure = F.col("baskets") / F.col("a")
    return rules.join(antecedents, "antecedent").where(F.col("baskets") * confidence >= F.col("a")) \
        .join(single, "consequent").select(
        "antecedent", "consequent", "baskets", sure.alias("confidence"), (sure / (F.col("own") / total)).alias("lift"))
