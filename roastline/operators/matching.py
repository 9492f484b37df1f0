"""What a campaign changed, by comparing its members with similar ones it did not reach.

Members are alike if they had ordered about as often, and spent about as much, before the
campaign. Both groups are dealt into cells by these two, and each cell pairs its exposed members
with controls spread evenly over the cell, so no control is used twice and no task compares
everyone with everyone. Who finds nobody in a narrow cell is looked up in wider ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastline.session import materialize

MONEY = "decimal(38,2)"
WIDTHS = (0.1, 0.25, 0.5)  # of the cells, on a logarithmic scale
CELL_ROWS = 50_000


def campaign_members(members: DataFrame, orders: DataFrame, exposures: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each campaign with the members who had joined before it: ``exposed`` or not, their orders and
    spend before it started (``orders``, ``before``), and their spend while it ran (``spend``)."""
    dates = F.broadcast(campaigns.select("campaign_id", "start_date", "end_date"))
    placed = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL") \
        .select("customer_id", "order_date", "total_amount").join(dates, F.col("order_date") <= F.col("end_date"))
    earlier = F.col("order_date") < F.col("start_date")
    sums = placed.groupBy("campaign_id", "customer_id").agg(
        F.count_if(earlier).alias("orders"), F.sum(F.when(earlier, F.col("total_amount"))).alias("before"),
        F.sum(F.when(~earlier, F.col("total_amount"))).alias("spend"))
    reached = exposures.select("campaign_id", "customer_id").distinct().withColumn("exposed", F.lit(True))
    joined = members.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min("join_date").alias("join_date"))
    keys = ["campaign_id", "customer_id"]
    return joined.join(dates, F.col("join_date") < F.col("start_date")).select(*keys) \
        .join(reached, keys, "left").join(sums, keys, "left").select(
        *keys, F.coalesce("exposed", F.lit(False)).alias("exposed"), F.coalesce("orders", F.lit(0)).alias("orders"),
        *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("before", "spend")])


def _cell(width: float) -> Column:
    """Members with about as many orders and about the same spend; none is a cell of its own."""
    return F.struct(*[F.floor(F.log1p(F.col(c).cast("double")) / width).alias(c) for c in ("orders", "before")])


def _paired(pool: DataFrame, width: float) -> DataFrame:
    """``campaign_id, customer_id, control_id, control_spend`` for those who find a control in their cell."""
    cell = pool.withColumn("cell", _cell(width))
    # A cell that many members share, like those without orders, is split. Such cells are few.
    parts = cell.groupBy("campaign_id", "cell").agg(F.ceil(F.count("*") / CELL_ROWS).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("customer_id"), F.coalesce("parts", F.lit(1)))
    cell = cell.join(F.broadcast(parts), ["campaign_id", "cell"], "left").withColumn(
        "cell", F.struct("cell", part.alias("part"))).drop("parts")
    # All that follows stays within a cell, so the members are shuffled once.
    whole, side = (Window.partitionBy("campaign_id", "cell", *more) for more in ([], ["exposed"]))
    ranked = cell.withColumns({"exposed_here": F.count_if("exposed").over(whole), "all": F.count("*").over(whole)}) \
        .withColumn("pairs", F.least("exposed_here", F.col("all") - F.col("exposed_here"))).where("pairs > 0") \
        .withColumns({"at": F.row_number().over(side.orderBy("before", "orders", "customer_id")) - 1,
                      "own": F.count("*").over(side)})
    # The larger side gives its rows at even distances: pair k takes row k * own / pairs.
    ranked = ranked.withColumn("pair", F.expr("(at * pairs + own - 1) div own")) \
        .where("pair < pairs AND (pair * own) div pairs = at")
    exposed = F.col("exposed")
    return ranked.groupBy("campaign_id", "cell", "pair").agg(
        F.max(F.when(exposed, F.col("customer_id"))).alias("customer_id"),
        F.max(F.when(~exposed, F.col("customer_id"))).alias("control_id"),
        F.max(F.when(~exposed, F.col("spend"))).alias("control_spend")).drop("cell", "pair")


def matched_effect(pool: DataFrame) -> DataFrame:
    """Each exposed member with a similar control, NULL if there is none, and what both spent."""
    pool = materialize(pool)
    left, found = pool, None
    for width in WIDTHS:
        pairs = materialize(_paired(left, width))
        found = pairs if found is None else found.unionByName(pairs)
        used = pairs.select("campaign_id", F.explode(F.array("customer_id", "control_id")).alias("customer_id"))
        left = left.join(used, ["campaign_id", "customer_id"], "left_anti")
    return pool.where("exposed").join(found, ["campaign_id", "customer_id"], "left").select(
        "campaign_id", "customer_id", "control_id", "spend", "control_spend")


def effect_summary(matched: DataFrame) -> DataFrame:
    """Per campaign: matched pairs, the mean difference in spend, and its standard error."""
    gain = (F.col("spend") - F.col("control_spend")).cast("double")
    return matched.groupBy("campaign_id").agg(
        F.count("control_id").alias("pairs"), F.avg(gain).alias("mean_gain"),
        (F.stddev_samp(gain) / F.sqrt(F.nullif(F.count(gain), F.lit(0)))).alias("standard_error"))
