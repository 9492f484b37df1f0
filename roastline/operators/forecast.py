"""Expected daily sales of each item in each store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.session import materialize

MEMORY = 0.97    # how much a day's sales count a day later
HORIZON = 28     # days ahead, and days held back to check


def _expected(daily: DataFrame, first: dt.date, origin: dt.date) -> tuple[DataFrame, DataFrame]:
    """Units a day per store and item, and how each weekday of a store compares, seen from ``origin``.

    Both are means over all days since ``first``, weighted by age. Days without sales count as 0,
    which only shows in the sum of the weights.
    """
    known = daily.where(F.col("sales_date") <= F.lit(origin))
    weight = F.pow(F.lit(MEMORY), F.datediff(F.lit(origin), F.col("sales_date")))
    weights = [0.0] * 7
    for age in range((origin - first).days + 1):
        weights[(origin - dt.timedelta(age)).weekday()] += MEMORY ** age
    level = known.groupBy("location_id", "menu_item_id").agg((F.sum(F.col("units") * weight) / sum(weights)).alias("level"))
    by_day = known.groupBy("location_id", F.weekday("sales_date").alias("weekday")).agg(
        F.sum(F.col("units") * weight).alias("sold"))
    total = by_day.groupBy("location_id").agg((F.sum("sold") / sum(weights)).alias("usual"))
    # A usual day is added, so that few sales don't make a pattern.
    days = F.element_at(F.array(*map(F.lit, weights)), F.col("weekday") + 1)
    factor = F.try_divide((F.col("sold") + F.col("usual")) / (days + 1), F.col("usual"))
    return level, by_day.join(total, "location_id").select("location_id", "weekday", factor.alias("factor"))


def sales_forecast(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units sold and expected per store, item and day: the last four weeks and the next four.

    The last four weeks are expected from the sales before them, so they show how good the
    forecast is; the next four from all sales. A day's expectation is the item's level in the
    store, where recent days count most, times the weekday's factor in that store.
    """
    daily = materialize(
        lines.join(orders.where("order_date IS NOT NULL").select(
            "order_id", F.col("store_location_id").alias("location_id"), F.col("order_date").alias("sales_date")), "order_id")
        .groupBy("location_id", "menu_item_id", "sales_date")
        .agg(F.sum(F.abs("quantity")).cast("decimal(38,2)").alias("units")))
    first, last = daily.agg(F.min("sales_date"), F.max("sales_date")).first()
    first, last = first or dt.date(1970, 1, 1), last or dt.date(1970, 1, 1)
    pairs, parts = daily.select("location_id", "menu_item_id").distinct(), []
    for origin in (last - dt.timedelta(HORIZON), last):
        level, factors = _expected(daily, min(first, origin), origin)
        days = F.explode(F.sequence(F.lit(origin + dt.timedelta(1)), F.lit(origin + dt.timedelta(HORIZON))))
        parts.append(pairs.join(level, ["location_id", "menu_item_id"], "left")
                     .withColumn("sales_date", days).withColumn("weekday", F.weekday("sales_date"))
                     .join(factors, ["location_id", "weekday"], "left"))
    keys = ["location_id", "menu_item_id", "sales_date"]
    expected = F.coalesce(F.col("level") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    units = F.when(F.col("sales_date") <= F.lit(last), F.coalesce("units", F.lit(0)).cast("decimal(38,2)"))
    return parts[0].unionByName(parts[1]).join(daily, keys, "left") \
        .select(*keys, units.alias("units"), expected.alias("forecast"))
