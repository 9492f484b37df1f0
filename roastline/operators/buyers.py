"""Distinct buyers for any range of dates, from daily summaries that can be added up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRECISION = 13  # a sketch of 2^13 registers: about 1% error, at most 8 kB


def daily_buyers(orders: DataFrame) -> DataFrame:
    """One sketch of the buyers of each store and day."""
    return orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL") \
        .groupBy("store_location_id", "order_date") \
        .agg(F.hll_sketch_agg("customer_id", F.lit(PRECISION)).alias("buyers"))


def buyers_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Buyers per store, and over all stores (``store_location_id`` NULL), in each range of months.

    ``ranges`` holds ``from_month`` and ``to_month`` (text yyyy-MM, both included). Days are
    added up to months first, so what the ranges repeat is small.
    """
    store = F.explode(F.array(F.col("store_location_id"), F.lit(None)))
    months = summaries.select(store.alias("store_location_id"), F.date_format("order_date", "yyyy-MM").alias("month"), "buyers") \
        .groupBy("store_location_id", "month").agg(F.hll_union_agg("buyers").alias("buyers"))
    inside = F.col("month").between(F.col("from_month"), F.col("to_month"))
    return months.join(F.broadcast(ranges), inside) \
        .groupBy("store_location_id", "from_month", "to_month") \
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))


def month_ranges(summaries: DataFrame) -> DataFrame:
    """Every range between two months that have summaries."""
    months = summaries.select(F.date_format("order_date", "yyyy-MM").alias("month")).distinct()
    ends = months.agg(F.array_sort(F.collect_list("month")).alias("months"))
    return ends.select("months", F.explode("months").alias("from_month")).select(
        "from_month", F.explode(F.filter("months", lambda m: m >= F.col("from_month"))).alias("to_month"))
