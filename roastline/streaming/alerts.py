"""Alerts for stores that sell less than usual, kept up to date while orders stream in.

The order stream keeps a deduplicated order table in buckets. For each bucket that a batch
changed, its revenue per store and day is stored anew; the alerts follow from the sum over the
buckets, which has a row per store, day and bucket however many orders there are. A late order
therefore changes its own day, and the alerts that this day takes part in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roastline.sources.marts import has_mart, publish_table, read_table
from roastline.streaming.orders import filter_order_stream, replace_partitions, with_bucket_markers

DAYS = 28
ALERTS = "store_revenue_alerts"


def revenue_alerts(revenue: DataFrame) -> DataFrame:
    """Days on which a store has less than half the mean revenue of the 28 days before.

    ``revenue`` holds amounts per ``store_location_id`` and ``order_date``, in one or more rows.
    Days without orders count as 0, and can be alerts, up to the latest day of any store. Half
    of the days before must have revenue.
    """
    daily = revenue.groupBy("store_location_id", "order_date").agg(F.sum("revenue").alias("revenue"))
    last = daily.agg(F.max("order_date")).scalar()
    days = daily.groupBy("store_location_id").agg(F.min("order_date").alias("first")).select(
        "store_location_id", F.explode(F.sequence("first", last)).alias("order_date"))
    before = Window.partitionBy("store_location_id").orderBy("order_date").rowsBetween(-DAYS, -1)
    found = days.join(daily, ["store_location_id", "order_date"], "left") \
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)")) \
        .withColumns({"total": F.sum("revenue").over(before), "active": F.count_if(F.col("revenue") > 0).over(before)})
    return found.where((2 * DAYS * F.col("revenue") < F.col("total")) & (2 * F.col("active") >= DAYS)).select(
        "store_location_id", F.col("order_date").alias("alert_date"), "revenue",
        (F.col("total").cast("double") / DAYS).alias("usual_revenue"))


def stream_revenue_alerts(spark: SparkSession, source_dir: str, folder: str, buckets: int = 16,
                          max_files_per_trigger: int = 1000, max_batches: int | None = None) -> None:
    """Process the orders that have arrived in ``source_dir`` and publish the alerts after each batch.

    Tables and progress are kept in ``folder``; started again, the stream goes on where it stopped.
    """
    orders, revenue = f"{folder}/orders", f"{folder}/revenue"

    def update(touched: list[int]) -> None:
        if not touched:
            return
        changed = spark.read.parquet(orders).where(F.col("_bucket").isin(touched) & F.col("_live")) \
            .where("order_date IS NOT NULL").groupBy("_bucket", "store_location_id", "order_date") \
            .agg(F.sum("total_amount").alias("revenue"))
        replace_partitions(with_bucket_markers(spark, changed, touched), revenue, ["_bucket"])
        publish_table(revenue_alerts(spark.read.parquet(revenue).where("_live")), folder, ALERTS)

    filter_order_stream(spark, source_dir, f"{folder}/landing", orders, f"{folder}/progress", buckets,
                        max_files_per_trigger, max_batches, update)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts as of the last batch."""
    if has_mart(spark, folder, ALERTS):
        return read_table(spark, folder, ALERTS)
    return spark.createDataFrame([], "store_location_id bigint, alert_date date, revenue decimal(38,2), usual_revenue double")
