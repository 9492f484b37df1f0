"""Stream till orders through staging and deduplication into the order table.

Repeats and double submits may arrive long after the order they copy, and a late
arrival can change which row represents an order ID or remove a row emitted
earlier. Each micro-batch is therefore appended to a landing table, and the output
is recomputed for the customer buckets that new rows touch only. A run of the stream that
catches up over many micro-batches recomputes them once, after the last one.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators.cleaning import dedup_double_submits, dedup_keep_earliest
from roastline.operators.staging import stg_orders
from roastline.sources.marts import has_mart, publish_table, read_table
from roastline.sources.schemas import SHOP_ORDERS

ORDER_COLS = ["order_id", "customer_id", "store_location_id", "promo_id", "order_date",
              "order_time", "payment_type_lower", "total_amount"]


def _bucket(buckets: int):
    """Bucket of the customer. Guest orders match no other order, so they spread by order ID."""
    guest = F.when(F.col("customer_id").isNull(), F.col("order_id"))
    return F.pmod(F.xxhash64(F.col("customer_id"), guest), F.lit(buckets)).cast("int")


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df``, replacing only those partitions of the table that it has rows for.

    Rows of a partition are brought together first, so that it gets few files; Spark splits
    those that are too large for one task.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def with_bucket_markers(spark: SparkSession, rows: DataFrame, touched: list[int]) -> DataFrame:
    """Add one marker row (``_live`` false) per touched bucket.

    Dynamic partition overwrite only replaces partitions that receive rows, so a
    bucket whose recomputation is empty still needs a row to be cleared.
    """
    marks = spark.createDataFrame([(int(b),) for b in touched], "_bucket int")
    blank = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns if c != "_bucket"]
    return (rows.withColumn("_live", F.lit(True))
                .unionByName(marks.select(*blank, "_bucket").withColumn("_live", F.lit(False))))


def land_order_batch(batch: DataFrame, batch_id: int, landing: str, buckets: int = 16) -> None:
    """Add a batch of staged orders to the landing table; landing it again replaces its own files."""
    staged = batch.select(*ORDER_COLS).withColumn("_bucket", _bucket(buckets)) \
                  .withColumn("_batch", F.lit(int(batch_id)))
    replace_partitions(staged, landing, ["_bucket", "_batch"])


def merge_landed_orders(spark: SparkSession, first_batch: int, landing: str, output: str,
                        buckets: int = 16, within_s: int = 5) -> list[int]:
    """Bring the deduplicated order table up to date with the batches landed from ``first_batch`` on.

    1. The buckets touched are those holding any landed row of the new rows' order IDs.
    2. For those buckets: the earliest row per order ID over every landed row of
       the bucket's order IDs, then the double-submit filter, replacing the buckets.

    Returns the changed buckets.
    """
    landed = spark.read.parquet(landing)
    new = landed.filter(F.col("_batch") >= first_batch)
    filled = {r[0] for r in landed.select("_bucket").distinct().collect()}
    touched = {r[0] for r in new.select("_bucket").distinct().collect()}
    if not touched:
        return []
    if touched != filled:  # copies of the new orders may name other customers
        ids = new.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
        touched |= {r[0] for r in landed.join(ids, "order_id", "left_semi").select("_bucket").distinct().collect()}
    candidates = landed
    if touched != filled:
        bucket_ids = landed.filter(F.col("_bucket").isin(list(touched))).select("order_id") \
            .filter(F.col("order_id").isNotNull()).distinct()
        candidates = landed.join(bucket_ids, "order_id", "left_semi")
    earliest = dedup_keep_earliest(candidates.select(*ORDER_COLS)).withColumn("_bucket", _bucket(buckets)) \
        .filter(F.col("_bucket").isin(list(touched)))
    kept = dedup_double_submits(earliest.drop("_bucket"), within_s=within_s) \
        .withColumn("_bucket", _bucket(buckets))
    replace_partitions(with_bucket_markers(spark, kept, sorted(touched)), output, ["_bucket"])
    return sorted(touched)


def merge_order_batch(spark: SparkSession, batch: DataFrame, batch_id: int, landing: str,
                      output: str, buckets: int = 16, within_s: int = 5) -> list[int]:
    """Fold one batch of staged orders into the deduplicated order table; returns the changed buckets."""
    land_order_batch(batch, batch_id, landing, buckets)
    return merge_landed_orders(spark, batch_id, landing, output, buckets, within_s)


def filter_order_stream(spark: SparkSession, source_dir: str, landing: str, output: str,
                        checkpoint_dir: str, buckets: int = 16, max_files_per_trigger: int = 1000,
                        max_batches: int | None = None,
                        after_merge: Callable[[list[int]], None] | None = None) -> None:
    """Run the order stream until all available files are processed (or ``max_batches``).

    The order table is brought up to date when the run ends, so its cost does not depend on how
    many batches the files make. A run that breaks off before leaves this to the next one.

    With ``after_merge`` the table follows each batch. The function gets the buckets that a batch
    changed. It runs again with the batch if the stream is stopped in between.
    """
    raw = (spark.readStream.schema(SHOP_ORDERS).option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(source_dir))
    staged = stg_orders(raw)

    landed: list[int] = []

    def process(batch_df: DataFrame, batch_id: int) -> None:
        if after_merge is None:
            land_order_batch(batch_df, batch_id, landing, buckets)
            landed.append(batch_id)
        else:
            after_merge(merge_order_batch(spark, batch_df, batch_id, landing, output, buckets))

    query = (staged.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
                   .trigger(availableNow=True).start())
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and len(query.recentProgress) < max_batches:
            time.sleep(0.2)
        query.stop()
    if after_merge is None and (landed or max_batches is None):
        _merge_pending(spark, landed, landing, output, buckets)


def _merge_pending(spark: SparkSession, landed: list[int], landing: str, output: str, buckets: int) -> None:
    """Merge all batches since the last merge, which a small table beside the output records."""
    state = f"{output.rstrip('/')}-state"
    merged = read_table(spark, state, "merged").first()[0] if has_mart(spark, state, "merged") else -1
    last = max(landed, default=None)
    if last is None:
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing)
        if not root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(root):
            return
        last = spark.read.parquet(landing).agg(F.max("_batch")).first()[0]
    if last is not None and last > merged:
        merge_landed_orders(spark, merged + 1, landing, output, buckets)
        publish_table(spark.range(1).select(F.lit(last).alias("batch")), state, "merged")


def read_order_table(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).filter(F.col("_live")).select(*ORDER_COLS)
