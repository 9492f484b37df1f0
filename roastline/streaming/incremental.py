"""Maintain the order fact by merging batches of orders and lines.

Orders and lines are landed per batch in buckets of neighbouring order IDs, so every row
that decides an order's fact row (all copies of its ID, all its lines) lives in one
bucket. A merge recomputes the buckets its batch touches and replaces just those
with dynamic partition overwrite: inserts, updates (new lines) and deletes (an ID
repeated later) all fall out of the recomputation, and re-running a merge gives
the same table.

Tills number their orders upwards, so a day's batch touches the newest buckets and the
few that late rows belong to, however large the table has become.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators.marts import order_lines_fact, orders_fact
from roastline.operators.staging import stg_order_items, stg_orders
from roastline.streaming.orders import replace_partitions, with_bucket_markers


IDS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 10_000  # ID ranges beyond share buckets, so stray IDs can't add folders without end


def _bucket(ids_per_bucket: int):
    part = F.pmod(F.floor(F.col("order_id") / ids_per_bucket), F.lit(MAX_BUCKETS))
    return F.coalesce(part, F.lit(0)).cast("int")


def merge_orders_fact_batch(spark: SparkSession, store: str, batch_id: int, raw_orders: DataFrame,
                            raw_lines: DataFrame, menu: DataFrame, ids_per_bucket: int = IDS_PER_BUCKET) -> None:
    """Merge one batch of raw orders and raw lines into ``<store>/fct_orders``."""
    orders = stg_orders(raw_orders).withColumn("_bucket", _bucket(ids_per_bucket)).withColumn("_batch", F.lit(batch_id))
    lines = stg_order_items(raw_lines).withColumn("_bucket", _bucket(ids_per_bucket)).withColumn("_batch", F.lit(batch_id))
    replace_partitions(orders, f"{store}/landing_orders", ["_bucket", "_batch"])
    replace_partitions(lines, f"{store}/landing_lines", ["_bucket", "_batch"])
    touched = sorted({r[0] for r in orders.select("_bucket").union(lines.select("_bucket")).distinct().collect()})
    if not touched:
        return
    landed_orders = spark.read.parquet(f"{store}/landing_orders").filter(F.col("_bucket").isin(touched))
    landed_lines = spark.read.parquet(f"{store}/landing_lines").filter(F.col("_bucket").isin(touched))
    staged_orders = landed_orders.drop("_bucket", "_batch")
    staged_lines = landed_lines.drop("_bucket", "_batch")
    fact = orders_fact(staged_orders, order_lines_fact(staged_lines, menu))
    fact = with_bucket_markers(spark, fact.withColumn("_bucket", _bucket(ids_per_bucket)), touched)
    replace_partitions(fact, f"{store}/fct_orders", ["_bucket"])


def read_orders_fact(spark: SparkSession, store: str) -> DataFrame:
    cols = ["order_id", "customer_id", "store_location_id", "promo_id", "order_date", "order_time",
            "payment_type_lower", "total_amount", "total_items_in_basket"]
    return spark.read.parquet(f"{store}/fct_orders").filter(F.col("_live")).select(*cols)
