"""Member history from the loyalty system's repeated snapshots.

The history holds one row per member: every snapshot the member was in, each as it was
delivered last. So a delivery can be merged whenever it arrives, also late, corrected or for
a second time, and the periods follow from the row alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """One row per member with ``seen``: their state in each snapshot, by date, as delivered last."""
    state = F.struct(F.col("SnapshotDate").alias("snapshot_date"), F.col("DeliveredAt").alias("delivered_at"),
                     F.col("SegmentID").alias("segment_id"), F.col("EmailOptIn").alias("email_opt_in"))
    return snapshots.groupBy(F.col("CustomerID").alias("customer_id"), "SnapshotDate") \
        .agg(F.max(state).alias("state")) \
        .groupBy("customer_id").agg(F.sort_array(F.collect_list("state")).alias("seen"))


def merge_history(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The history with the deliveries in ``snapshots``; merging them again changes nothing."""
    new = snapshot_rows(snapshots).withColumnRenamed("seen", "new")
    both = F.array_sort(F.concat(*[F.coalesce(c, F.array()) for c in ("seen", "new")]))
    latest = F.filter("both", lambda s, i: (i == F.size("both") - 1) | (
        F.get("both", i + 1)["snapshot_date"] != s["snapshot_date"]))
    return history.join(new, "customer_id", "full").withColumn("both", both) \
        .select("customer_id", latest.alias("seen"))


def member_periods(history: DataFrame) -> DataFrame:
    """One row per member and period in which neither segment nor consent changed.

    A period starts with the snapshot that first shows its state and ends where the next one
    starts; the last is open. A member who is missing from a snapshot keeps their state.
    """
    starts = F.filter("seen", lambda s, i: (i == 0) | ~(
        s["segment_id"].eqNullSafe(F.get("seen", i - 1)["segment_id"])
        & s["email_opt_in"].eqNullSafe(F.get("seen", i - 1)["email_opt_in"])))
    periods = F.transform("starts", lambda s, i: F.struct(
        s["segment_id"].alias("segment_id"), s["email_opt_in"].alias("email_opt_in"),
        s["snapshot_date"].alias("valid_from"), F.get("starts", i + 1)["snapshot_date"].alias("valid_to")))
    return history.withColumn("starts", starts).select("customer_id", F.inline(periods))
