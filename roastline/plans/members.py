"""Member history: what each member's segment and e-mail consent were at any past date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators.history import member_periods, merge_history, snapshot_rows
from roastline.plans.inputs import ShopTables
from roastline.sources.marts import has_mart, publish_and_reload, read_table


def update_history(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Merge deliveries into the stored history ``member_snapshots_seen`` and return its new version.

    The version appears once it is complete, so a merge that stops leaves the history as it
    was and can be run again.
    """
    if not has_mart(spark, root, "member_snapshots_seen"):
        return publish_and_reload(spark, snapshot_rows(snapshots), root, "member_snapshots_seen")
    stored = read_table(spark, root, "member_snapshots_seen")
    return publish_and_reload(spark, merge_history(stored, snapshots), root, "member_snapshots_seen")


def member_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored history up to date with the snapshot feed, then publish its periods.

    Only deliveries that the history lacks, or that have grown since, are merged.
    """
    t = ShopTables(spark, source_dir)
    feed = t.raw("member_snapshots")
    arrived = feed.groupBy("DeliveredAt").agg(F.count(F.lit(1)).alias("rows"))
    if has_mart(spark, t.out_root, "member_deliveries"):
        merged = read_table(spark, t.out_root, "member_deliveries")
        feed = feed.join(F.broadcast(arrived.join(merged, ["DeliveredAt", "rows"], "left_anti")), "DeliveredAt", "left_semi")
    history = update_history(spark, feed, t.out_root)
    publish_and_reload(spark, arrived, t.out_root, "member_deliveries")
    return publish_and_reload(spark, member_periods(history), t.out_root, "member_history")
