"""Only small tables are marked for broadcast, and large ones are split by size."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from roastline.functions.joins import broadcast_if_bounded, split_by_keys, split_by_size
from roastline.operators import behaviour, customers, marts, promotions
from roastline.operators.marts import orders_fact


def _broadcast(df, other):
    plan = other.join(df, "id")._jdf.queryExecution().analyzed().toString()
    return "strategy=broadcast" in plan


def test_size_of_the_files_decides(spark, tmp_path):
    spark.range(2000).withColumn("text", F.sha2(F.col("id").cast("string"), 256)).write.parquet(f"{tmp_path}/table")
    table, other = spark.read.parquet(f"{tmp_path}/table"), spark.range(5)
    assert _broadcast(broadcast_if_bounded(table), other)
    assert not _broadcast(broadcast_if_bounded(table, max_bytes=10_000), other)
    assert table.join(other, "id").count() == 5


def test_the_order_fact_takes_more_tasks_for_larger_tables(spark):
    def partitions(rows):
        table = spark.range(rows).select(F.col("id").alias("order_id"))
        plan = orders_fact(table, table)._jdf.queryExecution().executedPlan().toString()
        return {int(n) for n in re.findall(r"hashpartitioning\(\w+#\d+L, (\d+)\)", plan)}

    few, many = partitions(40_000_000), partitions(160_000_000)
    assert len(few) == len(many) == 1 and abs(max(many) - 4 * max(few)) < 4


def test_the_order_fact_is_the_same_in_many_parts(spark, monkeypatch):
    orders = spark.range(3000).select(F.when(F.col("id") > 9, F.col("id") % 2900).alias("order_id"), F.col("id").alias("x"))
    lines = spark.range(9000).select(F.when(F.col("id") > 9, F.col("id") % 2000).alias("order_id"))
    whole = sorted(map(tuple, orders_fact(orders, lines).collect()), key=str)
    monkeypatch.setattr(marts, "split_by_size", partial(split_by_size, task_bytes=1000))
    parts = orders_fact(orders, lines)
    assert "REPARTITION_BY_NUM" in parts._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, parts.collect()), key=str) == whole


def _shop(spark):
    """Made-up tables of a small shop."""
    def table(rows, **columns):
        return spark.range(rows).select(*[F.expr(x).alias(name) for name, x in columns.items()])

    day = "date_add(DATE'2024-01-01', CAST(id % 60 AS INT))"
    stamp = f"CAST({day} AS TIMESTAMP_NTZ) + INTERVAL 10 HOURS"
    return {
        "orders": table(600, order_id="id", customer_id="nullif(id % 41, 40)", store_location_id="id % 3", order_date=day,
                        order_time="format_string('%02d:15:00', id % 24)", total_amount="CAST(id % 7 AS DECIMAL(18,2))"),
        "lines": table(1500, order_id="id % 600", menu_item_id="id % 5", line_total="CAST(id % 11 AS DECIMAL(18,2))"),
        "menu": table(5, menu_item_id="id", item_name="concat('item ', id)", category="concat('kind ', id % 2)"),
        "members": table(40, customer_id="id", segment_id="3 + id % 2", join_date="DATE'2023-12-20'"),
        "segments": table(2, segment_id="3 + id", segment_name="concat('segment ', id)"),
        "weather": table(180, fact_date=day, location_id="id div 60", weather="if(id % 4 = 0, 'rain', 'sun')"),
        "exposures": table(80, customer_id="id % 40", campaign_id="101 + id % 2", channel="concat('channel ', id % 3)",
                           exposure_date=stamp),
        "assignments": table(50, customer_id="id % 40", campaign_id="101", variant="if(id % 4 < 2, 'A', 'B')",
                             assignment_time=stamp),
        "campaigns": table(2, campaign_id="101 + id", menu_item_id="id"),
    }


@pytest.mark.parametrize("module, job, tables", [
    (customers, "weekly_store_revenue", "orders"),
    (promotions, "exposure_lift_first_touch", "orders exposures"),
    (promotions, "exposure_lift", "orders exposures"),
    (behaviour, "variant_repeat_rate", "assignments members orders"),
    (behaviour, "channel_conversion", "exposures orders"),
    (behaviour, "variant_retention", "assignments orders"),
    (behaviour, "segment_time_pattern", "members segments orders"),
    (behaviour, "first_item_loyalty", "members orders lines menu"),
    (behaviour, "campaign_spillover", "campaigns exposures orders lines"),
    (behaviour, "weather_hour_pattern", "orders members segments weather"),
])
def test_groups_of_many_rows_are_split_by_the_size_of_the_tables(spark, monkeypatch, module, job, tables):
    def rows(df):
        return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in df.collect()), key=str)

    shop = _shop(spark)
    given = [shop[name] for name in tables.split()]
    whole = rows(getattr(module, job)(*given))
    monkeypatch.setattr(module, "split_by_keys", partial(split_by_keys, task_bytes=200))
    parts = getattr(module, job)(*given)
    assert "REPARTITION_BY_NUM" in parts._jdf.queryExecution().executedPlan().toString()
    assert whole and rows(parts) == whole
