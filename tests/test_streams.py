"""Streams and merges end with what a batch job gives, also when stopped on the way."""

import os

import pytest
from pyspark.sql import functions as F

from roastline.operators.cleaning import dedup_double_submits, dedup_keep_earliest
from roastline.operators.marts import order_lines_fact, orders_fact
from roastline.operators.staging import stg_menu_items, stg_offer_exposures, stg_order_items, stg_orders
from roastline.sources.raw import read_raw
from roastline.streaming import orders as order_stream
from roastline.streaming.exposures import land_exposures
from roastline.streaming.incremental import merge_orders_fact_batch, read_orders_fact
from roastline.streaming.orders import filter_order_stream, read_order_table
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _arrivals(table, folder, files):
    table.repartition(files, F.rand(3)).write.parquet(folder)


def test_order_stream_stopped_midway_gives_the_batch_result(spark, tmp_path):
    raw = read_raw(spark, data_dir("sf0.001"), "shop_orders")
    _arrivals(raw, f"{tmp_path}/in", 4)
    args = (spark, f"{tmp_path}/in", f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/progress")
    filter_order_stream(*args, buckets=4, max_files_per_trigger=1, max_batches=1)
    assert len(os.listdir(f"{tmp_path}/progress/commits")) > 0
    filter_order_stream(*args, buckets=4, max_files_per_trigger=2)
    batch = dedup_double_submits(dedup_keep_earliest(stg_orders(raw)))
    assert _rows(read_order_table(spark, f"{tmp_path}/out")) == _rows(
        batch.select(*read_order_table(spark, f"{tmp_path}/out").columns))


def test_order_stream_writes_its_table_once_for_many_files(spark, tmp_path, monkeypatch):
    raw = read_raw(spark, data_dir("sf0.001"), "shop_orders")
    _arrivals(raw, f"{tmp_path}/in", 4)
    landing, out, written = f"{tmp_path}/landing", f"{tmp_path}/out", []
    write = order_stream.replace_partitions

    def break_off_once(df, path, cols):
        written.append(path)
        if written.count(out) == 1 and path == out:
            raise OSError("the first merge breaks off")
        write(df, path, cols)

    monkeypatch.setattr(order_stream, "replace_partitions", break_off_once)
    args = (spark, f"{tmp_path}/in", landing, out, f"{tmp_path}/progress")
    with pytest.raises(OSError):
        filter_order_stream(*args, buckets=4, max_files_per_trigger=1)
    filter_order_stream(*args, buckets=4, max_files_per_trigger=1)  # no new files, but rows to merge
    assert written.count(landing) == 4 and written.count(out) == 2
    found = read_order_table(spark, out)
    assert _rows(found) == _rows(dedup_double_submits(dedup_keep_earliest(stg_orders(raw))).select(*found.columns))


def test_exposure_stream_stopped_midway_lands_each_row_once(spark, tmp_path):
    raw = read_raw(spark, data_dir("sf0.001"), "exposure_log")
    _arrivals(raw, f"{tmp_path}/in", 4)
    args = (spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/progress")
    land_exposures(*args, max_files_per_trigger=1, max_batches=1)
    land_exposures(*args)
    landed = spark.read.parquet(f"{tmp_path}/out")
    assert _rows(landed) == _rows(stg_offer_exposures(raw).select(*landed.columns))


@pytest.fixture
def feeds(spark):
    orders = spark.createDataFrame(
        [(i, i % 7 or None, 1, None, "2024-02-01", "09:00:00", "Card", 5.0) for i in range(1, 101)],
        "OrderID bigint, CustomerID bigint, LocationID bigint, PromoID bigint, OrderDate string, "
        "OrderTime string, PaymentType string, TotalAmount double")
    lines = spark.createDataFrame(
        [(i, i, 1, 2, 2.5, 5.0) for i in range(1, 101)],
        "OrderID bigint, OrderItemID bigint, MenuItemID bigint, Quantity int, PriceEach double, LineTotal double")
    return orders, lines, stg_menu_items(read_raw(spark, data_dir("sf0.001"), "menu"))


def test_merge_rewrites_only_the_buckets_of_its_orders(spark, tmp_path, feeds):
    orders, lines, menu = feeds
    old = F.col("OrderID") <= 95

    def merge(number, some_orders, some_lines):
        merge_orders_fact_batch(spark, str(tmp_path), number, some_orders, some_lines, menu, ids_per_bucket=10)

    def files():
        root = f"{tmp_path}/fct_orders"
        return {d: sorted(os.listdir(f"{root}/{d}")) for d in os.listdir(root) if d.startswith("_bucket=")}

    merge(0, orders.filter(old), lines.filter(old))
    before = files()
    repeated = orders.filter("OrderID = 42")
    new_orders, new_lines = orders.filter(~old).unionByName(repeated), lines.filter(~old)
    for _ in range(2):  # a merge that is run again leaves the same table
        merge(1, new_orders, new_lines)
        after = files()
        assert {d for d in after if after[d] != before.get(d)} == {"_bucket=4", "_bucket=9", "_bucket=10"}
        whole = orders_fact(stg_orders(orders.unionByName(repeated)), order_lines_fact(stg_order_items(lines), menu))
        found = read_orders_fact(spark, str(tmp_path))
        assert _rows(found) == _rows(whole.select(*found.columns))
        assert found.count() == 99 and found.filter("order_id = 42").isEmpty()
