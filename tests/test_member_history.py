"""Deliveries of member snapshots give one history, whatever their order. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roastline.operators.history import member_periods
from roastline.plans import members
from roastline.sources.raw import read_raw
from tests.conftest import data_dir

COLUMNS = "CustomerID bigint, SnapshotDate date, DeliveredAt timestamp_ntz, SegmentID bigint, EmailOptIn boolean"
JAN, FEB, MAR, APR = (dt.date(2024, m, 1) for m in (1, 2, 3, 4))


def _at(day, hour=1):
    return dt.datetime.combine(day, dt.time(hour))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


ROWS = [
    (1, JAN, _at(JAN), 1, None), (1, FEB, _at(FEB), 1, None), (1, APR, _at(APR), 1, True),  # missing in March
    (2, JAN, _at(JAN), 2, True), (2, FEB, _at(FEB), 3, True), (2, MAR, _at(MAR), 2, True),
    (2, FEB, _at(MAR, 9), 2, True),                                                        # February is corrected
    (3, MAR, _at(MAR), None, False), (3, MAR, _at(MAR), None, False), (3, FEB, _at(APR), 4, False),  # comes late
]
PERIODS = [(1, 1, None, JAN, APR), (1, 1, True, APR, None), (2, 2, True, JAN, None),
           (3, 4, False, FEB, MAR), (3, None, False, MAR, None)]


@pytest.mark.parametrize("order", [lambda r: r[2], lambda r: (-r[0], r[3] or 0), lambda r: -r[1].month])
def test_any_order_of_merges_gives_the_same_periods(spark, tmp_path, order):
    rows = sorted(ROWS, key=order)
    for part in (rows[:3], rows[3:7], rows[3:7], rows[7:], rows[:2]):  # some are delivered again
        history = members.update_history(spark, spark.createDataFrame(part, COLUMNS), str(tmp_path))
    assert _rows(member_periods(history)) == sorted(PERIODS, key=repr)


def test_feed_that_grows_is_merged_into_the_stored_history(spark, tmp_path):
    folder = f"{tmp_path}/member_snapshots.parquet"
    feed = read_raw(spark, data_dir("sf0.001"), "member_snapshots")
    late = F.col("DeliveredAt") > F.lit("2024-02-15").cast("timestamp_ntz")
    feed.where(~late).write.parquet(folder)
    first = _rows(members.member_history(spark, str(tmp_path)))
    feed.where(late).write.mode("append").parquet(folder)
    second = _rows(members.member_history(spark, str(tmp_path)))
    assert first != second == _rows(members.member_history(spark, data_dir("sf0.001")))
    assert second == _rows(members.member_history(spark, str(tmp_path)))
