"""Marts that are rebuilt while others read them."""

import uuid

import pytest
from pyspark.sql import functions as F

from roastline.session import warehouse_root
from roastline.sources.marts import publish_and_reload, publish_table, read_table


@pytest.fixture
def root(spark):
    return f"{warehouse_root(spark)}/marts-{uuid.uuid4().hex}"


def test_a_reader_keeps_its_version(spark, root):
    old = publish_and_reload(spark, spark.range(5), root, "m")
    current = read_table(spark, root, "m")
    publish_table(spark.range(7), root, "m")
    assert (old.count(), current.count(), read_table(spark, root, "m").count()) == (5, 5, 7)


def test_a_failed_publish_leaves_the_mart(spark, root):
    publish_table(spark.range(5), root, "m")
    with pytest.raises(Exception, match="on purpose"):
        publish_table(spark.range(9, numPartitions=3).select(
            F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("on purpose")))
            .alias("id")), root, "m")
    assert read_table(spark, root, "m").count() == 5


def test_reading_a_mart_that_was_never_published(spark, root):
    with pytest.raises(FileNotFoundError):
        read_table(spark, root, "m")


def test_build_beside_a_mart_job(spark):
    import os
    from concurrent.futures import ThreadPoolExecutor

    from roastline.plans.warehouse import menu_dimension, warehouse_build

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    before = menu_dimension(spark, source)
    with ThreadPoolExecutor(2) as pool:
        build = pool.submit(warehouse_build, spark, source)
        menus = [pool.submit(menu_dimension, spark, source).result().count() for _ in range(3)]
        rows = {r.mart: r.rows for r in build.result().collect()}
    assert len(rows) == 10 and set(menus) == {rows["dim_menu_items"]} == {before.count()}
