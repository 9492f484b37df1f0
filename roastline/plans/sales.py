"""What sells together, and how much will sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastline.operators import baskets, forecast
from roastline.plans.inputs import ShopTables
from roastline.sources.marts import publish_and_reload


def basket_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of items, of any size, that lead customers to add a further one."""
    t = ShopTables(spark, source_dir)
    return baskets.basket_rules(baskets.order_baskets(t.orders_fact, t.order_lines_fact))


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily units per store and item for the next four weeks, checked against the last four."""
    t = ShopTables(spark, source_dir)
    found = forecast.sales_forecast(t.orders_fact, t.order_lines_fact)
    return publish_and_reload(spark, found, t.out_root, "sales_forecast")
