"""Staging and mart jobs, and the whole nightly warehouse build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators import menu, quality, staging
from roastline.plans.inputs import ShopTables
from roastline.sources.marts import publish_and_reload, publish_table

# The ten marts of the build: mart name -> ShopTables attribute.
MARTS = (
    ("fct_orders", "orders_fact"),
    ("fct_order_items", "order_lines_fact"),
    ("dim_customers", "customer_dimension"),
    ("dim_menu_items", "menu_dimension"),
    ("fct_campaign_exposures", "exposures_fact"),
    ("fct_experiment_assignments", "assignments_fact"),
    ("fct_daily_weather", "daily_weather_fact"),
    ("dim_campaigns", "campaign_dimension"),
    ("dim_promotions", "promotion_dimension"),
    ("dim_locations", "location_dimension"),
)


def _publish(t: ShopTables, df: DataFrame, name: str) -> DataFrame:
    return publish_and_reload(t.spark, df, t.out_root, name)


# -- staged feeds (returned lazily; staging is a view over the raw feed) -------------

def orders_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopTables(spark, source_dir).orders_staged


def order_lines_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopTables(spark, source_dir).order_lines_staged


def customers_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopTables(spark, source_dir).customers_staged


def payments_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopTables(spark, source_dir).payments_staged


def menu_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopTables(spark, source_dir).menu_staged


def segment_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopTables(spark, source_dir).segments


def order_promotions_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_order_promotions(ShopTables(spark, source_dir).raw("shop_orders"))


def customers_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopTables(spark, source_dir).customers_cleaned


def orders_dedup_earliest(spark: SparkSession, source_dir: str) -> DataFrame:
    from roastline.operators.cleaning import dedup_keep_earliest
    return dedup_keep_earliest(ShopTables(spark, source_dir).orders_staged)


def orders_dedup_double_submits(spark: SparkSession, source_dir: str) -> DataFrame:
    from roastline.operators.marts import deduplicate_orders
    return deduplicate_orders(ShopTables(spark, source_dir).orders_staged, "double_submits")


def inventory_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_inventory(ShopTables(spark, source_dir).raw("inventory"))


def item_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return menu.item_margin(t.orders_fact, t.order_lines_fact, t.menu_staged)


def stock_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reorder list: days that each store's stock lasts at the sales of the last 30 days."""
    t = ShopTables(spark, source_dir)
    stock = staging.stg_inventory(t.raw("inventory"))
    return menu.stock_cover(stock, t.orders_fact, t.order_lines_fact, t.menu_staged)


# -- marts (each publishes its table and returns the stored rows) ----------------------

def orders_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return _publish(t, t.orders_fact, "fct_orders")


def order_lines_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return _publish(t, t.order_lines_fact, "fct_order_items")


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return _publish(t, t.customer_dimension, "dim_customers")


def menu_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return _publish(t, t.menu_dimension, "dim_menu_items")


def exposures_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return _publish(t, t.exposures_fact, "fct_campaign_exposures")


def assignments_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return _publish(t, t.assignments_fact, "fct_experiment_assignments")


def daily_weather_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return _publish(t, t.daily_weather_fact, "fct_daily_weather")


def campaign_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return _publish(t, t.campaign_dimension, "dim_campaigns")


def promotion_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return _publish(t, t.promotion_dimension, "dim_promotions")


def location_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return _publish(t, t.location_dimension, "dim_locations")


# -- the nightly build -------------------------------------------------------------------

def build_warehouse(spark: SparkSession, source_dir: str, out_root: str | None = None,
                    as_of=None) -> DataFrame:
    """Stage every raw feed, clean, write the ten marts, then run the data tests.

    Each mart gets a new whole version, which its readers see once it is complete. Later
    marts use the stored order fact. The data tests run on the versions stored by this
    build, and their report is stored next to them as ``data_quality_report``. Returns one
    row per mart with its stored row count, so a rerun (or a resume after a stop) that
    rebuilds every mart ends identical to a single clean run.
    """
    t = ShopTables(spark, source_dir)
    root = out_root or t.out_root
    stored = {}
    for mart, attr in MARTS:
        stored[mart] = publish_and_reload(spark, getattr(t, attr), root, mart)
        setattr(t, attr, stored[mart])
    counts = [(mart, df.count()) for mart, df in stored.items()]
    report = quality.quality_report(spark, stored, as_of)
    publish_table(report, root, "data_quality_report")
    return spark.createDataFrame(counts, "mart string, rows bigint")


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_warehouse(spark, source_dir)
