"""Data-test jobs: generic and singular checks, the build's report and the
before-and-after cleaning comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.operators import cleaning
from roastline.operators import quality as Q
from roastline.plans.inputs import ShopTables
from roastline.session import materialize
from roastline.sources.marts import publish_and_reload


def unique_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_unique(ShopTables(spark, source_dir).orders_staged, "order_id")


def not_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_not_null(ShopTables(spark, source_dir).orders_fact, "customer_id")


def relationship_check(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return Q.check_relationship(t.orders_fact, "customer_id", t.customer_dimension, "customer_id")


def accepted_values_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_accepted_values(ShopTables(spark, source_dir).menu_dimension, "category",
                                   Q.ACCEPTED_CATEGORIES)


def duplicate_order_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_duplicate_orders(ShopTables(spark, source_dir).orders_staged)


def negative_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals below zero as the till delivered them, before staging clamps them."""
    raw = ShopTables(spark, source_dir).raw("shop_orders")
    typed = raw.select(F.col("OrderID").alias("order_id"), F.col("CustomerID").alias("customer_id"),
                       F.col("TotalAmount").cast("decimal(18,2)").alias("total_amount"))
    return Q.check_non_negative(typed)


def order_date_sanity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_order_dates(ShopTables(spark, source_dir).customer_dimension)


def order_before_join_check(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return Q.check_order_before_join(t.orders_fact, t.customers_staged)


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The build's sixteen data tests on the marts, stored as ``data_quality_report``."""
    t = ShopTables(spark, source_dir)
    t.orders_fact = materialize(t.orders_fact)
    marts = {"fct_orders": t.orders_fact, "dim_customers": t.customer_dimension,
             "dim_menu_items": t.menu_dimension, "fct_experiment_assignments": t.assignments_fact,
             "dim_campaigns": t.campaign_dimension}
    return publish_and_reload(spark, Q.quality_report(spark, marts), t.out_root, "data_quality_report")


def _padded_or_blank(customers: DataFrame) -> DataFrame:
    e = F.col("email")
    trimmed = F.btrim(e, F.lit(" "))
    return customers.filter(e.isNotNull() & ((e != trimmed) | (trimmed == "")))


def cleaning_quality_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many violations each cleaning step removes."""
    t = ShopTables(spark, source_dir)
    raw = t.raw("shop_orders")
    menu = t.menu_staged.select("menu_item_id")
    repeated = Q.check_duplicate_orders
    rules = [
        ("repeated_order_ids", repeated(t.orders_staged), repeated(t.orders_fact)),
        ("negative_totals", raw.filter(F.col("TotalAmount") < 0), t.orders_staged.filter(F.col("total_amount") < 0)),
        ("orphan_lines", t.order_lines_staged.join(menu, "menu_item_id", "left_anti"),
         t.order_lines_fact.join(menu, "menu_item_id", "left_anti")),
        ("unparsed_dates", t.orders_staged.filter(F.col("order_date").isNull()),
         t.orders_fact.filter(F.col("order_date").isNull())),
        ("padded_or_blank_emails", _padded_or_blank(t.customers_staged), _padded_or_blank(t.customers_cleaned)),
    ]
    return Q.cleaning_comparison(rules)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose approved settlement differs from the till total or is missing, and
    payments for unknown orders; each order ID is taken once (its earliest row)."""
    t = ShopTables(spark, source_dir)
    return Q.reconcile_payments(cleaning.dedup_keep_earliest(t.orders_staged), t.payments_staged)


def cleaning_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order and line that cleaning drops or repairs, stored next to the marts."""
    t = ShopTables(spark, source_dir)
    found = cleaning.quarantine(t.raw("shop_orders"), t.raw("order_lines"), t.menu_staged, t.orders_fact)
    return publish_and_reload(spark, found, t.out_root, "cleaning_quarantine")
