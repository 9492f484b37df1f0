"""Customer analytics jobs: RFM, cohorts, lifetime value and the dashboard cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastline.operators import buyers, churn, returning
from roastline.operators import customers as C
from roastline.plans.inputs import ShopTables
from roastline.session import materialize
from roastline.sources.marts import publish_and_reload, publish_table


def rfm_table(t: ShopTables) -> DataFrame:
    return C.rfm_scores(C.rfm_metrics(t.orders_fact))


def rfm_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and spend per customer, quintile scores and seven segments,
    published as ``mart_rfm``."""
    t = ShopTables(spark, source_dir)
    return publish_and_reload(spark, rfm_table(t), t.out_root, "mart_rfm")


def rfm_segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.rfm_segment_counts(rfm_table(ShopTables(spark, source_dir)))


def rfm_scores_approximate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return C.rfm_scores_approximate(C.rfm_metrics(t.orders_fact))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention by first-purchase month and age; the matrix is published as
    ``mart_cohort_retention``."""
    t = ShopTables(spark, source_dir)
    long = C.cohort_retention(C.cohort_counts(t.orders_fact))
    stored = publish_and_reload(spark, long, t.out_root, "cohort_retention_long")
    publish_table(C.cohort_matrix(stored), t.out_root, "mart_cohort_retention")
    return stored


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer order value, lifespan and frequency, published as ``mart_ltv``."""
    t = ShopTables(spark, source_dir)
    return publish_and_reload(spark, C.customer_ltv(t.orders_fact), t.out_root, "mart_ltv")


def store_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return C.store_ltv(C.customer_ltv(t.orders_fact))


def headline_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return C.headline_kpis(t.orders_fact, C.store_ltv(C.customer_ltv(t.orders_fact)))


def headline_kpis_approximate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return C.headline_kpis(t.orders_fact, C.store_ltv(C.customer_ltv(t.orders_fact)), approximate=True)


def seasonal_buyer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return C.seasonal_buyer_value(t.orders_fact, t.order_lines_fact, t.menu_dimension,
                                  t.customer_dimension)


def weekly_store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's trend line: orders, revenue and buyers per store and ISO week."""
    return C.weekly_store_revenue(ShopTables(spark, source_dir).orders_fact)


def churn_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's chance to order again within 30 days, next to what happened."""
    orders = ShopTables(spark, source_dir).orders_fact
    return churn.return_probabilities(materialize(orders.select("customer_id", "order_date")))


def second_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """How soon new customers order again, won with or without a promotion."""
    return returning.second_order_time(ShopTables(spark, source_dir).orders_fact)


def buyers_by_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers per store and range of months, from the stored ``daily_buyers`` summaries."""
    t = ShopTables(spark, source_dir)
    daily = publish_and_reload(spark, buyers.daily_buyers(t.orders_fact), t.out_root, "daily_buyers")
    return buyers.buyers_in_ranges(daily, buyers.month_ranges(daily))
