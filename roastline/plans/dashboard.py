"""The dashboard's refresh: four marts that describe one stored version of the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastline.operators import customers as C
from roastline.operators.promotions import promo_summary
from roastline.plans.customers import rfm_table
from roastline.plans.inputs import ShopTables
from roastline.sources.marts import publish_and_reload


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the order fact, then publish the dashboard's marts from that version.

    Each mart gets a new whole version, so whoever reads an earlier one can finish, and a
    refresh that fails leaves complete marts. Returns each mart's number of rows.
    """
    t = ShopTables(spark, source_dir)
    orders = t.orders_fact = publish_and_reload(spark, t.orders_fact, t.out_root, "fct_orders")
    marts = {
        "mart_rfm": rfm_table(t),
        "mart_ltv": C.customer_ltv(orders),
        "mart_campaign_lift": promo_summary(orders),
        "mart_cohort_retention": C.cohort_matrix(C.cohort_retention(C.cohort_counts(orders))),
    }
    counts = [(name, publish_and_reload(spark, df, t.out_root, name).count()) for name, df in marts.items()]
    return spark.createDataFrame(counts, "mart string, rows bigint")
