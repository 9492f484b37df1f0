"""How soon new customers come back, with those who still may."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def second_order_time(orders: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the time to the second order, by whether the first had a promotion.

    A customer returns on their next later order date; further orders on the first date don't
    count. Who has not returned by the latest order date is censored there. One row per group
    and number of days after which anyone returns or is censored.
    """
    dated = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    last = dated.agg(F.max("order_date")).scalar()
    days = dated.groupBy("customer_id", "order_date").agg(F.max(F.col("promo_id").isNotNull()).alias("promoted"))
    # Only a customer's first two dates matter; Spark drops the others before it shuffles.
    visit = F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date"))
    customers = days.withColumn("visit", visit).where("visit <= 2").groupBy("customer_id").agg(
        F.min("order_date").alias("first"), F.max(F.when(F.col("visit") == 2, F.col("order_date"))).alias("second"),
        F.max(F.when(F.col("visit") == 1, F.col("promoted"))).alias("promoted"))
    counts = customers.groupBy("promoted", F.datediff(F.coalesce("second", last), "first").alias("days")).agg(
        F.count("second").alias("returned"), F.count_if(F.col("second").isNull()).alias("censored"))
    group = Window.partitionBy("promoted")
    later = group.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = group.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("at_risk", F.sum(F.col("returned") + F.col("censored")).over(later)) \
        .withColumn("not_returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)) \
        .select("promoted", "days", "at_risk", "returned", "censored", "not_returned")
