"""What campaigns bring in: orders credited to the last campaign seen, and A/B readouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastline.functions import stats

MONEY = "decimal(38,2)"


def last_touch_revenue(orders: DataFrame, exposures: DataFrame, campaigns: DataFrame,
                       days: int = 30) -> DataFrame:
    """Orders and revenue per campaign, each order credited to its customer's last exposure.

    Only exposures of the ``days`` days before the order's date (midnight) count; equal times
    go to the smallest campaign ID. Orders without such an exposure, a customer or a date are
    in the row without a campaign, which is always there.

    Both logs are reduced to one row per customer and day before they meet, so the ordered
    pass over a customer is bounded by the calendar.
    """
    seen = F.col("exposure_date")
    midnight = F.to_date(seen)
    first_day = F.when(seen > midnight.cast("timestamp_ntz"), F.date_add(midnight, 1)).otherwise(midnight)
    touches = exposures.where(F.col("customer_id").isNotNull() & seen.isNotNull()).select(
        "customer_id", first_day.alias("day"),
        F.struct(seen.alias("at"), (-F.col("campaign_id")).alias("rank")).alias("touch"),
        F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("decimal(18,2)").alias("amount"))
    bought = orders.select(
        "customer_id", F.col("order_date").alias("day"),
        F.lit(None).cast(touches.schema["touch"].dataType).alias("touch"),
        F.lit(1).cast("bigint").alias("n"), F.col("total_amount").alias("amount"))
    daily = touches.unionByName(bought).groupBy("customer_id", "day").agg(
        F.max("touch").alias("touch"), F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    so_far = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last("touch", ignorenulls=True).over(so_far)
    until = F.col("last.at") + F.make_dt_interval(days=F.lit(days))
    credited = daily.withColumn("last", last).where("n > 0").withColumn(
        "campaign_id", F.when(F.col("day").cast("timestamp_ntz") <= until, -F.col("last.rank")))
    earned = credited.groupBy("campaign_id", "customer_id") \
        .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")) \
        .groupBy("campaign_id").agg(F.sum("n").alias("orders"), F.count("customer_id").alias("buyers"),
                                    F.sum("amount").cast(MONEY).alias("revenue"))

    reach = exposures.where("campaign_id IS NOT NULL").groupBy("campaign_id").agg(
        F.count_distinct("customer_id").alias("exposed_customers"))
    none = orders.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("campaign_id"),
                                               F.lit(0).cast("bigint").alias("exposed_customers"))
    rows = reach.unionByName(none).alias("r").join(
        earned.alias("e"), F.col("r.campaign_id").eqNullSafe(F.col("e.campaign_id")), "left").select(
        "r.campaign_id", "exposed_customers", "orders", "buyers", "revenue")
    named = rows.join(campaigns.select("campaign_id", "campaign_name"), "campaign_id", "left")
    zero = F.lit(0).cast("bigint")
    return named.select("campaign_id", "campaign_name", "exposed_customers",
                        F.coalesce("orders", zero).alias("orders"), F.coalesce("buyers", zero).alias("buyers"),
                        F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"))


def experiment_readout(orders: DataFrame, assignments: DataFrame, days: int = 30,
                       alpha: float = 0.05) -> DataFrame:
    """Mean spend per assigned customer in each campaign, variant B against A.

    A customer counts once per campaign, from the date and in the variant of the earliest
    assignment. Spend covers that date and the ``days`` days after it; customers who buy
    nothing count with 0. The test is Welch's; it is NULL where a variant has fewer than two
    customers or neither varies.
    """
    first = F.min(F.struct(F.col("assignment_time").isNull().alias("undated"), "assignment_time", "variant"))
    units = assignments.groupBy("campaign_id", "customer_id").agg(first.alias("first")).select(
        "campaign_id", "customer_id", "first.variant", F.to_date("first.assignment_time").alias("start"))
    daily = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL") \
        .groupBy(F.col("customer_id").alias("buyer"), "order_date").agg(F.sum("total_amount").alias("amount"))
    inside = ((F.col("customer_id") == F.col("buyer")) & (F.col("order_date") >= F.col("start"))
              & (F.col("order_date") <= F.date_add("start", days)))
    spend = units.join(daily, inside, "left").groupBy("campaign_id", "customer_id", "variant").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("spend"))

    def of(variant: str):
        return F.when(F.col("variant") == variant, F.col("spend"))

    moments = spend.groupBy("campaign_id").agg(
        F.count(of("A")).alias("n_a"), F.count(of("B")).alias("n_b"),
        F.avg(of("A")).alias("mean_a"), F.avg(of("B")).alias("mean_b"),
        F.var_samp(of("A")).alias("var_a"), F.var_samp(of("B")).alias("var_b"))
    difference = F.col("mean_b") - F.col("mean_a")
    t_stat, p_value = stats.welch(difference, F.col("var_b"), F.col("n_b"), F.col("var_a"), F.col("n_a"))
    return moments.select("campaign_id", "n_a", "n_b", "mean_a", "mean_b", difference.alias("mean_diff"),
                          t_stat.alias("t_stat"), p_value.alias("p_value"),
                          (p_value < alpha).alias("significant"))
