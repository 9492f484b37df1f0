"""Customer analytics on the order fact: RFM scores and segments, monthly cohorts,
lifetime value and the dashboard's headline figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastline.functions.joins import split_by_keys
from roastline.operators.ranking import count_smaller, quantile_bin, row_positions
from roastline.session import materialize

MONEY_SUM = "decimal(38,2)"


def mean_of(c: str | Column) -> Column:
    """Mean as a double, NULLs skipped, NULL when nothing is left.

    Sums money exactly as decimals and divides once, rather than averaging with
    Spark's decimal ``avg`` (which rounds to six places).
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def _buyers(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("customer_id").isNotNull())


# -- RFM ------------------------------------------------------------------------------

SEGMENT_RULES = (
    # (name, condition on r and f), first match wins; anything else is Potential Loyalists.
    ("VIP", lambda r, f: (r == 5) & (f == 5)),
    ("Champion", lambda r, f: (r >= 4) & (f >= 4)),
    ("Recent/New", lambda r, f: (r >= 4) & (f <= 2)),
    ("Loyal Customers", lambda r, f: r.isin(2, 3) & (f >= 4)),
    ("At Risk", lambda r, f: (r <= 2) & (f >= 3)),
    ("Lost", lambda r, f: (r <= 2) & (f <= 2)),
)
OTHER_SEGMENT = "Potential Loyalists"


def rfm_metrics(orders: DataFrame) -> DataFrame:
    """Recency, frequency and spend per customer of an order fact (one row per order).

    The snapshot is the latest order date plus one day, taken as a scalar subquery.
    """
    snapshot = orders.agg(F.date_add(F.max("order_date"), 1)).scalar()
    per = (_buyers(orders).groupBy("customer_id")
           .agg(F.max("order_date").alias("_last"),
                F.count("order_id").alias("frequency"),
                F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("monetary")))
    return per.select("customer_id",
                      F.datediff(snapshot, F.col("_last")).alias("recency"),
                      "frequency", "monetary")


def rfm_segment(r: Column, f: Column) -> Column:
    expr = None
    for name, rule in SEGMENT_RULES:
        expr = F.when(rule(r, f), F.lit(name)) if expr is None else expr.when(rule(r, f), F.lit(name))
    return F.when(r.isNull() | f.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(F.lit(OTHER_SEGMENT)))


def _finish_rfm(scored: DataFrame) -> DataFrame:
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_score"),
        rfm_segment(r, f).alias("segment"))


def _with_f_scores(scored: DataFrame, metrics: DataFrame, bins: int) -> DataFrame:
    """Add ``f_score``, ranked on the stored ``metrics`` so that the other scores aren't repeated."""
    customers = metrics.agg(F.count("frequency")).scalar()
    ranked = row_positions(metrics.select("frequency", "customer_id"), ["frequency", "customer_id"])
    return scored.join(ranked.select(
        "customer_id", quantile_bin(F.col("position"), customers, bins).alias("f_score")), "customer_id")


def rfm_scores(metrics: DataFrame, bins: int = 5) -> DataFrame:
    """Exact quintile scores and the seven segments.

    R and M cut the values (ties share a score, R reversed); F cuts the rank by
    (frequency, customer_id), so equal frequencies can score differently. Ranks are
    computed with the distributed rank helper, never a one-partition window.
    """
    metrics = materialize(metrics)
    n_r = metrics.agg(F.count("recency")).scalar()
    n_m = metrics.agg(F.count("monetary")).scalar()
    out = count_smaller(metrics, "recency", out_col="_r_lt")
    out = count_smaller(out, "monetary", out_col="_m_lt")
    out = (out.withColumn("r_score", (bins + 1) - quantile_bin(F.col("_r_lt") + 1, n_r, bins))
              .withColumn("m_score", quantile_bin(F.col("_m_lt") + 1, n_m, bins))
              .drop("_r_lt", "_m_lt"))
    return _finish_rfm(_with_f_scores(out, metrics, bins))


def rfm_scores_approximate(metrics: DataFrame, bins: int = 5, accuracy: int = 100_000) -> DataFrame:
    """As ``rfm_scores``, but R and M are cut at approximate quantiles.

    One pass computes the inner cut points with ``percentile_approx``; a value's bin
    is one plus the number of cuts below it. Scores can move by one only for values
    whose rank lies within the sketch's error of a quintile boundary.
    """
    metrics = materialize(metrics)
    fractions = [i / bins for i in range(1, bins)]
    cuts = metrics.agg(
        F.percentile_approx("recency", fractions, accuracy).alias("r"),
        F.percentile_approx(F.col("monetary").cast("double"), fractions, accuracy).alias("m"))
    row = cuts.first()  # 2 x (bins - 1) cut points
    r_cuts = F.array(*[F.lit(v) for v in row["r"]]) if row["r"] else F.array().cast("array<int>")
    m_cuts = F.array(*[F.lit(float(v)) for v in row["m"]]) if row["m"] else F.array().cast("array<double>")

    def cut_bin(x: Column, edges: Column) -> Column:
        return F.when(x.isNotNull(), F.size(F.filter(edges, lambda e: e < x)) + 1)

    out = (metrics.withColumn("r_score", (bins + 1) - cut_bin(F.col("recency"), r_cuts))
                  .withColumn("m_score", cut_bin(F.col("monetary").cast("double"), m_cuts)))
    return _finish_rfm(_with_f_scores(out, metrics, bins))


def rfm_segment_counts(rfm: DataFrame) -> DataFrame:
    return (rfm.filter(F.col("segment").isNotNull())
               .groupBy("segment").agg(F.count(F.lit(1)).alias("customers")))


# -- Cohorts --------------------------------------------------------------------------

def cohort_counts(orders: DataFrame) -> DataFrame:
    """Distinct active customers per first-purchase month and month of age.

    Orders collapse to distinct (customer, month) first, so a customer's history is
    bounded by the calendar before anything is grouped per customer.
    """
    active = (orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
                    .select("customer_id", F.trunc("order_date", "month").alias("_month"))
                    .select("customer_id", "_month").distinct())
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    aged = active.withColumn("_cohort", first)
    index = ((F.year("_month") - F.year("_cohort")) * 12 + F.month("_month") - F.month("_cohort"))
    return (aged.groupBy("_cohort", index.cast("int").alias("cohort_index"))
                .agg(F.count(F.lit(1)).alias("customers"))
                .select(F.date_format("_cohort", "yyyy-MM").alias("cohort_month"),
                        "cohort_index", "customers"))


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Retention fraction of each (cohort, age): customers over the cohort's size."""
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", F.try_divide(F.col("customers").cast("double"),
                                                       size.cast("double")))


def cohort_matrix(retention: DataFrame, max_index: int | None = None) -> DataFrame:
    """One row per cohort, one ``Month_<i>`` column per observed age (NULL when idle)."""
    src = retention if max_index is None else retention.filter(F.col("cohort_index") <= max_index)
    wide = src.groupBy("cohort_month").pivot("cohort_index").agg(F.first("retention"))
    ages = sorted(int(c) for c in wide.columns if c != "cohort_month")
    return wide.select("cohort_month", *[F.col(str(i)).alias(f"Month_{i}") for i in ages])


# -- Lifetime value -------------------------------------------------------------------

def customer_ltv(orders: DataFrame) -> DataFrame:
    per = (_buyers(orders).groupBy("customer_id")
           .agg(mean_of("total_amount").alias("aov"),
                F.max("order_date").alias("last_order"),
                F.min("order_date").alias("first_order"),
                F.count("order_id").alias("total_orders"),
                F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue")))
    days = F.datediff("last_order", "first_order")
    months = (days + 1).cast("double") / 30.0
    return per.select("customer_id", "aov", "last_order", "first_order", "total_orders",
                      "total_revenue", days.alias("lifespan_days"), months.alias("lifespan_months"),
                      F.try_divide(F.col("total_orders").cast("double"), months).alias("monthly_frequency"))


def store_ltv(ltv: DataFrame) -> DataFrame:
    """Product of the unweighted customer means of order value, frequency and lifespan."""
    means = ltv.agg(F.avg("aov").alias("average_aov"),
                    F.avg("monthly_frequency").alias("average_monthly_freq"),
                    F.avg("lifespan_months").alias("average_lifespan_months"))
    return means.withColumn("store_ltv", F.col("average_aov") * F.col("average_monthly_freq")
                            * F.col("average_lifespan_months"))


def headline_kpis(orders: DataFrame, store: DataFrame, approximate: bool = False) -> DataFrame:
    """Buyers, orders, average order value and store lifetime value in one row."""
    buyers = (F.approx_count_distinct("customer_id", 0.005) if approximate
              else F.count_distinct("customer_id"))
    return (orders.agg(buyers.cast("bigint").alias("customers"),
                       F.count(F.lit(1)).alias("orders"),
                       mean_of("total_amount").alias("aov"))
                  .withColumn("store_ltv", store.select("store_ltv").scalar()))


def seasonal_buyer_value(orders: DataFrame, lines: DataFrame, menu_dim: DataFrame,
                         customer_dim: DataFrame) -> DataFrame:
    """Lifetime orders and spend of seasonal-item buyers against everyone else."""
    seasonal_items = menu_dim.filter(F.col("is_seasonal")).select("menu_item_id")
    seasonal_orders = (lines.join(seasonal_items, "menu_item_id", "left_semi")
                            .select("order_id").distinct())
    buyers = (orders.filter(F.col("customer_id").isNotNull())
                    .join(seasonal_orders, "order_id", "left_semi")
                    .groupBy("customer_id").agg(F.lit(True).alias("_seasonal")))
    bucket = F.when(F.col("_seasonal"), F.lit("Seasonal Buyer")).otherwise(F.lit("Baseline Buyer"))
    return (customer_dim.join(buyers, "customer_id", "left")
                        .groupBy(bucket.alias("bucket"))
                        .agg(mean_of("total_orders").alias("average_orders"),
                             mean_of("total_spend").alias("average_spend")))


def weekly_store_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue and distinct buyers per store and ISO week (weeks start on Monday).

    Orders without a date are left out; a NULL store is its own group. The single
    distinct count is planned by Spark as a two-level aggregation (store, week, buyer
    first), whose first level is split by the size of the tables.
    """
    day = F.col("order_date")
    placed = orders.filter(day.isNotNull()).select(
        "store_location_id", F.date_trunc("week", day).cast("date").alias("week_start"), "customer_id", "total_amount")
    return (split_by_keys(placed, "store_location_id", "week_start", "customer_id")
                  .groupBy("store_location_id", "week_start")
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.sum("total_amount").alias("revenue"),
                       F.count_distinct("customer_id").alias("buyers"))
                  .select("store_location_id", "week_start",
                          # The ISO year is the year of the week's Thursday.
                          F.year(F.date_add("week_start", 3)).alias("iso_year"),
                          F.weekofyear("week_start").alias("iso_week"),
                          "orders", "revenue", "buyers"))
