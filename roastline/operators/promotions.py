"""Promotion measurement: volume and basket per promotion group, spend around ad
exposures, the customer-grain observations and the statistical tests on them.

Every test reduces its groups to a handful of moments with ordinary aggregations
and evaluates the formulas as column expressions on those small tables; order
statistics (Shapiro-Wilk weights, medians) come from the distributed rank helper.
"""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastline.functions import stats
from roastline.functions.joins import split_by_keys
from roastline.operators.customers import mean_of
from roastline.operators.ranking import sorted_values, value_ranks
from roastline.session import materialize

CONTROL = "No_Promo"
METRICS = ("customer_aov", "customer_basket_size")
DAY = 86400
EPOCH = datetime.datetime(1970, 1, 1)


def promo_group(col: str = "promo_id") -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(CONTROL))


def promo_summary(orders: DataFrame) -> DataFrame:
    """Order volume, mean order value and mean basket size per promotion group."""
    return (orders.groupBy(promo_group().alias("promo_id"))
                  .agg(F.count_distinct("order_id").alias("total_vol"),
                       mean_of("total_amount").alias("aov"),
                       mean_of("total_items_in_basket").alias("basket_density")))


def customer_grain(orders: DataFrame) -> DataFrame:
    """One observation per (promotion group, customer): mean order value and basket."""
    return (orders.filter(F.col("customer_id").isNotNull())
                  .groupBy(promo_group().alias("promo_id"), "customer_id")
                  .agg(mean_of("total_amount").alias("customer_aov"),
                       mean_of("total_items_in_basket").alias("customer_basket_size")))


def repeat_customer_share(orders: DataFrame) -> DataFrame:
    """Share of a group's orders placed by customers with two or more orders in it."""
    per = (orders.groupBy(promo_group().alias("promo_id"), "customer_id")
                 .agg(F.count(F.lit(1)).alias("_n")))
    repeat = F.when(F.col("customer_id").isNotNull() & (F.col("_n") >= 2), F.col("_n")).otherwise(0)
    return (per.groupBy("promo_id")
               .agg(F.sum("_n").alias("orders"), F.sum(repeat).alias("repeat_orders"))
               .withColumn("repeat_share", F.try_divide(F.col("repeat_orders").cast("double"),
                                                        F.col("orders").cast("double"))))


# -- spend around exposures -------------------------------------------------------------

def _daily_spend(orders: DataFrame) -> DataFrame:
    """Orders collapsed to (customer, day): order count, amount sum and amount count."""
    dated = orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()) \
        .select("customer_id", "order_date", "total_amount")
    return (split_by_keys(dated, "customer_id")
                  .groupBy("customer_id", "order_date")
                  .agg(F.count(F.lit(1)).alias("_orders"),
                       F.sum("total_amount").alias("_amount"),
                       F.count("total_amount").alias("_amounts")))


def _lift_from_touches(touches: DataFrame, orders: DataFrame, days: int) -> DataFrame:
    """Spend after and before weighted exposure touches.

    ``touches`` holds (customer_id, _day, _midnight, _w): exposures collapsed to one
    row per customer, calendar day and whether the stamp is exactly midnight, with
    ``_w`` exposures behind it. Orders count at midnight of their date, so a touch
    at 10:00 on day d sees orders of days d+1 .. d+days after it and d-days+1 .. d
    before it; a midnight touch sees d .. d+days after and d-days+1 .. d-1 before.
    The join pairs each touch only with that customer's order days, already
    aggregated, so a customer's cost is bounded by the calendar, not their orders.
    """
    daily = _daily_spend(orders)
    t, o = touches.alias("t"), daily.alias("o")
    gap = F.datediff(F.col("o.order_date"), F.col("t._day"))
    after_lo = F.when(F.col("t._midnight"), F.lit(0)).otherwise(F.lit(1))
    before_hi = F.when(F.col("t._midnight"), F.lit(-1)).otherwise(F.lit(0))
    pairs = t.join(o, (F.col("t.customer_id") == F.col("o.customer_id"))
                   & (gap >= -(days - 1)) & (gap <= days), "inner")
    after = (gap >= after_lo) & (gap <= days)
    before = (gap >= -(days - 1)) & (gap <= before_hi)
    w = F.col("t._w")

    def side(cond: Column, what: str) -> Column:
        return F.sum(F.when(cond, F.col(f"o.{what}") * w))

    per = (pairs.groupBy(F.col("t.customer_id").alias("customer_id"))
                .agg(side(after, "_orders").alias("_n_after"), side(before, "_orders").alias("_n_before"),
                     side(after, "_amount").alias("_after"), side(before, "_amount").alias("_before"),
                     side(after, "_amounts").alias("_k_after"), side(before, "_amounts").alias("_k_before")))
    money = "decimal(38,2)"
    spend_after = F.when(F.col("_k_after") > 0, F.col("_after")).cast(money)
    spend_before = F.when(F.col("_k_before") > 0, F.col("_before")).cast(money)
    return (per.filter((F.col("_n_after") > 0) & (F.col("_n_before") > 0))
               .select("customer_id", spend_after.alias("spend_after_ad"),
                       spend_before.alias("spend_before_ad"),
                       (spend_after - spend_before).cast(money).alias("incremental_lift")))


def _touch_key(ts: Column):
    day = F.to_date(ts)
    return day, (F.col("exposure_date") == day.cast("timestamp_ntz"))


def exposure_lift(orders: DataFrame, exposures: DataFrame, days: int = 30) -> DataFrame:
    """Spend in the ``days`` after each exposure against the ``days`` before it.

    An order counts once per matching exposure, across all campaigns, so repeated
    exposures multiply it. Customers need spend on both sides.
    """
    day, midnight = _touch_key(F.col("exposure_date"))
    touches = (exposures.filter(F.col("customer_id").isNotNull() & F.col("exposure_date").isNotNull())
                        .groupBy("customer_id", day.alias("_day"), midnight.alias("_midnight"))
                        .agg(F.count(F.lit(1)).alias("_w")))
    return _lift_from_touches(touches, orders, days)


def exposure_lift_first_touch(orders: DataFrame, exposures: DataFrame, days: int = 30) -> DataFrame:
    """As ``exposure_lift`` against each customer's earliest exposure only."""
    first = (exposures.filter(F.col("customer_id").isNotNull() & F.col("exposure_date").isNotNull())
                      .groupBy("customer_id").agg(F.min("exposure_date").alias("exposure_date")))
    day, midnight = _touch_key(F.col("exposure_date"))
    touches = first.select("customer_id", day.alias("_day"), midnight.alias("_midnight"),
                           F.lit(1).alias("_w"))
    return _lift_from_touches(touches, orders, days)


# -- statistics -----------------------------------------------------------------------

def metric_values(grain: DataFrame, metrics=METRICS, group: str = "promo_id") -> DataFrame:
    """Long form (group, metric, x) of the customer-grain metrics.

    Missing values stay as NULL, which aggregates ignore, so that a group without any value
    for a metric still has its row in every statistic.
    """
    return grain.unpivot([group], list(metrics), "metric", "x").select(
        group, "metric", F.col("x").cast("double"))


def _moments(values: DataFrame, group: str) -> DataFrame:
    return values.groupBy(group, "metric").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"),
        F.var_samp("x").alias("var"), F.stddev_samp("x").alias("std"))


def distribution_summary(values: DataFrame, group: str = "promo_id") -> DataFrame:
    """n, mean, sample standard deviation and population skewness per group and metric."""
    centred = values.join(values.groupBy(group, "metric").agg(F.avg("x").alias("_mean")),
                          [group, "metric"])
    d = F.col("x") - F.col("_mean")
    agg = centred.groupBy(group, "metric").agg(
        F.count("x").alias("n"), F.first("_mean").alias("mean"), F.stddev_samp("x").alias("std"),
        F.avg(d * d).alias("_m2"), F.avg(d * d * d).alias("_m3"))
    skew = F.when(F.col("_m2") > 0, F.col("_m3") / F.pow(F.col("_m2"), 1.5))
    return agg.select(group, "metric", "n", "mean", "std", skew.alias("skewness"))


# Royston (1995) coefficients for the Shapiro-Wilk weights and p-value.
SW_C1 = [0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_SMALL_GAMMA = [-2.273, 0.459]
SW_SMALL_MEAN = [0.5440, -0.39978, 0.025054, -6.714e-4]
SW_SMALL_SD = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_LARGE_MEAN = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_LARGE_SD = [-0.4803, -0.082676, 0.0030302]


def shapiro_wilk(values: DataFrame, group: str = "promo_id") -> DataFrame:
    """Shapiro-Wilk W and p-value per group and metric (Royston's AS R94).

    The sorted values of each group come from the distributed rank helper; the normal
    scores, their sum of squares and the weighted sum are aggregations. Groups with
    fewer than three values or no spread get NULL.
    """
    keys = [group, "metric"]
    ranked = sorted_values(values, "x", keys, out_col="i")
    sizes = values.groupBy(*keys).agg(F.count("x").alias("n"), F.avg("x").alias("_mean"))
    ranked = materialize(ranked.join(sizes, keys))
    n = F.col("n").cast("double")
    j = F.least(F.col("i"), F.col("n") + 1 - F.col("i"))
    lower = stats.normal_ppf_lower((j.cast("double") - 0.375) / (n + 0.25))
    middle = (F.col("n") % 2 == 1) & (F.col("i") == (F.col("n") + 1) / 2)
    m = F.when(middle, F.lit(0.0)).when(F.col("i") * 2 <= F.col("n"), lower).otherwise(-lower)
    scored = ranked.withColumn("m", m).withColumn("j", j)
    d = F.col("x") - F.col("_mean")
    parts = scored.groupBy(*keys).agg(
        F.first("n").alias("n"), F.sum(F.col("m") * F.col("m")).alias("S"),
        F.max(F.when(F.col("i") == 1, F.col("m"))).alias("m1"),
        F.max(F.when(F.col("i") == 2, F.col("m"))).alias("m2"),
        F.sum(d * d).alias("ssx"))
    u = 1.0 / F.sqrt(F.col("n").cast("double"))
    root_s = F.sqrt(F.col("S"))
    # Every division sits inside a CASE branch that only runs for the sizes it needs.
    a1 = (F.when(F.col("n") == 3, F.lit(math.sqrt(0.5)))
           .when(F.col("n") > 3, -F.col("m1") / root_s + stats.polynomial(SW_C1, u)))
    a2 = F.when(F.col("n") > 5, -F.col("m2") / root_s + stats.polynomial(SW_C2, u))
    fac_big = F.sqrt((F.col("S") - 2 * F.col("m1") ** 2 - 2 * F.col("m2") ** 2)
                     / (1 - 2 * F.col("_a1") ** 2 - 2 * F.col("_a2") ** 2))
    fac_small = F.sqrt((F.col("S") - 2 * F.col("m1") ** 2) / (1 - 2 * F.col("_a1") ** 2))
    coef = (parts.withColumn("_a1", a1).withColumn("_a2", a2)
                 .withColumn("_fac", F.when(F.col("n") > 5, fac_big)
                                      .when(F.col("n") > 3, fac_small)))
    weights = scored.join(coef.select(*keys, "_a1", "_a2", "_fac"), keys)
    mag = (F.when(F.col("j") == 1, F.col("_a1"))
            .when((F.col("j") == 2) & (F.col("n") > 5), F.col("_a2"))
            .when(middle | (F.col("n") < 3), F.lit(0.0))
            .otherwise(-F.col("m_low") / F.col("_fac")))
    sign = F.when(middle, F.lit(0.0)).when(F.col("i") * 2 <= F.col("n"), F.lit(-1.0)).otherwise(F.lit(1.0))
    weighted = (weights.withColumn("m_low", F.when(F.col("i") * 2 <= F.col("n"), F.col("m"))
                                   .otherwise(-F.col("m")))
                       .withColumn("a", F.when(middle, F.lit(0.0)).otherwise(sign * mag)))
    sums = weighted.groupBy(*keys).agg(F.sum(F.col("a") * F.col("x")).alias("sax"),
                                       F.sum(F.col("a") * F.col("a")).alias("ssa"))
    out = parts.join(sums, keys)
    w = (F.col("sax") * F.col("sax")) / (F.col("ssa") * F.col("ssx"))
    w = F.when((F.col("n") >= 3) & (F.col("ssx") > 0) & (F.col("ssa") > 0), F.least(w, F.lit(1.0)))
    out = out.withColumn("W", w)
    nn = F.col("n").cast("double")
    y = F.log(1.0 - F.col("W"))
    gamma = stats.polynomial(SW_SMALL_GAMMA, nn)
    small_y = -F.log(gamma - y)
    small_z = (small_y - stats.polynomial(SW_SMALL_MEAN, nn)) / F.exp(stats.polynomial(SW_SMALL_SD, nn))
    ln = F.log(nn)
    large_z = (y - stats.polynomial(SW_LARGE_MEAN, ln)) / F.exp(stats.polynomial(SW_LARGE_SD, ln))
    p3 = F.greatest(F.lit(0.0), (6.0 / math.pi) * (F.asin(F.sqrt(F.col("W"))) - math.asin(math.sqrt(0.75))))
    p = (F.when(F.col("W").isNull(), F.lit(None).cast("double"))
          .when(F.col("n") == 3, p3)
          .when(F.col("W") >= 1.0, F.lit(1.0))
          .when((F.col("n") <= 11) & (y >= gamma), F.lit(1e-99))
          .when(F.col("n") <= 11, stats.normal_upper_tail(small_z))
          .otherwise(stats.normal_upper_tail(large_z)))
    return out.select(*keys, "n", F.col("W").alias("shapiro_stat"), p.alias("shapiro_p"))


def distribution_checks(grain: DataFrame, metrics=METRICS, group: str = "promo_id") -> DataFrame:
    """Size, mean, spread, skew and Shapiro-Wilk normality per group and metric."""
    values = materialize(metric_values(grain, metrics, group))
    summary = distribution_summary(values, group)
    sw = shapiro_wilk(values.filter(F.col("x").isNotNull()), group).drop("n")
    out = summary.join(sw, [group, "metric"], "left")
    return out.select(group, "metric", "n", "mean", "std", "skewness", "shapiro_stat", "shapiro_p",
                      (F.col("shapiro_p") >= 0.05).alias("normal"))


def _comparison(group_col: Column) -> Column:
    return F.concat(F.lit("Promo "), group_col, F.lit(f" vs {CONTROL}"))


def group_medians(values: DataFrame, group: str = "promo_id") -> DataFrame:
    """Exact median per group and metric, from the counts of distinct values."""
    keys = [group, "metric"]
    sizes = values.groupBy(*keys).agg(F.count("x").alias("_n"))
    low, high = F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2)
    last = F.col("before") + F.col("rows")
    middle = value_ranks(values, "x", keys).join(sizes, keys).filter((F.col("before") < high) & (last >= low))
    return middle.groupBy(*keys).agg(F.avg("x").alias("median"))


def levene_test(grain: DataFrame, control: str = CONTROL, metrics=METRICS,
                group: str = "promo_id") -> DataFrame:
    """Median-centred (Brown-Forsythe) Levene test of each group against the control."""
    keys = [group, "metric"]
    everyone = materialize(metric_values(grain, metrics, group))
    values = everyone.filter(F.col("x").isNotNull())
    z = values.join(group_medians(values, group), keys).withColumn("z", F.abs(F.col("x") - F.col("median")))
    zmean = z.groupBy(*keys).agg(F.count("z").alias("n"), F.avg("z").alias("zbar"))
    ss = (z.join(zmean, keys).groupBy(*keys)
           .agg(F.sum((F.col("z") - F.col("zbar")) ** 2).alias("ss")))
    sizes = everyone.groupBy(*keys).agg(F.count("x").alias("n"))
    per = sizes.join(zmean.drop("n").join(ss, keys), keys, "left")
    test = per.filter(F.col(group) != control).alias("t")
    ctrl = per.filter(F.col(group) == control).alias("c")
    pair = test.join(ctrl, F.col("t.metric") == F.col("c.metric"), "left")
    nt, nc = F.col("t.n").cast("double"), F.col("c.n").cast("double")
    big_n = nt + nc
    grand = (F.col("t.zbar") * nt + F.col("c.zbar") * nc) / big_n
    num = nt * (F.col("t.zbar") - grand) ** 2 + nc * (F.col("c.zbar") - grand) ** 2
    den = F.col("t.ss") + F.col("c.ss")
    stat = F.when((den > 0) & (big_n > 2), (big_n - 2) * num / den)
    pval = stats.f_upper_tail(stat, F.lit(1.0), big_n - 2)
    return pair.select(_comparison(F.col(f"t.{group}")).alias("comparison"),
                       F.col("t.metric").alias("metric"), stat.alias("levene_stat"),
                       pval.alias("levene_p"), (pval >= 0.05).alias("equal_variance"))


def welch_test(grain: DataFrame, control: str = CONTROL, metrics=METRICS, alpha: float = 0.05,
               group: str = "promo_id") -> DataFrame:
    """Welch's unequal-variance t-test and Glass's delta of each group against control."""
    mom = _moments(metric_values(grain, metrics, group), group)
    test = mom.filter(F.col(group) != control).alias("t")
    ctrl = mom.filter(F.col(group) == control).alias("c")
    pair = test.join(ctrl, F.col("t.metric") == F.col("c.metric"), "left")
    diff = F.col("t.mean") - F.col("c.mean")
    t_stat, p = stats.welch(diff, F.col("t.var"), F.col("t.n"), F.col("c.var"), F.col("c.n"))
    glass = F.when(F.col("c.std") > 0, diff / F.col("c.std"))
    return pair.select(_comparison(F.col(f"t.{group}")).alias("comparison"),
                       F.col("t.metric").alias("metric"),
                       F.col("t.n").alias("n_test"), F.col("c.n").alias("n_control"),
                       diff.alias("mean_diff"), t_stat.alias("t_stat"), p.alias("p_value"),
                       glass.alias("glass_delta"), (p < alpha).alias("significant"))


def glass_delta(grain: DataFrame, control: str = CONTROL, metrics=METRICS,
                group: str = "promo_id") -> DataFrame:
    """Mean difference over the control's sample standard deviation."""
    return welch_test(grain, control, metrics, group=group).select("comparison", "metric", "glass_delta")


def promo_study(orders: DataFrame) -> DataFrame:
    """Each promotion's test results next to the checks that say whether to trust them.

    One row per promotion and metric, each against no promotion: Welch's test and Glass's delta,
    whether the promotion's values look normal and vary as much as the control's, and how many of
    its orders come from customers who used it more than once.
    """
    grain = materialize(customer_grain(orders))
    group = _comparison(F.col("promo_id")).alias("comparison")
    shares = repeat_customer_share(orders).select(group, "repeat_share")
    normal = distribution_checks(grain).select(group, "metric", "normal")
    variances = levene_test(grain).select("comparison", "metric", "equal_variance")
    return welch_test(grain).join(shares, "comparison", "left").join(normal, ["comparison", "metric"], "left") \
        .join(variances, ["comparison", "metric"], "left") \
        .select("comparison", "metric", "n_test", "n_control", "repeat_share", "normal", "equal_variance",
                "mean_diff", "p_value", "glass_delta", "significant")


def exposure_sessions(exposures: DataFrame, gap_minutes: int = 30,
                      keys: tuple[str, ...] = ("customer_id", "campaign_id")) -> DataFrame:
    """Exposures grouped into sessions per customer and campaign: a new session starts
    when an exposure comes more than ``gap_minutes`` after the previous one (the rule of
    Spark's ``session_window``, which this gives without sorting a customer's whole log). One row per session with its first and last stamp and
    the number of logged exposures, so repeated log rows count as one touch.

    Exposures are first collapsed into gap-wide time slots per key: two stamps in one
    slot are less than a gap apart and always share a session. The ordered pass then
    runs over slots, whose number per key is bounded by the calendar, not by how many
    exposures one customer has. Rows without a customer or a stamp are left out; a NULL
    campaign is a key of its own.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    ts = F.col("exposure_date")
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts)
    slots = (exposures.filter(F.col("customer_id").isNotNull() & ts.isNotNull())
             .groupBy(*keys, F.floor(micros / gap_us).alias("_slot"))
             .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                  F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*keys).orderBy("_slot")
    prev_last = F.lag("_last").over(w)
    starts = F.when(prev_last.isNull()
                    | (F.col("_first") > prev_last + F.make_dt_interval(mins=F.lit(gap_minutes))),
                    F.lit(1)).otherwise(F.lit(0))
    numbered = (slots.withColumn("_start", starts)
                .withColumn("_session", F.sum("_start").over(
                    w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy(*keys, "_session")
                    .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                         F.sum("_n").alias("exposures"))
                    .select(*keys, "session_start", "session_end", "exposures"))
