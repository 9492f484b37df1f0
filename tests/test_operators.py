"""Hand-built cases for the operators' edge cases and known statistical answers."""

import datetime as dt
import math
import random
from statistics import mean, variance
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roastline.operators import behaviour as B
from roastline.operators import cleaning, marts, quality, staging
from roastline.operators import customers as C
from roastline.operators import promotions as P
from roastline.sources.schemas import ORDER_LINES, SHOP_ORDERS

D = dt.date


def raw_orders(spark, rows):
    """rows: (OrderID, CustomerID, OrderDate, OrderTime, TotalAmount[, PromoID])"""
    full = [(r[0], r[1], 1, r[5] if len(r) > 5 else None, r[2], r[3], "Card", r[4]) for r in rows]
    return spark.createDataFrame(full, SHOP_ORDERS)


def test_order_dates_and_totals_are_staged(spark):
    df = raw_orders(spark, [(1, 1, "01/05/2024", "08:00:00", -4.5), (2, 1, "1/5/2024", "08:00:00", 0.0),
                            (3, 1, "2024-01-05", "08:00:00", None), (4, 1, "02/30/2024", "08:00:00", 1.0),
                            (5, 1, "junk", "08:00:00", 1.0), (6, 1, " 2024-01-05", "08:00:00", 1.0)])
    got = {r.order_id: r for r in staging.stg_orders(df).collect()}
    assert [got[i].order_date for i in (1, 2, 3)] == [D(2024, 1, 5)] * 3
    assert got[4].order_date is None and got[5].order_date is None and got[6].order_date is None
    assert got[1].total_amount == Decimal("0.00") and got[2].total_amount == Decimal("0.00")
    assert got[3].total_amount is None


def test_dedup_modes(spark):
    df = staging.stg_orders(raw_orders(spark, [(1, 1, "2024-01-05", "09:00:00", 1.0),
                                               (1, 1, "2024-01-05", "08:00:00", 1.0),
                                               (2, 1, "2024-01-05", "08:00:00", 2.0)]))
    assert sorted(r.order_id for r in cleaning.dedup_unique_only(df, ["order_id"]).collect()) == [2]
    earliest = {r.order_id: r.order_time for r in cleaning.dedup_keep_earliest(df).collect()}
    assert earliest == {1: "08:00:00", 2: "08:00:00"}


def test_double_submits_compare_with_the_previous_row(spark):
    # Three otherwise identical orders with new IDs, 3 s and 57 s apart.
    df = staging.stg_orders(raw_orders(spark, [(1, 7, "2024-01-05", "08:00:00", 5.0),
                                               (2, 7, "2024-01-05", "08:00:03", 5.0),
                                               (3, 7, "2024-01-05", "08:01:00", 5.0),
                                               (4, None, "2024-01-05", "08:00:01", 5.0)]))
    kept = sorted(r.order_id for r in cleaning.dedup_double_submits(df).collect())
    assert kept == [1, 3, 4]
    assert cleaning.dedup_keep_earliest(df).count() == 4


def test_email_cleaning_is_idempotent(spark):
    df = spark.createDataFrame([(1, "a@example.com   "), (2, "  "), (3, None), (4, " x y ")],
                               "customer_id long, email string")
    once = cleaning.clean_customers(df)
    assert {r.customer_id: r.email for r in once.collect()} == {1: "a@example.com", 2: None, 3: None, 4: "x y"}
    assert sorted(cleaning.clean_customers(once).collect()) == sorted(once.collect())


def test_order_fact_counts_valid_lines_and_keeps_nulls(spark):
    orders = staging.stg_orders(raw_orders(spark, [(1, 1, "2024-01-05", "08:00:00", 3.0),
                                                   (2, 1, "2024-01-06", "08:00:00", 3.0)]))
    lines = staging.stg_order_items(spark.createDataFrame(
        [(1, 1, 5, 3, 1.0, 3.0), (2, 1, 99999, 1, 3.0, 3.0)], ORDER_LINES))
    menu = spark.createDataFrame([(5, "Latte", "Coffee")], "menu_item_id long, item_name string, category string")
    fact = {r.order_id: r.total_items_in_basket
            for r in marts.orders_fact(orders, marts.order_lines_fact(lines, menu)).collect()}
    assert fact == {1: 1, 2: None}


def test_customer_without_orders_has_null_metrics(spark):
    cust = spark.createDataFrame([(1, 3), (2, 3)], "customer_id long, segment_id long")
    orders = spark.createDataFrame([(10, 1, D(2024, 1, 1), Decimal("2.50"))],
                                   "order_id long, customer_id long, order_date date, total_amount decimal(18,2)")
    got = {r.customer_id: r for r in marts.customer_dimension(cust, orders).collect()}
    assert got[2].first_order is None and got[2].total_orders is None and got[2].total_spend is None
    assert got[1].total_orders == 1


def test_frequency_scores_break_ties_by_customer(spark):
    metrics = spark.createDataFrame([(i, 10, 1, Decimal("1.00")) for i in range(1, 8)],
                                    "customer_id long, recency int, frequency long, monetary decimal(38,2)")
    got = [r.f_score for r in C.rfm_scores(metrics).orderBy("customer_id").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_segment_grid(spark):
    rows = [(r, f) for r in range(1, 6) for f in range(1, 6)]
    df = spark.createDataFrame(rows, "r int, f int")
    got = {(x.r, x.f): x.s for x in df.select("r", "f", C.rfm_segment(F.col("r"), F.col("f")).alias("s")).collect()}
    grid = {5: ["Recent/New", "Recent/New", "Potential Loyalists", "Champion", "VIP"],
            4: ["Recent/New", "Recent/New", "Potential Loyalists", "Champion", "Champion"],
            3: ["Potential Loyalists", "Potential Loyalists", "Potential Loyalists", "Loyal Customers", "Loyal Customers"],
            2: ["Lost", "Lost", "At Risk", "Loyal Customers", "Loyal Customers"],
            1: ["Lost", "Lost", "At Risk", "At Risk", "At Risk"]}
    assert all(got[(r, f)] == grid[r][f - 1] for r, f in rows)


def test_cohort_ages_skip_idle_months(spark):
    orders = spark.createDataFrame([(1, 1, D(2023, 12, 5)), (2, 1, D(2024, 2, 1))],
                                   "order_id long, customer_id long, order_date date")
    long = C.cohort_retention(C.cohort_counts(orders))
    assert sorted((r.cohort_index, r.retention) for r in long.collect()) == [(0, 1.0), (2, 1.0)]
    assert C.cohort_matrix(long).columns == ["cohort_month", "Month_0", "Month_2"]


def test_one_order_customer_ltv(spark):
    orders = spark.createDataFrame([(1, 1, D(2024, 1, 1), Decimal("10.00"))],
                                   "order_id long, customer_id long, order_date date, total_amount decimal(18,2)")
    ltv = C.customer_ltv(orders)
    row = ltv.first()
    assert math.isclose(row.lifespan_months, 1 / 30) and math.isclose(row.monthly_frequency, 30.0)
    assert math.isclose(C.store_ltv(ltv).first().store_ltv, 10.0)


def test_exposure_lift_windows(spark):
    orders = spark.createDataFrame(
        [(i, 1, d, Decimal("1.00")) for i, d in enumerate(
            [D(2024, 1, 31), D(2024, 2, 1), D(2024, 3, 1), D(2024, 3, 31), D(2024, 4, 1)])],
        "order_id long, customer_id long, order_date date, total_amount decimal(18,2)")
    one = spark.createDataFrame([(1, dt.datetime(2024, 3, 1, 10, 0))], "customer_id long, exposure_date timestamp_ntz")
    row = P.exposure_lift(orders, one).first()
    assert (row.spend_after_ad, row.spend_before_ad) == (Decimal("1.00"), Decimal("2.00"))
    twice = one.unionByName(one)
    row = P.exposure_lift(orders, twice).first()
    assert (row.spend_after_ad, row.spend_before_ad) == (Decimal("2.00"), Decimal("4.00"))


def test_welch_known_answer(spark):
    # Moments solved back from a published test: n 452/652, diff 0.452750508016.
    nt, nc, sdt, sdc, diff = 452, 652, 4.838981868378, 4.362453657295, 0.452750508016
    df = spark.createDataFrame([("1", "m", nt, diff, sdt ** 2, sdt), ("No_Promo", "m", nc, 0.0, sdc ** 2, sdc)],
                               "promo_id string, metric string, n long, mean double, var double, std double")
    a, b = sdt ** 2 / nt, sdc ** 2 / nc
    dof = (a + b) ** 2 / (a * a / (nt - 1) + b * b / (nc - 1))
    from roastline.functions import stats
    row = df.select(stats.student_t_two_sided_p(F.lit(diff / math.sqrt(a + b)), F.lit(dof)).alias("p")).first()
    assert math.isclose(diff / math.sqrt(a + b), 1.590867945, rel_tol=1e-8)
    assert math.isclose(row.p, 0.111989047, rel_tol=1e-6)


def test_shapiro_wilk_known_answer(spark):
    xs = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    values = spark.createDataFrame([("g", "m", float(x)) for x in xs], "promo_id string, metric string, x double")
    row = P.shapiro_wilk(values).first()
    assert math.isclose(row.shapiro_stat, 0.788815, abs_tol=2e-5)
    assert math.isclose(row.shapiro_p, 0.006704, abs_tol=2e-5)


def test_moments_and_undefined_values(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 9.0), ("one", 3.0), ("flat", 2.0), ("flat", 2.0), ("flat", 2.0)]
    grain = spark.createDataFrame([(g, i, x, None) for i, (g, x) in enumerate(rows)],
                                  "promo_id string, customer_id long, customer_aov double, customer_basket_size double")
    got = {(r.promo_id, r.metric): r for r in P.distribution_checks(grain).collect()}
    a = got[("a", "customer_aov")]
    assert math.isclose(a.std, 3.559026, rel_tol=1e-6) and math.isclose(a.skewness, 0.768417, rel_tol=1e-5)
    assert got[("one", "customer_aov")].std is None and got[("one", "customer_aov")].shapiro_stat is None
    assert got[("flat", "customer_aov")].skewness is None and got[("flat", "customer_aov")].shapiro_p is None
    nothing = got[("a", "customer_basket_size")]
    assert (nothing.n, nothing.mean, nothing.std, nothing.shapiro_p) == (0, None, None, None)


def test_comparisons_keep_groups_without_values(spark):
    rows = [("No_Promo", i, float(i % 7), 1.0 + i % 3) for i in range(30)]
    rows += [("1", i, float(i % 5) + 1, None) for i in range(20)]
    grain = spark.createDataFrame(rows, "promo_id string, customer_id long, customer_aov double, "
                                        "customer_basket_size double")
    welch = {r.metric: r for r in P.welch_test(grain).collect()}
    assert (welch["customer_basket_size"].n_test, welch["customer_basket_size"].n_control) == (0, 30)
    assert welch["customer_basket_size"].t_stat is None and welch["customer_basket_size"].glass_delta is None
    one, two = [x for g, _, x, _ in rows if g == "1"], [x for g, _, x, _ in rows if g != "1"]
    a, b = variance(one) / 20, variance(two) / 30
    assert math.isclose(welch["customer_aov"].t_stat, (mean(one) - mean(two)) / math.sqrt(a + b))
    levene = {r.metric: r for r in P.levene_test(grain).collect()}
    assert levene["customer_basket_size"].levene_p is None and levene["customer_aov"].levene_p is not None


def test_medians_of_tied_values(spark):
    rows = [("odd", x) for x in (1.0, 2.0, 2.0)] + [("even", x) for x in (1.0, 1.0, 4.0, 9.0)]
    rows += [("tied", x) for x in (0.0, 3.0, 3.0, 3.0)] + [("one", 7.0)]
    values = spark.createDataFrame([(g, "m", x) for g, x in rows], "promo_id string, metric string, x double")
    assert {r.promo_id: r.median for r in P.group_medians(values).collect()} == {
        "odd": 2.0, "even": 2.5, "tied": 3.0, "one": 7.0}


def test_onboarding_bucket_ends(spark):
    cust = spark.createDataFrame([(1, D(2024, 1, 1))], "customer_id long, join_date date")
    gaps = [-1, 0, 7, 8, 14, 15, 30, 31]
    orders = spark.createDataFrame([(i, 1, D(2024, 1, 1) + dt.timedelta(days=g), Decimal("1.00"))
                                    for i, g in enumerate(gaps)],
                                   "order_id long, customer_id long, order_date date, total_amount decimal(18,2)")
    got = {r.bucket: r.orders for r in B.onboarding_frequency(cust, orders).collect()}
    assert got == {"0–7 days": 2, "8–14 days": 2, "15–30 days": 2}


def test_earliest_hour_over_all_orders(spark):
    cust = spark.createDataFrame([(1, 3)], "customer_id long, segment_id long")
    orders = spark.createDataFrame([(1, 1, "15:00:00"), (2, 1, "07:00:00")],
                                   "order_id long, customer_id long, order_time string")
    assert B.hour_loyalty(cust, orders).first().hour_of_day == 7


def test_repeated_item_pairs_once(spark):
    orders = spark.createDataFrame([(1, 1)], "order_id long, customer_id long")
    cust = spark.createDataFrame([(1, 3)], "customer_id long, segment_id long")
    segs = spark.createDataFrame([(3, "Loyal")], "segment_id long, segment_name string")
    lines = spark.createDataFrame([(1, 1), (1, 1), (1, 2)], "order_id long, menu_item_id long")
    menu = spark.createDataFrame([(1, "A"), (2, "B")], "menu_item_id long, item_name string")
    rows = B.basket_pairs(orders, cust, segs, lines, menu).collect()
    assert [(r.item_a_id, r.item_b_id, r.cooccurring_orders) for r in rows] == [(1, 2, 1)]


def test_order_before_join_is_reported_only_by_its_own_check(spark):
    cust = spark.createDataFrame([(1, D(2024, 2, 1))], "customer_id long, join_date date")
    orders = spark.createDataFrame([(1, 1, D(2024, 1, 20), Decimal("1.00"))],
                                   "order_id long, customer_id long, order_date date, total_amount decimal(18,2)")
    dim = marts.customer_dimension(cust, orders)
    assert quality.check_order_dates(dim, as_of="2025-01-01").count() == 0
    assert quality.check_order_before_join(orders, cust).count() == 1
