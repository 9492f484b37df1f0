"""Hand-built cases for exposure sessions, weekly store revenue and payment reconciliation."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from roastline.operators import customers as C
from roastline.operators import promotions as P
from roastline.operators import quality

T = dt.datetime
EXPOSURES = "exposure_id bigint, customer_id bigint, campaign_id bigint, channel string, exposure_date timestamp_ntz"


def sessions_by_builtin(df, gap_minutes=30):
    """The same sessions through Spark's own session_window, the brute-force answer.
    session_window drops rows whose other grouping key is NULL, so those are left out."""
    w = F.session_window(F.col("exposure_date").cast("timestamp"), f"{gap_minutes} minutes")
    return sorted(
        (r.customer_id, r.campaign_id, r.s, r.e, r.n)
        for r in df.filter(F.col("customer_id").isNotNull() & F.col("exposure_date").isNotNull()
                           & F.col("campaign_id").isNotNull())
                   .groupBy("customer_id", "campaign_id", w)
                   .agg(F.min("exposure_date").alias("s"), F.max("exposure_date").alias("e"),
                        F.count(F.lit(1)).alias("n")).collect())


def sessions(df, gap_minutes=30):
    return sorted(((r.customer_id, r.campaign_id, r.session_start, r.session_end, r.exposures)
                   for r in P.exposure_sessions(df, gap_minutes).collect()),
                  key=lambda g: (g[0], -1 if g[1] is None else g[1], g[2]))


def test_session_gap_edges(spark):
    base = T(2024, 3, 1, 9, 0)
    rows = [
        # exactly 30 minutes apart: one session; one second more: a new one
        (1, 1, 101, "app", base), (2, 1, 101, "app", base + dt.timedelta(minutes=30)),
        (5, 1, 101, "app", base + dt.timedelta(minutes=60, seconds=1)),
        # one second under 30 minutes, across a slot edge: one session
        (3, 2, 101, "app", T(2024, 3, 1, 9, 29, 59)), (4, 2, 101, "app", T(2024, 3, 1, 9, 59, 58)),
        # a chain of 20-minute steps spanning many slots stays one session
        *[(10 + i, 3, 102, "email", base + dt.timedelta(minutes=20 * i)) for i in range(12)],
        # the same stamp logged three times, and the same customer in another campaign
        (30, 4, 101, "app", base), (31, 4, 101, "app", base), (32, 4, 101, "app", base),
        (33, 4, 103, "app", base),
        # no customer or no stamp: left out; a NULL campaign is its own key
        (40, None, 101, "app", base), (41, 5, 101, "app", None), (42, 5, None, "app", base),
    ]
    df = spark.createDataFrame(rows, EXPOSURES)
    got = sessions(df)
    assert [g for g in got if g[1] is not None] == sessions_by_builtin(df)
    late = base + dt.timedelta(minutes=60, seconds=1)
    assert [g for g in got if g[0] == 1] == [(1, 101, base, base + dt.timedelta(minutes=30), 2),
                                           (1, 101, late, late, 1)]
    assert [g[4] for g in got if g[0] == 3] == [12]
    assert (4, 101, base, base, 3) in got and (5, None, base, base, 1) in got


def test_sessions_match_builtin_on_random_stamps(spark):
    rng = random.Random(7)
    start = T(2024, 1, 1)
    rows = [(i, rng.randint(1, 6), rng.choice([101, 102]), "app",
             start + dt.timedelta(seconds=rng.randint(0, 3 * 86400))) for i in range(600)]
    df = spark.createDataFrame(rows, EXPOSURES)
    for gap in (5, 30, 90):
        assert sessions(df, gap) == sessions_by_builtin(df, gap)


def test_weekly_store_revenue_uses_iso_weeks(spark):
    rows = [(1, 10, 1, dt.date(2024, 12, 30), Decimal("5.00")),   # ISO week 1 of 2025
            (2, 11, 1, dt.date(2025, 1, 5), Decimal("7.00")),     # Sunday, same week
            (3, 10, 1, dt.date(2021, 1, 3), Decimal("1.00")),     # ISO week 53 of 2020
            (4, None, None, dt.date(2024, 12, 31), None),          # no buyer, no store, no total
            (5, 10, 1, None, Decimal("9.00"))]                     # no date: left out
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, store_location_id bigint, "
                                     "order_date date, total_amount decimal(18,2)")
    got = {(r.store_location_id, r.week_start): r for r in C.weekly_store_revenue(df).collect()}
    a = got[(1, dt.date(2024, 12, 30))]
    assert (a.iso_year, a.iso_week, a.orders, a.revenue, a.buyers) == (2025, 1, 2, Decimal("12.00"), 2)
    b = got[(1, dt.date(2020, 12, 28))]
    assert (b.iso_year, b.iso_week, b.orders, b.buyers) == (2020, 53, 1, 1)
    c = got[(None, dt.date(2024, 12, 30))]
    assert (c.orders, c.revenue, c.buyers) == (1, None, 0)
    assert len(got) == 3


def test_payment_reconciliation_cases(spark):
    orders = spark.createDataFrame(
        [(1, 1, dt.date(2024, 1, 1), Decimal("10.00")), (2, 1, dt.date(2024, 1, 1), Decimal("10.00")),
         (3, 1, dt.date(2024, 1, 1), Decimal("10.00")), (4, 1, dt.date(2024, 1, 1), Decimal("0.00")),
         (5, 1, dt.date(2024, 1, 1), Decimal("10.00")), (6, 1, dt.date(2024, 1, 1), None),
         (7, 1, dt.date(2024, 1, 1), Decimal("10.00"))],
        "order_id bigint, store_location_id bigint, order_date date, total_amount decimal(18,2)")
    # Made-up settlement rows for the test.
    payments = spark.createDataFrame(
        [(1, "a", "card", 10.0, "Approved"),                                 # matches
         (2, "b", "card", 10.0, "Declined"), (2, "c", "card", 10.0, "APPROVED"),  # retry: matches
         (3, "d", "card", 10.0, "Declined"),                                 # never approved
         (4, "e", "card", 4.5, "Approved"),                                  # clamped till total
         (5, "f", "card", None, "Approved"),                                 # amount missing
         (6, "g", "card", 3.0, "Approved"),                                  # till total missing
         (8, "h", "app", 2.0, "Approved"),                                   # unknown order
         (None, "i", "app", 2.0, "Approved")],                               # no order ID: left out
        "order_id bigint, transaction_ref string, payment_method string, amount double, "
        "payment_status string")
    got = {r.order_id: r for r in quality.reconcile_payments(orders, payments).collect()}
    assert {k: r.issue for k, r in got.items()} == {
        3: "no_approved_payment", 4: "amount_mismatch", 5: "amount_mismatch", 6: "amount_mismatch",
        7: "no_approved_payment", 8: "payment_without_order"}
    assert (got[7].payment_attempts, got[7].approved_payments) == (0, 0)
    assert got[4].approved_amount == Decimal("4.50") and got[8].store_location_id is None


def test_item_margin_by_hand(spark):
    from decimal import Decimal as Dec

    from roastline.operators.menu import item_margin

    orders = spark.sql("SELECT * FROM VALUES (1L, DATE'2024-01-05'), (2L, DATE'2024-02-01'), (3L, NULL) "
                       "AS t(order_id, order_date)")
    lines = spark.sql("SELECT * FROM VALUES (1L, 7L, 2.00BD, 9.00BD), (1L, 7L, -1.00BD, 4.50BD), "
                      "(2L, 7L, 1.00BD, 0.00BD), (3L, 8L, 3.00BD, 6.00BD), (9L, 7L, 5.00BD, 5.00BD) "
                      "AS t(order_id, menu_item_id, quantity, line_total)")
    menu = spark.sql("SELECT * FROM VALUES (7L, 'Mocha', 'Coffee', 1.25BD), (8L, 'Scone', 'Bakery', NULL) "
                     "AS t(menu_item_id, item_name, category, cost)")
    rows = {(r.menu_item_id, r.month): tuple(r)[4:] for r in item_margin(orders, lines, menu).collect()}
    assert rows == {(7, "2024-01"): (Dec("3.00"), Dec("13.50"), Dec("3.75"), Dec("9.75"), 9.75 / 13.5),
                    (7, "2024-02"): (Dec("1.00"), Dec("0.00"), Dec("1.25"), Dec("-1.25"), None),
                    (8, None): (Dec("3.00"), Dec("6.00"), None, None, None)}
