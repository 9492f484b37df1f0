"""Attribution, experiment readouts, churn risk and the dashboard refresh on small cases."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from roastline.operators import attribution, churn
from roastline.operators.cleaning import quarantine
from roastline.plans import customers, dashboard
from roastline.session import output_root
from roastline.sources.marts import read_table
from tests.conftest import data_dir

D = dt.date
T = dt.datetime
ORDERS = "order_id bigint, customer_id bigint, order_date date, total_amount decimal(18,2)"
SEEN = "customer_id bigint, campaign_id bigint, exposure_date timestamp_ntz"


def orders_of(spark, rows):
    return spark.createDataFrame([(i, c, d, None if a is None else Decimal(a))
                                  for i, (c, d, a) in enumerate(rows)], ORDERS)


def test_orders_go_to_the_last_campaign_seen(spark):
    orders = orders_of(spark, [
        (1, D(2024, 3, 1), 5),     # seen at midnight of the day: counts
        (1, D(2024, 3, 31), 7),    # thirty days after: still counts
        (1, D(2024, 4, 1), 9),     # too late
        (2, D(2024, 3, 1), 11),    # seen later that day: does not count
        (2, D(2024, 3, 2), 13),    # equal times: the smaller campaign
        (None, D(2024, 3, 2), 17), (1, None, None)])
    seen = spark.createDataFrame([
        (1, 7, T(2024, 2, 20)), (1, 8, T(2024, 3, 1)), (1, 8, T(2024, 3, 1)),
        (2, 9, T(2024, 3, 1, 8)), (2, 7, T(2024, 3, 1, 8))], SEEN)
    names = spark.createDataFrame([(7, "seven"), (8, "eight")], "campaign_id bigint, campaign_name string")
    got = {r[0]: tuple(r[1:]) for r in attribution.last_touch_revenue(orders, seen, names).collect()}
    assert got == {7: ("seven", 2, 1, 1, 13), 8: ("eight", 1, 2, 1, 12), 9: (None, 1, 0, 0, 0),
                   None: (None, 0, 4, 2, 37)}
    empty = attribution.last_touch_revenue(orders.limit(0), seen.limit(0), names).collect()
    assert [tuple(r) for r in empty] == [(None, None, 0, 0, 0, 0)]


def test_experiment_readout_by_hand(spark):
    start = T(2024, 3, 1, 9)
    assigned = spark.createDataFrame([
        (1, 5, "A", start), (2, 5, "A", start), (3, 5, "B", start), (4, 5, "B", start),
        (4, 5, "A", start + dt.timedelta(days=3)),  # assigned again: ignored
        (1, 6, "B", start), (9, 7, "A", start), (8, 7, "A", start), (7, 7, "B", start), (6, 7, "B", start)],
        "customer_id bigint, campaign_id bigint, variant string, assignment_time timestamp_ntz")
    orders = orders_of(spark, [
        (1, D(2024, 3, 1), 4), (1, D(2024, 3, 31), 2), (1, D(2024, 4, 1), 50), (1, D(2024, 2, 29), 50),
        (3, D(2024, 3, 2), 10), (4, D(2024, 3, 9), 14)])
    got = {r.campaign_id: r for r in attribution.experiment_readout(orders, assigned).collect()}
    five = got[5]  # A spends 6 and 0, B spends 10 and 14
    assert (five.n_a, five.n_b, five.mean_a, five.mean_b, five.mean_diff) == (2, 2, 3.0, 12.0, 9.0)
    assert math.isclose(five.t_stat, 9 / math.sqrt(18 / 2 + 8 / 2))
    assert 0.05 < five.p_value < 0.2 and five.significant is False
    assert tuple(got[6])[1:] == (0, 1, None, 6.0, None, None, None, None)
    assert tuple(got[7])[1:] == (2, 2, 0.0, 0.0, 0.0, None, None, None)


def test_quarantine_lists_each_reason(spark):
    tills = spark.createDataFrame(
        [(1, "2024-01-01", 5.0), (1, "2024-01-01", 5.0), (2, "N/A", -3.0), (3, "2024-01-01", None)],
        "OrderID bigint, OrderDate string, TotalAmount double")
    lines = spark.createDataFrame([(3, 1, 10, 2.5), (3, 2, 99, 1.0), (1, 1, 99, 4.0)],
                                  "OrderID bigint, OrderItemID bigint, MenuItemID bigint, LineTotal double")
    found = quarantine(tills, lines, spark.createDataFrame([(10,)], "menu_item_id bigint"),
                       spark.createDataFrame([(2,), (3,)], "order_id bigint"))
    assert {tuple(r) for r in found.collect()} == {
        ("shop_orders", 1, None, "repeated_order_id", 2, 10), ("shop_orders", 2, None, "unreadable_date", 1, -3),
        ("shop_orders", 2, None, "negative_total", 1, -3), ("order_lines", 3, 2, "unknown_item", 1, 1),
        ("order_lines", 1, 1, "unknown_item", 1, 4), ("order_lines", 1, 1, "order_not_in_fact", 1, 4)}


def ranked_right(rows, score):
    """Share of pairs of a returned and a lost customer that the score puts in order."""
    back = [score(r) for r in rows if r.returned]
    gone = [score(r) for r in rows if not r.returned]
    return sum((b > g) + 0.5 * (b == g) for b in back for g in gone) / (len(back) * len(gone))


def test_churn_risk_beats_the_last_order(spark):
    rng = random.Random(3)
    rows = [(c, D(2023, 1, 1) + dt.timedelta(days=day), 1) for c in range(1200)
            for pace in [rng.expovariate(20)] for day in range(400) if rng.random() < pace]
    rows.append((0, D(2024, 2, 4), 1))
    orders = orders_of(spark, rows)
    found = churn.return_probabilities(orders).collect()
    cut = D(2024, 2, 4) - dt.timedelta(days=30)
    last = {}
    for customer, day, _ in rows:
        if day <= cut:
            last[customer] = max(day, last.get(customer, day))
    later = {customer for customer, day, _ in rows if day > cut}
    assert {r.customer_id: r.returned for r in found} == {c: c in later for c in last}
    share = sum(r.returned for r in found) / len(found)
    error = sum((r.return_probability - r.returned) ** 2 for r in found) / len(found)
    assert error < share * (1 - share)
    assert ranked_right(found, lambda r: r.return_probability) >= ranked_right(found, lambda r: last[r.customer_id])

    # Other orders after the cut change what happened, not what was expected.
    fewer = orders.where(f"order_date <= '{cut}' OR order_date = '2024-02-04'")
    again = {r.customer_id: r.return_probability for r in churn.return_probabilities(fewer).collect()}
    assert all(abs(again[r.customer_id] - r.return_probability) < 1e-3 for r in found)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, D(2024, 1, 1), 1), (2, D(2024, 3, 1), 1)]])
def test_churn_risk_without_history(spark, rows):
    found = churn.return_probabilities(orders_of(spark, rows)).collect()
    assert all(0 <= r.return_probability <= 1 for r in found)
    assert [r.customer_id for r in found] == ([1] if len(rows) == 2 else [])


def test_dashboard_marts_equal_their_jobs(spark):
    source = data_dir("sf0.001")
    root = output_root(spark, source)
    counts = {r.mart: r.rows for r in dashboard.dashboard_refresh(spark, source).collect()}
    first = read_table(spark, root, "mart_ltv")
    matrix = read_table(spark, root, "mart_cohort_retention").collect()
    assert len(counts) == 4 and counts["mart_ltv"] == first.count()
    expected = customers.customer_lifetime_value(spark, source)
    assert expected.exceptAll(first).isEmpty() and first.exceptAll(expected).isEmpty()
    customers.cohort_retention(spark, source)
    assert sorted(matrix) == sorted(read_table(spark, root, "mart_cohort_retention").collect())
