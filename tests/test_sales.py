"""Basket rules, forecasts, date ranges, returning customers and alerts. All rows are made up."""

import datetime as dt
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from roastline.operators import promotions as P
from roastline.operators.baskets import basket_rules, order_baskets
from roastline.operators.cleaning import dedup_double_submits, dedup_keep_earliest
from roastline.operators.returning import second_order_time
from roastline.operators.staging import stg_orders
from roastline.plans import campaigns, customers, sales
from roastline.plans.inputs import ShopTables
from roastline.sources.raw import read_raw
from roastline.streaming.alerts import read_alerts, revenue_alerts, stream_revenue_alerts
from tests.conftest import data_dir

DAY = dt.date(2024, 1, 1)


def _day(n):
    return DAY + dt.timedelta(n)


def test_rules_match_counting_every_set(spark):
    baskets = [[k % 5, 5 + k % 3, 8 + k % 2] for k in range(60)] + [[1, 2, 3, 4, 5, 6]] * 4 + [[99]]
    held = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    expected = {}
    for items, n in held.items():
        for item in items if len(items) > 1 else ():
            rest = tuple(i for i in items if i != item)
            if 20 * n >= len(baskets) and 2 * n >= held[rest]:
                expected[rest, item] = (n, n / held[rest], n / held[rest] / (held[item,] / len(baskets)))
    table = spark.createDataFrame([(b,) for b in baskets], "items array<bigint>")
    found = {(tuple(r.antecedent), r.consequent): (r.baskets, r.confidence, r.lift)
             for r in basket_rules(table, share=20, confidence=2).collect()}
    assert found.keys() == expected.keys() and any(len(a) == 5 for a, _ in found)
    assert all(abs(x - y) < 1e-9 for key, row in found.items() for x, y in zip(row, expected[key]))
    assert basket_rules(table.limit(0)).collect() == []


def test_baskets_hold_distinct_items_of_known_orders(spark):
    lines = spark.createDataFrame([(1, 7), (1, 7), (1, 3), (2, 7), (9, 7)], "order_id bigint, menu_item_id bigint")
    orders = spark.createDataFrame([(1,), (2,), (3,)], "order_id bigint")
    assert sorted(map(tuple, order_baskets(orders, lines).collect())) == [(1, [3, 7]), (2, [7])]


def test_forecast_beats_last_week_and_looks_at_the_past_only(spark):
    source = data_dir("sf0.01")
    rows = sales.sales_forecast(spark, source).cache()
    assert rows.groupBy("location_id", "menu_item_id").count().where("count <> 56").isEmpty()
    assert rows.where("forecast IS NULL OR forecast < 0").isEmpty()
    last = rows.where("units IS NOT NULL").agg(F.max("sales_date")).first()[0]
    t = ShopTables(spark, source)
    sold = t.order_lines_fact.join(t.orders_fact.select("order_id", "store_location_id", "order_date"), "order_id") \
        .groupBy(F.col("store_location_id").alias("location_id"), "menu_item_id", "order_date") \
        .agg(F.sum(F.abs("quantity")).alias("before")).where(F.col("order_date").between(last - dt.timedelta(34), last - dt.timedelta(28)))
    week = sold.withColumn("sales_date", F.explode(F.sequence(F.date_add("order_date", 7), F.date_add("order_date", 28), F.expr("INTERVAL 7 DAYS"))))
    checked = rows.where("units IS NOT NULL").join(week, ["location_id", "menu_item_id", "sales_date"], "left")
    ours, naive = checked.agg(F.sum((F.col("forecast") - F.col("units")) ** 2),
                              F.sum((F.coalesce("before", F.lit(0)) - F.col("units")) ** 2)).first()
    assert ours < 0.8 * float(naive)


def test_buyers_in_ranges_are_close_to_exact_counts(spark):
    source = data_dir("sf0.01")
    found = customers.buyers_by_date_range(spark, source)
    months = ShopTables(spark, source).orders_fact.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select(
        F.explode(F.array("store_location_id", F.lit(None))).alias("store"), F.date_format("order_date", "yyyy-MM").alias("month"), "customer_id")
    exact = found.join(months, F.col("store_location_id").eqNullSafe(F.col("store")) & F.col("month").between(
        F.col("from_month"), F.col("to_month"))).groupBy("store_location_id", "from_month", "to_month", "buyers") \
        .agg(F.count_distinct("customer_id").alias("exact"))
    error = F.abs(F.col("buyers") / F.col("exact") - 1)
    rows, most, mean = exact.agg(F.count("*"), F.max(error), F.avg(error)).first()
    assert rows == found.count() and most < 0.1 and mean < 0.03


def test_time_to_the_second_order_by_hand(spark):
    rows = [(1, 0, 5), (1, 0, None), (1, 3, None), (2, 0, None), (2, 3, 5), (2, 9, None), (3, 2, None), (4, 10, 5), (None, 1, None)]
    orders = spark.createDataFrame([(c, _day(d), p) for c, d, p in rows] + [(5, None, 1)], "customer_id bigint, order_date date, promo_id bigint")
    found = [tuple(r) for r in second_order_time(orders).orderBy("promoted", "days").collect()]
    assert found == [(False, 3, 2, 1, 0, 0.5), (False, 8, 1, 0, 1, 0.5), (True, 0, 2, 0, 1, 1.0), (True, 3, 1, 1, 0, 0.0)]


def test_promotion_study_repeats_the_single_jobs(spark):
    source = data_dir("sf0.01")
    study = {(r.comparison, r.metric): r for r in campaigns.promo_study(spark, source).collect()}
    tests = campaigns.promo_significance_tests(spark, source).collect()
    spread = {(r.comparison, r.metric): r.equal_variance for r in campaigns.promo_variance_checks(spark, source).collect()}
    normal = {(f"Promo {r.promo_id} vs {P.CONTROL}", r.metric): r.normal for r in campaigns.promo_distribution_checks(spark, source).collect()}
    shares = {f"Promo {r.promo_id} vs {P.CONTROL}": r.repeat_share for r in campaigns.repeat_customer_share(spark, source).collect()}
    assert len(tests) == len(study) > 0
    for row in tests:
        key = row.comparison, row.metric
        assert (study[key].n_test, study[key].significant) == (row.n_test, row.significant)
        assert abs(study[key].p_value - row.p_value) < 1e-9
        assert (study[key].equal_variance, study[key].normal, study[key].repeat_share) == (spread[key], normal[key], shares[row.comparison])


def test_alerts_compare_a_day_with_the_four_weeks_before(spark):
    steady = [(1, _day(n), 10) for n in range(40) if n not in (30, 35)] + [(1, _day(35), 4)]
    young = [(2, _day(n), 10) for n in range(27, 40)]
    revenue = spark.createDataFrame(steady + young, "store_location_id bigint, order_date date, revenue int")
    found = sorted((r.store_location_id, r.alert_date, float(r.revenue), round(r.usual_revenue, 4)) for r in revenue_alerts(revenue).collect())
    early = [(1, _day(n), 10.0, round(10 * n / 28, 4)) for n in range(14, 28) if 560 < 10 * n]
    assert found == early + [(1, _day(30), 0.0, 10.0), (1, _day(35), 4.0, round(270 / 28, 4))]


def test_stream_of_orders_stopped_midway_gives_the_same_alerts(spark, tmp_path):
    raw = read_raw(spark, data_dir("sf0.01"), "shop_orders")
    raw.repartition(4, F.rand(3)).write.parquet(f"{tmp_path}/in")
    stream_revenue_alerts(spark, f"{tmp_path}/in", f"{tmp_path}/out", 4, max_files_per_trigger=1, max_batches=1)
    stream_revenue_alerts(spark, f"{tmp_path}/in", f"{tmp_path}/out", 4, max_files_per_trigger=2)
    clean = dedup_double_submits(dedup_keep_earliest(stg_orders(raw))).where("order_date IS NOT NULL")
    expected = revenue_alerts(clean.withColumnRenamed("total_amount", "revenue"))
    found = read_alerts(spark, f"{tmp_path}/out")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect())) != []
