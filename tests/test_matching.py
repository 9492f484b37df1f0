"""Campaign effects against similar members. All rows are made up."""

import random

from pyspark.sql import functions as F

from roastline.operators import matching
from roastline.plans.inputs import ShopTables
from tests.conftest import data_dir

POOL = "campaign_id bigint, customer_id bigint, exposed boolean, orders bigint, before decimal(38,2), spend decimal(38,2)"


def test_planted_effect_is_found_by_balanced_pairs(spark):
    """Members who order more are reached more often, so the plain means would overstate the effect."""
    from decimal import Decimal

    pick, rows = random.Random(3), []
    for campaign in (1, 2):
        for customer in range(4000):
            orders = int(pick.expovariate(0.15))
            exposed = pick.random() < min(0.4, 0.05 + orders / 50)
            rows.append((campaign, customer, exposed, orders, Decimal(orders * 8), Decimal(orders * 2 + 5 * exposed)))
    pool = spark.createDataFrame(rows, POOL)
    matched = matching.matched_effect(pool).cache()
    assert matched.count() == sum(r[2] for r in rows)
    pairs = matched.where("control_id IS NOT NULL")
    assert pairs.count() >= 0.9 * matched.count()
    assert pairs.select("campaign_id", "control_id").distinct().count() == pairs.count()
    controls = pool.where("NOT exposed").select("campaign_id", F.col("customer_id").alias("control_id"))
    assert pairs.join(controls, ["campaign_id", "control_id"]).count() == pairs.count()
    for row in matching.effect_summary(matched).collect():
        assert abs(row.mean_gain - 5) < 0.3 and row.standard_error < 0.2


def test_matched_groups_of_the_shop_are_alike(spark):
    t = ShopTables(spark, data_dir("sf0.01"))
    pool = matching.campaign_members(t.customers_staged, t.orders_fact, t.exposures_fact, t.campaign_dimension).cache()
    matched = matching.matched_effect(pool)
    sizes = pool.groupBy("campaign_id").agg(F.count_if("exposed").alias("reached"), F.count_if(~F.col("exposed")).alias("others"))
    own = pool.select("campaign_id", "customer_id", "orders", F.col("before").cast("double").alias("before"))
    both = matched.where("control_id IS NOT NULL").select("campaign_id", F.posexplode(
        F.array("control_id", "customer_id")).alias("side", "customer_id")).join(own, ["campaign_id", "customer_id"])

    def apart(c):
        mean = [F.avg(F.when(F.col("side") == k, F.col(c))) for k in (0, 1)]
        return (F.abs(mean[0] - mean[1]) / F.stddev_samp(c)).alias(c)

    checked = both.groupBy("campaign_id").agg(F.sum("side").alias("pairs"), apart("orders"), apart("before")) \
        .join(sizes, "campaign_id").where("reached >= 100 AND others >= 3 * reached").collect()
    assert checked
    for row in checked:
        assert row.pairs >= 0.9 * row.reached and row.orders <= 0.1 and row.before <= 0.1, row


def test_pairing_shuffles_the_members_once(spark, monkeypatch):
    monkeypatch.setattr(matching, "CELL_ROWS", 100)
    pool = spark.createDataFrame([(1, k, k % 4 == 0, 3, None, None) for k in range(1000)], POOL).fillna(0)
    pairs = matching._paired(pool, 0.1)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the members, and the sizes of their cells
    found = pairs.collect()
    assert {r.customer_id for r in found} == set(range(0, 1000, 4))
    assert len({r.control_id for r in found}) == 250 and all(r.control_id % 4 for r in found)
