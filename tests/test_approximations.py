"""Approximate RFM cuts stay within their promise; Levene's statistic matches brute force."""

import math
import statistics

from pyspark.sql import functions as F

from roastline.operators import customers as C
from roastline.operators import promotions as P
from roastline.plans.inputs import ShopTables
from tests.conftest import data_dir


def test_approximate_scores_differ_only_near_quintile_edges(spark):
    metrics = C.rfm_metrics(ShopTables(spark, data_dir("sf0.01")).orders_fact)
    exact = {r.customer_id: r for r in C.rfm_scores(metrics).collect()}
    approx = {r.customer_id: r for r in C.rfm_scores_approximate(metrics).collect()}
    assert exact.keys() == approx.keys()
    rec = sorted(r.recency for r in exact.values() if r.recency is not None)
    mon = sorted(float(r.monetary) for r in exact.values())

    def share(values, v):
        import bisect
        return bisect.bisect_left(values, v) / len(values)

    for cid, e in exact.items():
        a = approx[cid]
        assert (a.frequency, a.f_score) == (e.frequency, e.f_score)
        for score, values, v in (("r_score", rec, e.recency), ("m_score", mon, float(e.monetary))):
            ev, av = getattr(e, score), getattr(a, score)
            if v is None:
                assert ev is None and av is None
                continue
            assert 1 <= av <= 5 and abs(ev - av) <= 1
            if ev != av:
                s = share(values, v)
                assert min(abs(s - b) for b in (0.2, 0.4, 0.6, 0.8)) <= 0.01, (cid, score, s)
    by_recency = sorted((r.recency, r.r_score) for r in approx.values() if r.recency is not None)
    assert all(a[1] >= b[1] for a, b in zip(by_recency, by_recency[1:]))


def test_levene_statistic_matches_brute_force(spark):
    test = [3.0, 5.0, 5.5, 9.0, 12.0, 4.0, 4.0]
    ctrl = [2.0, 2.5, 3.0, 3.5, 8.0, 9.5]
    rows = [("1", i, x, None) for i, x in enumerate(test)] + [("No_Promo", 100 + i, x, None) for i, x in enumerate(ctrl)]
    grain = spark.createDataFrame(rows, "promo_id string, customer_id long, customer_aov double, customer_basket_size double")
    got = P.levene_test(grain).filter(F.col("metric") == "customer_aov").first()
    zt = [abs(x - statistics.median(test)) for x in test]
    zc = [abs(x - statistics.median(ctrl)) for x in ctrl]
    n = len(zt) + len(zc)
    grand = (sum(zt) + sum(zc)) / n
    num = len(zt) * (statistics.mean(zt) - grand) ** 2 + len(zc) * (statistics.mean(zc) - grand) ** 2
    den = sum((z - statistics.mean(zt)) ** 2 for z in zt) + sum((z - statistics.mean(zc)) ** 2 for z in zc)
    w = (n - 2) * num / den
    assert got.comparison == "Promo 1 vs No_Promo"
    assert math.isclose(got.levene_stat, w, rel_tol=1e-9)
    assert 0.0 < got.levene_p <= 1.0 and got.equal_variance == (got.levene_p >= 0.05)
