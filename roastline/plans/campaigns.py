"""Promotion and ad-campaign measurement jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastline.operators import attribution, matching
from roastline.operators import promotions as P
from roastline.plans.inputs import ShopTables
from roastline.sources.csv_files import write_csv
from roastline.sources.marts import new_version, publish_and_reload


def promo_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, order value and basket size per promotion group, published as
    ``mart_campaign_lift``."""
    t = ShopTables(spark, source_dir)
    return publish_and_reload(spark, P.promo_summary(t.orders_fact), t.out_root, "mart_campaign_lift")


def exposure_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return P.exposure_lift(t.orders_fact, t.exposures_fact)


def exposure_lift_first_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return P.exposure_lift_first_touch(t.orders_fact, t.exposures_fact)


def customer_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.customer_grain(ShopTables(spark, source_dir).orders_fact)


def repeat_customer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.repeat_customer_share(ShopTables(spark, source_dir).orders_fact)


def promo_distribution_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.distribution_checks(P.customer_grain(ShopTables(spark, source_dir).orders_fact))


def promo_variance_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.levene_test(P.customer_grain(ShopTables(spark, source_dir).orders_fact))


def promo_significance_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Welch t-tests and Glass's delta per promotion against no promotion; the result
    is also written as a header CSV file."""
    t = ShopTables(spark, source_dir)
    result = publish_and_reload(spark, P.welch_test(P.customer_grain(t.orders_fact)), t.out_root,
                                "significance_testing_results")
    write_csv(result.coalesce(1), new_version(t.out_root, "significance_testing_results_csv"))
    return result


def campaign_exposure_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad exposures grouped into 30-minute sessions per customer and campaign, so a
    burst of repeated log rows counts as one touch."""
    return P.exposure_sessions(ShopTables(spark, source_dir).exposures_fact)


def campaign_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per campaign, by the last exposure in the 30 days before an order."""
    t = ShopTables(spark, source_dir)
    return attribution.last_touch_revenue(t.orders_fact, t.exposures_fact, t.campaign_dimension)


def experiment_readout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend in the 30 days after assignment, variant B against A, per campaign."""
    t = ShopTables(spark, source_dir)
    return attribution.experiment_readout(t.orders_fact, t.assignments_fact)


def promo_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every promotion's test results with their checks, all from one stored order fact; also
    written as a header CSV file."""
    t = ShopTables(spark, source_dir)
    orders = publish_and_reload(spark, t.orders_fact, t.out_root, "fct_orders")
    study = publish_and_reload(spark, P.promo_study(orders), t.out_root, "promo_study")
    write_csv(study.coalesce(1), new_version(t.out_root, "promo_study_csv"))
    return study


def campaign_matched_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """What members reached by each campaign spent during it, next to similar members it didn't
    reach; each campaign's mean difference is stored as ``campaign_effects``."""
    t = ShopTables(spark, source_dir)
    pool = matching.campaign_members(t.customers_staged, t.orders_fact, t.exposures_fact, t.campaign_dimension)
    matched = publish_and_reload(spark, matching.matched_effect(pool), t.out_root, "campaign_matched_members")
    publish_and_reload(spark, matching.effect_summary(matched), t.out_root, "campaign_effects")
    return matched
