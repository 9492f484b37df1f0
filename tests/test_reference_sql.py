"""Each job with a reference SQL statement returns the same rows as DuckDB does."""

import pytest

from roastline.plans import behaviour, campaigns, customers, members, quality, warehouse
from roastline.plans.oracles import oracle_queries
from tests.compare import assert_same_rows
from tests.conftest import data_dir

JOBS = {
    **{name: getattr(warehouse, name) for name in (
        "orders_staged", "order_lines_staged", "customers_staged", "payments_staged", "menu_staged",
        "segment_dimension", "order_promotions_staged", "customers_cleaned", "orders_fact",
        "order_lines_fact", "customer_dimension", "menu_dimension", "exposures_fact", "assignments_fact",
        "daily_weather_fact", "campaign_dimension", "promotion_dimension", "location_dimension",
        "orders_dedup_earliest", "orders_dedup_double_submits", "item_margin", "stock_cover")},
    **{name: getattr(customers, name) for name in (
        "rfm_segmentation", "cohort_retention", "customer_lifetime_value", "store_ltv", "headline_kpis",
        "seasonal_buyer_value", "weekly_store_revenue", "second_order_time")},
    "member_history": members.member_history,
    **{name: getattr(campaigns, name) for name in (
        "promo_summary", "customer_grain", "repeat_customer_share", "exposure_lift",
        "exposure_lift_first_touch", "campaign_exposure_sessions", "campaign_attribution")},
    **{name: getattr(behaviour, name) for name in (
        "segment_frequency", "segment_category_mix", "segment_time_pattern", "first_item_retention",
        "churn_recency", "onboarding_frequency", "variant_repeat_rate", "campaign_trial_rate",
        "campaign_window_revenue", "channel_conversion", "first_item_loyalty", "first_category_value",
        "category_buyer_retention", "hour_loyalty", "weather_hour_pattern", "weather_category_share",
        "basket_pairs", "promo_basket_value", "variant_retention", "exposure_frequency_conversion",
        "campaign_spillover")},
    **{name: getattr(quality, name) for name in (
        "unique_key_check", "not_null_check", "relationship_check", "accepted_values_check",
        "duplicate_order_check", "negative_total_check", "order_before_join_check",
        "payment_reconciliation", "cleaning_quarantine")},
}

SQL = oracle_queries()


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, scale):
    source = data_dir(scale)
    assert_same_rows(JOBS[name](spark, source), SQL[name], source)
