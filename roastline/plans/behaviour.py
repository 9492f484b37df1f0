"""Behavioural and campaign question jobs over the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastline.operators import behaviour as B
from roastline.plans.inputs import ShopTables


def segment_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.segment_frequency(t.customers_staged, t.segments, t.orders_fact)


def segment_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.segment_category_mix(t.customers_staged, t.segments, t.orders_fact, t.order_lines_fact,
                                  t.menu_staged)


def segment_time_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.segment_time_pattern(t.customers_staged, t.segments, t.orders_fact)


def first_item_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.first_item_retention(t.orders_fact, t.order_lines_fact, t.menu_staged)


def churn_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.churn_recency(t.customers_staged, t.segments, t.orders_fact)


def onboarding_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.onboarding_frequency(t.customers_staged, t.orders_fact)


def variant_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.variant_repeat_rate(t.assignments_fact, t.customers_staged, t.orders_fact)


def campaign_trial_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.campaign_trial_rate(t.campaign_dimension, t.exposures_fact, t.customers_staged, t.segments,
                                 t.orders_fact, t.order_lines_fact)


def campaign_window_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.campaign_window_revenue(t.campaign_dimension, t.exposures_fact, t.orders_fact)


def channel_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.channel_conversion(t.exposures_fact, t.orders_fact)


def first_item_loyalty(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.first_item_loyalty(t.customers_staged, t.orders_fact, t.order_lines_fact, t.menu_staged)


def first_category_value(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.first_category_value(t.customers_staged, t.orders_fact, t.order_lines_fact, t.menu_staged)


def category_buyer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.category_buyer_retention(t.orders_fact, t.order_lines_fact, t.menu_staged)


def hour_loyalty(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.hour_loyalty(t.customers_staged, t.orders_fact)


def weather_hour_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.weather_hour_pattern(t.orders_fact, t.customers_staged, t.segments, t.daily_weather_fact)


def weather_category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.weather_category_share(t.orders_fact, t.daily_weather_fact, t.order_lines_fact, t.menu_staged)


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.basket_pairs(t.orders_fact, t.customers_staged, t.segments, t.order_lines_fact, t.menu_staged)


def promo_basket_value(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.promo_basket_value(t.orders_fact, t.order_lines_fact)


def variant_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.variant_retention(t.assignments_fact, t.orders_fact)


def exposure_frequency_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.exposure_frequency_conversion(t.exposures_fact, t.orders_fact)


def campaign_spillover(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return B.campaign_spillover(t.campaign_dimension, t.exposures_fact, t.orders_fact, t.order_lines_fact)
