"""Lazy access to the raw feeds of one source folder and the marts built from them.

``ShopTables`` reads each raw table once with its declared schema and builds the
staged tables and the core marts as lazy plans on first use. Small dimension
tables are marked for broadcast only after their size has been checked.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roastline.functions.joins import broadcast_if_bounded
from roastline.operators import cleaning, marts, staging
from roastline.session import output_root
from roastline.sources.raw import read_raw


class ShopTables:
    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet",
                 dedup: str = "unique_only"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.dedup = dedup

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name, self.fmt)

    @property
    def out_root(self) -> str:
        return output_root(self.spark, self.source_dir)

    # -- staged feeds -------------------------------------------------------------
    @cached_property
    def orders_staged(self) -> DataFrame:
        return staging.stg_orders(self.raw("shop_orders"))

    @cached_property
    def order_lines_staged(self) -> DataFrame:
        return staging.stg_order_items(self.raw("order_lines"))

    @cached_property
    def customers_staged(self) -> DataFrame:
        return staging.stg_customers(self.raw("shop_customers"))

    @cached_property
    def customers_cleaned(self) -> DataFrame:
        return cleaning.clean_customers(self.customers_staged)

    @cached_property
    def menu_staged(self) -> DataFrame:
        return broadcast_if_bounded(staging.stg_menu_items(self.raw("menu")))

    @cached_property
    def segments(self) -> DataFrame:
        return broadcast_if_bounded(staging.stg_customer_segments(self.raw("customer_segments")))

    @cached_property
    def exposures_staged(self) -> DataFrame:
        return staging.stg_offer_exposures(self.raw("exposure_log"))

    @cached_property
    def assignments_staged(self) -> DataFrame:
        return staging.stg_experiment_assignments(self.raw("experiment_assignments"))

    @cached_property
    def weather_staged(self) -> DataFrame:
        return broadcast_if_bounded(staging.stg_external_factors(self.raw("external_factors")))

    @cached_property
    def campaigns_staged(self) -> DataFrame:
        return broadcast_if_bounded(staging.stg_offer_campaigns(self.raw("offer_campaigns")))

    @cached_property
    def promotions_staged(self) -> DataFrame:
        return broadcast_if_bounded(staging.stg_promotions(self.raw("promotions")))

    @cached_property
    def locations_staged(self) -> DataFrame:
        return broadcast_if_bounded(staging.stg_store_locations(self.raw("store_locations")))

    @cached_property
    def payments_staged(self) -> DataFrame:
        return staging.stg_payments(self.raw("payments"))

    # -- marts --------------------------------------------------------------------
    @cached_property
    def order_lines_fact(self) -> DataFrame:
        return marts.order_lines_fact(self.order_lines_staged, self.menu_staged)

    @cached_property
    def orders_fact(self) -> DataFrame:
        return marts.orders_fact(self.orders_staged, self.order_lines_fact, self.dedup)

    @cached_property
    def customer_dimension(self) -> DataFrame:
        return marts.customer_dimension(self.customers_staged, self.orders_fact)

    @cached_property
    def menu_dimension(self) -> DataFrame:
        return marts.menu_dimension(self.menu_staged)

    @cached_property
    def exposures_fact(self) -> DataFrame:
        return marts.exposures_fact(cleaning.clean_exposures(self.exposures_staged))

    @cached_property
    def assignments_fact(self) -> DataFrame:
        return marts.assignments_fact(self.assignments_staged)

    @cached_property
    def daily_weather_fact(self) -> DataFrame:
        return marts.daily_weather_fact(self.weather_staged)

    @cached_property
    def campaign_dimension(self) -> DataFrame:
        return marts.campaign_dimension(self.campaigns_staged)

    @cached_property
    def promotion_dimension(self) -> DataFrame:
        return marts.promotion_dimension(self.promotions_staged)

    @cached_property
    def location_dimension(self) -> DataFrame:
        return marts.location_dimension(self.locations_staged)
