"""Staging: map each raw feed to snake_case columns with typed values, keeping every row.

Staging never drops or merges rows. It parses the till's mixed date formats,
lower-cases free-text codes where the marts compare them, and clamps negative order
totals to zero (a NULL total stays NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.functions.dates import parse_order_date

MONEY = "decimal(18,2)"


def _money(name: str):
    return F.col(name).cast(MONEY)


def stg_orders(raw: DataFrame) -> DataFrame:
    total = _money("TotalAmount")
    return raw.select(
        F.col("OrderID").alias("order_id"),
        F.col("CustomerID").alias("customer_id"),
        F.col("LocationID").alias("store_location_id"),
        F.col("PromoID").alias("promo_id"),
        parse_order_date(F.col("OrderDate")).alias("order_date"),
        F.col("OrderTime").alias("order_time"),
        F.lower("PaymentType").alias("payment_type_lower"),
        # Clamp with CASE, not greatest(): greatest(NULL, 0) would turn NULL into 0.
        F.when(total < 0, F.lit(0).cast(MONEY)).otherwise(total).alias("total_amount"),
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("OrderID").alias("order_id"),
        F.col("OrderItemID").alias("order_item_id"),
        F.col("MenuItemID").alias("menu_item_id"),
        _money("Quantity").alias("quantity"),
        _money("PriceEach").alias("price_each"),
        _money("LineTotal").alias("line_total"),
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("CustomerID").alias("customer_id"),
        F.col("SegmentID").alias("segment_id"),
        F.col("Name").alias("customer_name"),
        F.col("Email").alias("email"),
        F.col("JoinDate").cast("date").alias("join_date"),
        F.col("LoyaltyPoints").alias("loyalty_points"),
    )


def stg_customer_segments(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("SegmentID").alias("segment_id"),
                      F.col("SegmentName").alias("segment_name"))


def stg_menu_items(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("MenuItemID").alias("menu_item_id"),
        F.col("ItemName").alias("item_name"),
        F.col("Category").alias("category"),
        _money("Price").alias("price"),
        _money("Cost").alias("cost"),
        F.when(F.col("Available") == 1, F.lit(True))
         .when(F.col("Available") == 0, F.lit(False)).alias("is_available"),
    )


def stg_offer_exposures(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("ExposureID").alias("exposure_id"),
        F.col("CustomerID").alias("customer_id"),
        F.col("CampaignID").alias("campaign_id"),
        F.lower("Channel").alias("channel"),
        F.col("ExposureAt").cast("timestamp_ntz").alias("exposure_date"),
    )


def stg_offer_campaigns(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("CampaignID").alias("campaign_id"),
        F.col("MenuItemID").alias("menu_item_id"),
        F.col("Name").alias("campaign_name"),
        F.col("TargetSegment").alias("target_segment"),
        F.col("Channel").alias("channel"),
        F.col("DiscountRate").cast("decimal(4,2)").alias("discount_rate"),
        F.col("StartDate").cast("date").alias("start_date"),
        F.col("EndDate").cast("date").alias("end_date"),
    )


def stg_experiment_assignments(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("CustomerID").alias("customer_id"),
        F.col("CampaignID").alias("campaign_id"),
        F.col("Variant").alias("variant"),
        F.col("AssignedAt").cast("timestamp_ntz").alias("assignment_time"),
    )


def stg_external_factors(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("LocationID").alias("location_id"),
        F.col("FactDate").cast("date").alias("fact_date"),
        F.col("Weather").alias("weather"),
        F.col("HiTemp").alias("high_temp"),
        F.col("LoTemp").alias("low_temp"),
        F.col("LocalEvent").alias("local_event"),
    )


def stg_inventory(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("LocationID").alias("location_id"),
        F.col("MenuItemID").alias("menu_item_id"),
        F.col("SnapshotDate").cast("date").alias("snapshot_date"),
        F.col("OnHandQty").alias("on_hand_qty"),
    )


def stg_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("OrderID").alias("order_id"),
        F.col("TxnRef").alias("transaction_ref"),
        F.col("Method").alias("payment_method"),
        F.col("Amount").alias("amount"),
        F.col("Status").alias("payment_status"),
    )


def stg_promotions(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("PromoID").alias("promo_id"),
        F.col("Description").alias("promotion_description"),
        F.col("DiscountRate").alias("discount_rate"),
        F.col("StartDate").cast("date").alias("start_date"),
        F.col("EndDate").cast("date").alias("end_date"),
    )


def stg_order_promotions(raw_orders: DataFrame) -> DataFrame:
    """Order-to-promotion links: one row per order row carrying a promotion."""
    return (raw_orders.filter(F.col("PromoID").isNotNull())
                      .select(F.col("OrderID").alias("order_id"), F.col("PromoID").alias("promo_id")))


def stg_store_locations(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("LocationID").alias("location_id"),
        F.col("Address").alias("address"),
        F.col("City").alias("city"),
        F.col("ManagerName").alias("manager_name"),
    )
