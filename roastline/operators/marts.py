"""The star schema: order and line facts, customer and menu dimensions, and the
pass-through facts and dimensions of the campaign, weather and store feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.functions.joins import split_by_size
from roastline.operators.cleaning import (dedup_double_submits, dedup_keep_earliest,
                                         dedup_unique_only, drop_orphans)

# The marketing list of seasonal menu names (twelve entries).
SEASONAL_NAMES = (
    "Frosted Pear Latte", "Winter Spice Mocha", "Pumpkin Crumble Latte", "Cranberry Bliss Bar",
    "Gingersnap Cookie", "Peppered Cocoa", "Harvest Apple Cider", "Candied Yam Muffin",
    "Snowfall Chai", "Maple Ember Latte", "Toasted Fig Latte", "Smoked Vanilla Latte",
)

ORDER_LINE_COLS = ["order_item_id", "order_id", "menu_item_id", "quantity", "price_each",
                   "line_total"]


def order_lines_fact(staged_lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Staged lines whose item is on the menu; lines of dropped or unknown orders stay."""
    return drop_orphans(staged_lines, menu.select("menu_item_id"), "menu_item_id") \
        .select(*ORDER_LINE_COLS)


def deduplicate_orders(staged_orders: DataFrame, mode: str = "unique_only") -> DataFrame:
    """Order deduplication by mode.

    ``unique_only`` drops every copy of a repeated order ID (the build's default);
    ``earliest`` keeps the earliest row per ID; ``double_submits`` also removes
    repeats placed within seconds under new IDs.
    """
    if mode == "unique_only":
        return dedup_unique_only(staged_orders, ["order_id"])
    if mode == "earliest":
        return dedup_keep_earliest(staged_orders)
    if mode == "double_submits":
        return dedup_double_submits(dedup_keep_earliest(staged_orders))
    raise ValueError(f"unknown deduplication mode {mode!r}")


def orders_fact(staged_orders: DataFrame, lines_fact: DataFrame,
                dedup: str = "unique_only") -> DataFrame:
    """Deduplicated orders with their count of valid lines (NULL when none).

    Both sides are keyed by order_id: the line counts are aggregated first and the
    join then lines up two inputs already hash-partitioned on the same key, in partitions
    whose number follows the size of the tables. Rows without an ID are never in the fact.
    """
    present, lines = split_by_size([df.filter(F.col("order_id").isNotNull()) for df in (staged_orders, lines_fact)],
                                   "order_id")
    orders = deduplicate_orders(present, dedup)
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("total_items_in_basket"))
    return orders.join(counts, on="order_id", how="left").select(
        *staged_orders.columns, "total_items_in_basket")


def customer_dimension(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every member with first and last order date, order count and spend.

    Members without orders get NULL in all four. Orders are aggregated per customer
    before the join, so a customer with very many orders costs one row.
    """
    metrics = (orders.filter(F.col("customer_id").isNotNull())
                     .groupBy("customer_id")
                     .agg(F.min("order_date").alias("first_order"),
                          F.max("order_date").alias("last_order"),
                          F.count(F.lit(1)).alias("total_orders"),
                          F.sum("total_amount").cast("decimal(38,2)").alias("total_spend")))
    return customers.join(metrics, on="customer_id", how="left").select(
        *customers.columns, "first_order", "last_order", "total_orders", "total_spend")


def menu_dimension(menu: DataFrame, seasonal_names=SEASONAL_NAMES) -> DataFrame:
    """Menu items with an exact-match seasonal flag; a NULL name is not seasonal."""
    return menu.select(
        "menu_item_id", "item_name", "category",
        F.coalesce(F.col("item_name").isin(list(seasonal_names)), F.lit(False)).alias("is_seasonal"))


def order_lines_mart(lines_fact: DataFrame) -> DataFrame:
    return lines_fact.select(*ORDER_LINE_COLS)


def exposures_fact(exposures: DataFrame) -> DataFrame:
    return exposures.select("exposure_id", "customer_id", "campaign_id", "channel", "exposure_date")


def assignments_fact(assignments: DataFrame) -> DataFrame:
    return assignments.select("customer_id", "campaign_id", "variant", "assignment_time")


def daily_weather_fact(weather: DataFrame) -> DataFrame:
    return weather.select("location_id", "fact_date", "weather", "high_temp", "low_temp",
                          "local_event")


def campaign_dimension(campaigns: DataFrame) -> DataFrame:
    return campaigns.select("campaign_id", "menu_item_id", "campaign_name", "target_segment",
                            "channel", "discount_rate", "start_date", "end_date")


def promotion_dimension(promotions: DataFrame) -> DataFrame:
    return promotions.select("promo_id", "promotion_description", "discount_rate", "start_date",
                             "end_date")


def location_dimension(locations: DataFrame) -> DataFrame:
    return locations.select("location_id", "address", "city", "manager_name")
