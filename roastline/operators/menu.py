"""What the menu earns, and how long its stock lasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def item_margin(orders: DataFrame, lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Units, revenue, cost and margin per menu item and month of the orders' dates.

    ``orders`` and ``lines`` are the facts. A line sells the absolute value of its quantity:
    a negative one leaves the line's total positive. Orders without a date form a month of
    their own (NULL), and an item without a cost has no cost or margin. Lines are summed per
    item and month before they meet the menu.
    """
    dated = orders.select("order_id", F.date_format("order_date", "yyyy-MM").alias("month"))
    sold = (lines.join(dated, "order_id").groupBy("menu_item_id", "month")
                 .agg(F.sum(F.abs("quantity")).cast(MONEY).alias("units"),
                      F.sum("line_total").cast(MONEY).alias("revenue")))
    costs = menu.select("menu_item_id", "item_name", "category", F.col("cost").alias("_cost"))
    priced = sold.join(costs, "menu_item_id", "left") \
        .withColumn("cost", (F.col("units").cast("decimal(20,2)") * F.col("_cost")).cast(MONEY)) \
        .withColumn("margin", (F.col("revenue") - F.col("cost")).cast(MONEY))
    rate = F.when(F.col("revenue") != 0, F.col("margin").cast("double") / F.col("revenue").cast("double"))
    return priced.select("menu_item_id", "month", "item_name", "category", "units", "revenue", "cost",
                         "margin", rate.alias("margin_rate"))


def stock_cover(inventory: DataFrame, orders: DataFrame, lines: DataFrame, menu: DataFrame,
                days: int = 30) -> DataFrame:
    """How many days each store's last counted stock of an item lasts at recent sales.

    Sales are the units sold in the ``days`` days up to the count; negative quantities are
    sales too. Without sales there is no cover. Lines are summed per store, item and day
    before they meet the counts.
    """
    counted = inventory.where("on_hand_qty IS NOT NULL").groupBy("location_id", "menu_item_id").agg(
        F.max(F.struct("snapshot_date", "on_hand_qty")).alias("last")).select(
        "location_id", "menu_item_id", "last.snapshot_date", "last.on_hand_qty")
    dated = orders.where("order_date IS NOT NULL").select(
        "order_id", F.col("store_location_id").alias("store"), "order_date")
    sold = lines.select("order_id", F.col("menu_item_id").alias("item"), "quantity").join(dated, "order_id") \
        .groupBy("store", "item", "order_date").agg(F.sum(F.abs("quantity")).alias("units"))
    recent = ((F.col("location_id") == F.col("store")) & (F.col("menu_item_id") == F.col("item"))
              & (F.col("order_date") > F.date_sub("snapshot_date", days))
              & (F.col("order_date") <= F.col("snapshot_date")))
    keys = ["location_id", "menu_item_id", "snapshot_date", "on_hand_qty"]
    cover = counted.join(sold, recent, "left").groupBy(*keys).agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast(MONEY).alias("units_sold"))
    lasts = F.try_divide(F.col("on_hand_qty").cast("double") * days, F.col("units_sold").cast("double"))
    return cover.join(menu.select("menu_item_id", "item_name"), "menu_item_id", "left").select(
        "location_id", "menu_item_id", "item_name", "snapshot_date", "on_hand_qty", "units_sold",
        lasts.alias("days_of_cover"))
