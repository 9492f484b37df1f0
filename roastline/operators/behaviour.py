"""Behavioural and campaign questions asked of the order, line, member and exposure
tables: segment mixes, first-order effects, onboarding, variant and channel
response, weather patterns and basket pairs.

Inputs are the staged members (``customers``), the order fact (``orders``), the line
fact (``lines``), the staged menu, the segments, the exposure and assignment facts
and the daily weather fact. Orders are aggregated per customer (or customer and day)
before they meet the member table, so a customer with a huge order history costs
one row, and day-level aggregates bound every inequality join by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastline.functions.dates import hour_of_time
from roastline.functions.joins import split_by_keys
from roastline.operators.customers import mean_of

LOYAL, AT_RISK = 3, 4
MONEY_SUM = "decimal(38,2)"


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _buyer_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("customer_id").isNotNull())


def _members(customers: DataFrame, segments: DataFrame, ids) -> DataFrame:
    return (customers.filter(F.col("segment_id").isin(list(ids)))
                     .select("customer_id", "segment_id")
                     .join(segments, "segment_id", "inner"))


def _first_orders(orders: DataFrame) -> DataFrame:
    """Each customer's first order: earliest date (NULL dates first), then lowest ID."""
    key = F.struct(F.col("order_date").isNotNull().alias("has_date"),
                   F.col("order_date").alias("d"), F.col("order_id").alias("id"))
    placed = split_by_keys(_buyer_orders(orders).select("customer_id", "order_id", "order_date"), "customer_id")
    return (placed.groupBy("customer_id").agg(F.min(key).alias("_k"))
            .select("customer_id", F.col("_k.id").alias("first_order_id"),
                    F.col("_k.d").alias("first_date")))


def _daily_orders(orders: DataFrame) -> DataFrame:
    """Orders collapsed to (customer, date) with count, amount sum and amount count."""
    dated = _buyer_orders(orders).filter(F.col("order_date").isNotNull()) \
        .select("customer_id", "order_date", "total_amount")
    return (split_by_keys(dated, "customer_id").groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_amt"),
                 F.count("total_amount").alias("_k")))


def _orders_since(units: DataFrame, orders: DataFrame, start: str, keys: list[str]) -> DataFrame:
    """Per unit: orders (``n``) and amount (``r``) of its customer on or after ``start``.

    ``keys`` identify a unit (they include customer_id; NULLs compare equal). Units
    with no later orders get n = 0 and r = NULL.
    """
    daily = _daily_orders(orders).alias("o")
    u = units.select(*keys, start).alias("u")
    pairs = u.join(daily, (F.col("u.customer_id") == F.col("o.customer_id"))
                   & (F.col("o.order_date") >= F.col(f"u.{start}")), "inner")
    sums = (pairs.groupBy(*[F.col(f"u.{k}").alias(k) for k in keys])
                 .agg(F.sum("o._n").alias("_n"), F.sum("o._amt").alias("_amt"),
                      F.sum("o._k").alias("_k"))).alias("s")
    left = units.alias("l")
    cond = None
    for k in keys:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = c if cond is None else cond & c
    return (left.join(sums, cond, "left")
                .select("l.*",
                        F.coalesce(F.col("s._n"), F.lit(0)).alias("n"),
                        F.when(F.col("s._k") > 0, F.col("s._amt")).alias("r")))


def segment_frequency(customers, segments, orders, ids=(LOYAL, AT_RISK)) -> DataFrame:
    """Order frequency and value per segment; members without orders count too."""
    per = (_buyer_orders(orders).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_amt"),
                F.count("total_amount").alias("_k")))
    joined = _members(customers, segments, ids).join(per, "customer_id", "left")
    return (joined.groupBy("segment_id", "segment_name")
                  .agg(F.count_distinct("customer_id").alias("num_customers"),
                       F.coalesce(F.sum("_n"), F.lit(0)).alias("total_orders"),
                       F.sum("_amt").alias("_amt"), F.sum("_k").alias("_k"))
                  .select("segment_id", "segment_name", "num_customers", "total_orders",
                          _ratio(F.col("total_orders"), F.col("num_customers")).alias("avg_orders_per_customer"),
                          _ratio(F.col("_amt"), F.col("_k")).alias("avg_order_value")))


def _category_revenue_per_order(lines: DataFrame, menu: DataFrame) -> DataFrame:
    return (lines.join(menu.select("menu_item_id", "category"), "menu_item_id", "inner")
                 .groupBy("order_id", "category").agg(F.sum("line_total").alias("_rev")))


def _with_share(df: DataFrame, by: list[str], value: str, out: str) -> DataFrame:
    total = F.sum(value).over(Window.partitionBy(*by))
    return df.withColumn(out, F.when(total != 0, _ratio(F.col(value), total)))


def segment_category_mix(customers, segments, orders, lines, menu, ids=(LOYAL, AT_RISK)) -> DataFrame:
    """Line revenue by category for the given segments, with each category's share."""
    per_order = _category_revenue_per_order(lines, menu)
    per_customer = (per_order.join(_buyer_orders(orders).select("order_id", "customer_id"), "order_id")
                             .groupBy("customer_id", "category").agg(F.sum("_rev").alias("_rev")))
    per_segment = (per_customer.join(_members(customers, segments, ids), "customer_id")
                               .groupBy("segment_id", "segment_name", "category")
                               .agg(F.sum("_rev").cast(MONEY_SUM).alias("category_revenue")))
    return _with_share(per_segment, ["segment_id"], "category_revenue", "category_share")


def segment_time_pattern(customers, segments, orders, ids=(LOYAL, AT_RISK)) -> DataFrame:
    """Orders by full weekday name and hour of day per segment."""
    placed = _buyer_orders(orders).select("customer_id", "order_date", "order_time")
    per = (split_by_keys(placed, "customer_id")
           .groupBy("customer_id", F.date_format("order_date", "EEEE").alias("day_of_week"),
                    hour_of_time(F.col("order_time")).alias("hour_of_day"))
           .agg(F.count(F.lit(1)).alias("_n")))
    return (per.join(_members(customers, segments, ids), "customer_id")
               .groupBy("segment_id", "segment_name", "day_of_week", "hour_of_day")
               .agg(F.sum("_n").alias("order_count")))


def _starter_lines(orders: DataFrame, lines: DataFrame, menu: DataFrame) -> DataFrame:
    first = _first_orders(orders)
    starters = split_by_keys(lines.select("order_id", "menu_item_id"), "order_id").join(
        first.withColumnRenamed("first_order_id", "order_id"), "order_id")
    return starters.join(menu.select("menu_item_id", "item_name", "category"), "menu_item_id")


def first_item_retention(orders, lines, menu, min_customers: int = 5) -> DataFrame:
    """Mean number of later-dated orders of customers whose first order held each item.

    Line-weighted, and customers who never came back are left out of the mean.
    """
    first = _first_orders(orders)
    daily = _daily_orders(orders)
    future = (daily.join(first.select("customer_id", "first_date"), "customer_id")
                   .filter(F.col("order_date") > F.col("first_date"))
                   .groupBy("customer_id").agg(F.sum("_n").alias("future")))
    rows = (_starter_lines(orders, lines, menu).join(future, "customer_id", "left")
            .groupBy("menu_item_id", "item_name", "category", "customer_id")
            .agg(F.count(F.lit(1)).alias("_lines"), F.first("future").alias("future")))
    back = F.col("future") >= 1
    return (rows.groupBy("menu_item_id", "item_name", "category")
                .agg(F.count(F.lit(1)).alias("starters"),
                     F.sum(F.when(back, F.col("_lines") * F.col("future"))).alias("_sum"),
                     F.sum(F.when(back, F.col("_lines"))).alias("_cnt"))
                .filter(F.col("starters") >= min_customers)
                .select("menu_item_id", "item_name", "category", "starters",
                        _ratio(F.col("_sum"), F.col("_cnt")).alias("avg_future_orders")))


def churn_recency(customers, segments, orders) -> DataFrame:
    """Orders, spend and days since the last order, against the latest order date."""
    reference = orders.agg(F.max("order_date")).scalar()
    per = (_buyer_orders(orders).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.sum("total_amount").cast(MONEY_SUM).alias("total_spend"),
                F.max("order_date").alias("_last")))
    return (customers.select("customer_id", "segment_id").join(per, "customer_id")
                     .join(segments, "segment_id", "inner")
                     .select("customer_id", "segment_id", "segment_name", "total_orders", "total_spend",
                             F.datediff(reference, F.col("_last")).alias("days_since_last_order")))


ONBOARDING_BUCKETS = (("0–7 days", 0, 7), ("8–14 days", 8, 14), ("15–30 days", 15, 30))


def onboarding_frequency(customers, orders) -> DataFrame:
    """Orders 0-7, 8-14 and 15-30 days after joining (inclusive)."""
    daily = _daily_orders(orders)
    gap = F.datediff("order_date", "join_date")
    bucket = None
    for label, lo, hi in ONBOARDING_BUCKETS:
        cond = (gap >= lo) & (gap <= hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    per = (daily.join(customers.select("customer_id", "join_date"), "customer_id")
                .withColumn("bucket", bucket).filter(F.col("bucket").isNotNull())
                .groupBy("bucket", "customer_id").agg(F.sum("_n").alias("_n")))
    return (per.groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("customers"), F.sum("_n").alias("orders"))
               .withColumn("avg_orders_per_customer", _ratio(F.col("orders"), F.col("customers"))))


def variant_repeat_rate(assignments, customers, orders, campaign: int = 101,
                        segment: int = LOYAL) -> DataFrame:
    """Mean orders on or after assignment per variant, zeros counted."""
    members = customers.filter(F.col("segment_id") == segment).select("customer_id")
    rows = (assignments.filter(F.col("campaign_id") == campaign)
                       .join(members, "customer_id", "left_semi"))
    units = (rows.groupBy("customer_id", "variant")
                 .agg(F.to_date(F.min("assignment_time")).alias("start"),
                      F.count(F.lit(1)).alias("_rows")))
    counted = _orders_since(units, orders, "start", ["customer_id", "variant"])
    return (counted.groupBy("variant")
                   .agg(F.count(F.lit(1)).alias("customers"),
                        _ratio(F.sum(F.col("n") * F.col("_rows")), F.sum("_rows")).alias("avg_orders_after")))


def _item_buyers(orders: DataFrame, lines: DataFrame, item_ids: DataFrame) -> DataFrame:
    with_item = lines.join(item_ids, "menu_item_id", "left_semi").select("order_id").distinct()
    return (_buyer_orders(orders).join(with_item, "order_id", "left_semi")
            .select("customer_id").distinct())


def campaign_trial_rate(campaigns, exposures, customers, segments, orders, lines,
                        campaign: int = 102) -> DataFrame:
    """Share of exposed members per segment who ever bought the promoted item."""
    item = campaigns.filter(F.col("campaign_id") == campaign).select("menu_item_id")
    buyers = _item_buyers(orders, lines, item).withColumn("_trial", F.lit(1))
    exposed = (exposures.filter(F.col("campaign_id") == campaign).filter(F.col("customer_id").isNotNull())
                        .select("customer_id").distinct()
                        .join(customers.select("customer_id", "segment_id"), "customer_id"))
    return (exposed.join(buyers, "customer_id", "left")
                   .groupBy("segment_id")
                   .agg(F.count(F.lit(1)).alias("exposed_customers"),
                        F.coalesce(F.sum("_trial"), F.lit(0)).cast("bigint").alias("trial_customers"))
                   .join(segments, "segment_id", "left")
                   .select("segment_id", "segment_name", "exposed_customers", "trial_customers",
                           _ratio(F.col("trial_customers"), F.col("exposed_customers")).alias("trial_rate")))


def campaign_window_revenue(campaigns, exposures, orders, campaign: int = 102) -> DataFrame:
    """Revenue inside the campaign's dates from ever-exposed customers against the rest."""
    window = campaigns.filter(F.col("campaign_id") == campaign).select("start_date", "end_date")
    start, end = window.select("start_date").scalar(), window.select("end_date").scalar()
    in_window = orders.filter((F.col("order_date") >= start) & (F.col("order_date") <= end))
    per = (in_window.groupBy("customer_id")
                    .agg(F.sum("total_amount").alias("_amt"), F.count("total_amount").alias("_k")))
    exposed = (exposures.filter(F.col("campaign_id") == campaign).filter(F.col("customer_id").isNotNull())
                        .groupBy("customer_id").agg(F.lit(True).alias("_exposed")))
    group = F.when(F.col("_exposed"), F.lit("Exposed")).otherwise(F.lit("Not Exposed"))
    return (per.join(exposed, "customer_id", "left")
               .groupBy(group.alias("exposure_group"))
               .agg(F.count("customer_id").alias("num_customers"),
                    F.sum("_amt").cast(MONEY_SUM).alias("total_revenue"),
                    _ratio(F.sum("_amt"), F.sum("_k")).alias("avg_revenue_per_order")))


def channel_conversion(exposures, orders) -> DataFrame:
    """Orders and revenue from the first exposure date on, per exposure channel."""
    units = (exposures.filter(F.col("customer_id").isNotNull())
                      .groupBy("customer_id", "campaign_id", "channel")
                      .agg(F.to_date(F.min("exposure_date")).alias("first")))
    counted = _orders_since(units, orders, "first", ["customer_id", "campaign_id", "channel"])
    return (counted.groupBy("channel")
                   .agg(F.count_distinct("customer_id").alias("customers"),
                        F.avg(F.col("n").cast("double")).alias("avg_orders_after"),
                        mean_of("r").alias("avg_revenue_after")))


def first_item_loyalty(customers, orders, lines, menu, days: int = 60, min_customers: int = 5,
                       segment: int = LOYAL) -> DataFrame:
    """Lines from loyal starters (segment now, first order within ``days`` of joining)."""
    first = _first_orders(orders)
    loyal = (first.join(customers.filter(F.col("segment_id") == segment)
                                 .select("customer_id", "join_date"), "customer_id")
                  .filter(F.datediff("first_date", "join_date") <= days)
                  .select("customer_id", F.lit(1).alias("_loyal")))
    rows = (_starter_lines(orders, lines, menu).join(loyal, "customer_id", "left")
            .groupBy("menu_item_id", "item_name", "category", "customer_id")
            .agg(F.count(F.lit(1)).alias("_lines"), F.max("_loyal").alias("_loyal")))
    return (rows.groupBy("menu_item_id", "item_name", "category")
                .agg(F.count(F.lit(1)).alias("starters"),
                     F.coalesce(F.sum(F.col("_lines") * F.col("_loyal")), F.lit(0)).cast("bigint")
                      .alias("loyal_starters"))
                .filter(F.col("starters") >= min_customers)
                .withColumn("loyal_rate", _ratio(F.col("loyal_starters"), F.col("starters"))))


def _baskets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    value = lines.groupBy("order_id").agg(F.sum("line_total").alias("_value"))
    return _buyer_orders(orders).select("order_id", "customer_id", "promo_id").join(value, "order_id")


def _customer_totals(orders: DataFrame) -> DataFrame:
    return (_buyer_orders(orders).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_spend")))


def first_category_value(customers, orders, lines, menu) -> DataFrame:
    """Basket value, orders and spend of customers by the categories of their first order.

    Every (first-order line, basket) pair of a customer is one observation; the
    means are computed from per-customer weights instead of expanding the pairs.
    """
    members = customers.select("customer_id")
    buyer_orders = _buyer_orders(orders).join(members, "customer_id", "left_semi")
    first = buyer_orders.groupBy("customer_id").agg(F.min("order_id").alias("order_id"))
    cats = (lines.select("order_id", "menu_item_id").join(first, "order_id")
                 .join(menu.select("menu_item_id", "category"), "menu_item_id")
                 .groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("_r")))
    baskets = (_baskets(buyer_orders, lines).groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("_b"), F.sum("_value").alias("_v")))
    per = cats.join(baskets, "customer_id").join(_customer_totals(buyer_orders), "customer_id")
    w = F.col("_r") * F.col("_b")
    return (per.groupBy("category")
               .agg(_ratio(F.sum(F.col("_r") * F.col("_v")), F.sum(w)).alias("avg_basket_value"),
                    _ratio(F.sum(w * F.col("_orders")), F.sum(w)).alias("avg_orders"),
                    _ratio(F.sum(F.when(F.col("_spend").isNotNull(), w * F.col("_spend"))),
                           F.sum(F.when(F.col("_spend").isNotNull(), w))).alias("avg_spend")))


def category_buyer_retention(orders, lines, menu, category: str = "Seasonal") -> DataFrame:
    """Average lifetime orders of buyers who ever bought from ``category`` against the rest."""
    items = menu.filter(F.col("category") == category).select("menu_item_id")
    flagged = _item_buyers(orders, lines, items).withColumn("_cat", F.lit(True))
    kind = F.when(F.col("_cat"), F.lit("SeasonalBuyer")).otherwise(F.lit("NonSeasonal"))
    return (_customer_totals(orders).join(flagged, "customer_id", "left")
            .groupBy(kind.alias("buyer_type"))
            .agg(mean_of("_orders").alias("avg_orders_per_customer"),
                 F.count(F.lit(1)).alias("num_customers")))


def hour_loyalty(customers, orders, segment: int = LOYAL) -> DataFrame:
    """Loyal share of members by the earliest hour of day they ever ordered at."""
    per = (_buyer_orders(orders).groupBy("customer_id")
           .agg(F.min(hour_of_time(F.col("order_time"))).alias("hour_of_day")))
    joined = per.join(customers.select("customer_id", "segment_id"), "customer_id")
    loyal = F.when(F.col("segment_id") == segment, 1).otherwise(0)
    return (joined.groupBy("hour_of_day")
                  .agg(F.count(F.lit(1)).alias("customers"), F.sum(loyal).cast("bigint").alias("loyal_customers"))
                  .withColumn("loyal_rate", _ratio(F.col("loyal_customers"), F.col("customers"))))


def _orders_with_weather(orders: DataFrame, weather: DataFrame) -> DataFrame:
    w = weather.select(F.col("fact_date").alias("order_date"),
                       F.col("location_id").alias("store_location_id"), "weather")
    return orders.join(w, ["order_date", "store_location_id"], "inner")


def weather_hour_pattern(orders, customers, segments, weather, segment: int = LOYAL) -> DataFrame:
    """Orders of a segment's members by weather and hour of day."""
    placed = _orders_with_weather(_buyer_orders(orders), weather).select("customer_id", "weather", "order_time")
    per = (split_by_keys(placed, "customer_id")
           .groupBy("customer_id", "weather", hour_of_time(F.col("order_time")).alias("hour_of_day"))
           .agg(F.count(F.lit(1)).alias("_n")))
    return (per.join(_members(customers, segments, [segment]), "customer_id")
               .groupBy("segment_id", "segment_name", "weather", "hour_of_day")
               .agg(F.sum("_n").alias("order_count")))


def weather_category_share(orders, weather, lines, menu) -> DataFrame:
    """Line revenue by category under each weather, with each category's share."""
    per_order = _category_revenue_per_order(lines, menu)
    dated = _orders_with_weather(orders.select("order_id", "order_date", "store_location_id"), weather)
    per = (per_order.join(dated.select("order_id", "weather"), "order_id")
                    .groupBy("weather", "category").agg(F.sum("_rev").cast(MONEY_SUM).alias("revenue")))
    return _with_share(per, ["weather"], "revenue", "category_share")


def basket_pairs(orders, customers, segments, lines, menu) -> DataFrame:
    """Distinct orders holding both items of each item pair, per stored segment.

    Items are de-duplicated per order first, so an order's pairs are bounded by the
    menu size, whatever the number of its lines.
    """
    seg = (_buyer_orders(orders).select("order_id", "customer_id")
           .join(customers.select("customer_id", "segment_id"), "customer_id")
           .join(segments, "segment_id", "inner")
           .select("order_id", "segment_id", "segment_name"))
    items = lines.select("order_id", "menu_item_id").distinct()
    a = items.join(seg, "order_id").alias("a")
    b = items.alias("b")
    pairs = a.join(b, (F.col("a.order_id") == F.col("b.order_id"))
                   & (F.col("a.menu_item_id") < F.col("b.menu_item_id")))
    counted = (pairs.groupBy(F.col("a.segment_id").alias("segment_id"),
                             F.col("a.segment_name").alias("segment_name"),
                             F.col("a.menu_item_id").alias("item_a_id"),
                             F.col("b.menu_item_id").alias("item_b_id"))
                    .agg(F.count(F.lit(1)).alias("cooccurring_orders")))
    names = menu.select("menu_item_id", "item_name")
    return (counted.join(names.withColumnRenamed("menu_item_id", "item_a_id")
                              .withColumnRenamed("item_name", "item_a"), "item_a_id")
                   .join(names.withColumnRenamed("menu_item_id", "item_b_id")
                              .withColumnRenamed("item_name", "item_b"), "item_b_id")
                   .select("segment_id", "segment_name", "item_a_id", "item_b_id", "item_a", "item_b",
                           "cooccurring_orders"))


def promo_basket_value(orders, lines) -> DataFrame:
    """Basket value and customers' lifetime spend and orders, promoted against not."""
    group = F.when(F.col("promo_id").isNotNull(), F.lit("Promo")).otherwise(F.lit("NoPromo"))
    per = (_baskets(orders, lines).groupBy(group.alias("promo_group"), "customer_id")
           .agg(F.count(F.lit(1)).alias("_b"), F.sum("_value").alias("_v")))
    joined = per.join(_customer_totals(orders), "customer_id")
    spend_known = F.col("_spend").isNotNull()
    return (joined.groupBy("promo_group")
                  .agg(_ratio(F.sum("_v"), F.sum("_b")).alias("avg_basket_value"),
                       _ratio(F.sum(F.when(spend_known, F.col("_b") * F.col("_spend"))),
                              F.sum(F.when(spend_known, F.col("_b")))).alias("avg_total_spend"),
                       _ratio(F.sum(F.col("_b") * F.col("_orders")), F.sum("_b")).alias("avg_orders")))


def variant_retention(assignments, orders, days: int = 14) -> DataFrame:
    """Mean orders from ``days`` after first assignment on, per variant, campaigns pooled."""
    units = (assignments.groupBy("customer_id", "campaign_id", "variant")
                        .agg(F.date_add(F.to_date(F.min("assignment_time")), days).alias("start")))
    counted = _orders_since(units, orders, "start", ["customer_id", "campaign_id", "variant"])
    pooled = (counted.groupBy("customer_id", "variant")
                     .agg(F.sum("n").alias("_n"), F.count(F.lit(1)).alias("_units")))
    return (pooled.groupBy("variant")
                  .agg(F.count(F.lit(1)).alias("customers"),
                       _ratio(F.sum(F.col("_n") * F.col("_units")), F.sum("_units")).alias("avg_orders_after")))


def exposure_frequency_conversion(exposures, orders) -> DataFrame:
    """Conversion by number of exposures per (customer, campaign)."""
    units = (exposures.filter(F.col("customer_id").isNotNull())
                      .groupBy("customer_id", "campaign_id")
                      .agg(F.count(F.lit(1)).alias("exposure_count"),
                           F.to_date(F.min("exposure_date")).alias("first")))
    last = _buyer_orders(orders).groupBy("customer_id").agg(F.max("order_date").alias("_last"))
    flagged = (units.join(last, "customer_id", "left")
                    .withColumn("_conv", F.coalesce(F.col("_last") >= F.col("first"), F.lit(False))))
    per = (flagged.groupBy("exposure_count", "customer_id")
                  .agg(F.max(F.col("_conv").cast("int")).alias("_conv")))
    return (per.groupBy("exposure_count")
               .agg(F.count(F.lit(1)).alias("customers"), F.sum("_conv").cast("bigint").alias("converters"))
               .withColumn("conversion_rate", _ratio(F.col("converters"), F.col("customers"))))


def campaign_spillover(campaigns, exposures, orders, lines, campaign: int = 102) -> DataFrame:
    """Post-exposure revenue from non-promoted items, averaged over buyers per group."""
    item = campaigns.filter(F.col("campaign_id") == campaign).select("menu_item_id").scalar()
    other = (split_by_keys(lines.filter(F.col("menu_item_id") != item).select("order_id", "line_total"), "order_id")
                  .groupBy("order_id").agg(F.sum("line_total").alias("_other")))
    buyers = _buyer_orders(orders)
    dated = buyers.filter(F.col("order_date").isNotNull()).join(other, "order_id") \
        .select("customer_id", "order_date", "_other")
    daily = (split_by_keys(dated, "customer_id")
                   .groupBy("customer_id", "order_date").agg(F.sum("_other").alias("_other")))
    touches = (exposures.filter((F.col("campaign_id") == campaign) & F.col("customer_id").isNotNull())
                        .groupBy("customer_id", F.to_date("exposure_date").alias("_day"))
                        .agg(F.count(F.lit(1)).alias("_w")))
    t, d = touches.alias("t"), daily.alias("d")
    r = (t.join(d, (F.col("t.customer_id") == F.col("d.customer_id"))
                & (F.col("d.order_date") >= F.col("t._day")))
          .groupBy(F.col("t.customer_id").alias("customer_id"))
          .agg(F.sum(F.col("d._other") * F.col("t._w")).alias("_r")))
    exposed = touches.groupBy("customer_id").agg(F.lit(True).alias("_exposed"))
    per = (buyers.select("customer_id").distinct()
                 .join(exposed, "customer_id", "left").join(r, "customer_id", "left"))
    group = F.when(F.col("_exposed"), F.lit("Exposed")).otherwise(F.lit("NotExposed"))
    return (per.groupBy(group.alias("exposure_group"))
               .agg(F.avg(F.coalesce(F.col("_r"), F.lit(0)).cast("double")).alias("avg_non_promoted_revenue")))
