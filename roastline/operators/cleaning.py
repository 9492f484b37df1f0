"""Cleaning: deduplication, orphan removal and text repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastline.functions.dates import parse_order_date, seconds_of_day

ORDER_MATCH_COLS = ["customer_id", "store_location_id", "promo_id", "order_date",
                    "payment_type_lower", "total_amount"]


def dedup_unique_only(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows whose key occurs exactly once; every copy of a repeated key goes.

    Rows with a NULL key are dropped too. Only the keys are counted, which leaves the few
    repeated ones; the rows themselves go through a single anti join, and no text is
    carried through an aggregate.
    """
    present = df.filter(_all_not_null(keys))
    repeated = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")).filter("_copies > 1")
    return present.join(repeated.select(*keys), keys, "left_anti").select(*df.columns)


def _all_not_null(keys: list[str]):
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond


def dedup_keep_earliest(orders: DataFrame) -> DataFrame:
    """One row per non-NULL order_id: the row with the earliest order_time.

    NULL times rank after all others; remaining ties are broken by the smallest
    (order_date, total_amount, payment_type_lower, customer_id, store_location_id,
    promo_id), NULLs last, so the choice is fixed. The minimum is taken by a grouped ``min`` over a struct, which is
    partially aggregated before the shuffle.
    """
    cols = orders.columns
    key = F.struct(
        F.col("order_time").isNull().alias("k0"), F.col("order_time").alias("k1"),
        F.col("order_date").isNull().alias("k2"), F.col("order_date").alias("k3"),
        F.col("total_amount").isNull().alias("k4"), F.col("total_amount").alias("k5"),
        F.col("payment_type_lower").isNull().alias("k6"), F.col("payment_type_lower").alias("k7"),
        F.col("customer_id").isNull().alias("k8"), F.col("customer_id").alias("k9"),
        F.col("store_location_id").isNull().alias("k10"), F.col("store_location_id").alias("k11"),
        F.col("promo_id").isNull().alias("k12"), F.col("promo_id").alias("k13"),
        F.struct(*[F.col(c) for c in cols if c != "order_id"]).alias("row"))
    # order_id is taken from the grouping key, not the struct, so the result keeps the
    # aggregation's hash partitioning and a later join on order_id needs no new shuffle.
    return (orders.filter(F.col("order_id").isNotNull())
                  .groupBy("order_id").agg(F.min(key).alias("_best"))
                  .select(*[F.col(c) if c == "order_id" else F.col("_best.row")[c].alias(c)
                            for c in cols]))


def dedup_double_submits(orders: DataFrame, match_cols: list[str] | None = None,
                         within_s: int = 5) -> DataFrame:
    """Drop a repeat of an otherwise identical order placed soon after the previous one.

    Rows match when all ``match_cols`` are equal (NULL equals NULL). Within a match
    group rows are ordered by order_time then order_id, and a row is dropped when
    the previous row of its group, dropped or not, is at most ``within_s`` seconds
    earlier. Rows with a NULL customer, date or time are always kept.
    """
    match_cols = match_cols or ORDER_MATCH_COLS
    secs = seconds_of_day(F.col("order_time"))
    # An unreadable time cannot be compared either, so it is kept like a NULL one.
    eligible = (F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
                & secs.isNotNull())
    w = Window.partitionBy(*match_cols).orderBy(F.col("_secs"), F.col("order_id"))
    candidates = orders.filter(eligible).withColumn("_secs", secs)
    flagged = candidates.withColumn("_prev", F.lag("_secs").over(w))
    kept = (flagged.filter(F.col("_prev").isNull() | (F.col("_secs") - F.col("_prev") > within_s))
                   .drop("_secs", "_prev"))
    return kept.unionByName(orders.filter(~F.coalesce(eligible, F.lit(False))))


def drop_orphans(child: DataFrame, parent: DataFrame, key: str,
                 parent_key: str | None = None) -> DataFrame:
    """Child rows whose key exists in the parent (a semi join; no parent columns)."""
    parent_key = parent_key or key
    keys = parent.select(F.col(parent_key).alias(key))
    return child.join(keys, on=key, how="left_semi")


def clean_customers(customers: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Trim spaces (U+0020 only) off the given text columns and turn blanks into NULL."""
    cols = cols or ["email"]
    out = customers
    for c in cols:
        trimmed = F.btrim(F.col(c), F.lit(" "))
        out = out.withColumn(c, F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed))
    return out.select(*customers.columns)


def clean_exposures(exposures: DataFrame) -> DataFrame:
    """Exposures need no repair beyond staging; kept as an explicit step of the build."""
    return exposures


def quarantine(raw_orders: DataFrame, raw_lines: DataFrame, menu: DataFrame, orders: DataFrame) -> DataFrame:
    """Raw orders and lines that cleaning drops, repairs or leaves without an order, and why.

    ``orders`` is the order fact. One row per order (and line) and reason, with the raw rows
    concerned and their amount as delivered. An order without an ID is dropped like a repeated
    one and listed with them. Rows are summed per ID before anything is joined.
    """
    amount = F.col("amount")

    def tally(flag) -> list:
        return [F.count_if(flag), F.sum(F.when(flag, amount))]

    def reasons(df: DataFrame, source: str, item, cases: dict) -> DataFrame:
        found = F.array(*[F.struct(F.lit(reason).alias("reason"), rows.cast("bigint").alias("raw_rows"),
                                   total.cast("decimal(38,2)").alias("amount"))
                          for reason, (rows, total) in cases.items()])
        return df.select(F.lit(source).alias("source"), "order_id", item.cast("bigint").alias("order_item_id"),
                         F.inline(F.filter(found, lambda r: r["raw_rows"] > 0)))

    undated, negative = tally(F.col("undated")), tally(F.col("negative"))
    tills = raw_orders.select(
        F.col("OrderID").alias("order_id"), F.col("TotalAmount").cast("decimal(18,2)").alias("amount"),
        parse_order_date(F.col("OrderDate")).isNull().alias("undated"),
        (F.col("TotalAmount") < 0).alias("negative")).groupBy("order_id").agg(
        F.count("*").alias("n"), F.sum(amount).alias("total"),
        undated[0].alias("undated"), undated[1].alias("undated_total"),
        negative[0].alias("negative"), negative[1].alias("negative_total"))
    repeated = F.when((F.col("n") > 1) | F.col("order_id").isNull(), F.col("n")).otherwise(0)
    dropped = reasons(tills, "shop_orders", F.lit(None), {
        "repeated_order_id": (repeated, F.col("total")),
        "unreadable_date": (F.col("undated"), F.col("undated_total")),
        "negative_total": (F.col("negative"), F.col("negative_total"))})

    known = menu.select("menu_item_id", F.lit(True).alias("known"))
    unknown = tally(F.col("known").isNull())
    lines = raw_lines.select(
        F.col("OrderID").alias("order_id"), F.col("OrderItemID").alias("order_item_id"),
        F.col("MenuItemID").alias("menu_item_id"), F.col("LineTotal").cast("decimal(18,2)").alias("amount")) \
        .join(known, "menu_item_id", "left").groupBy("order_id", "order_item_id").agg(
            F.count("*").alias("n"), F.sum(amount).alias("total"),
            unknown[0].alias("unknown"), unknown[1].alias("unknown_total")) \
        .join(orders.select("order_id", F.lit(True).alias("placed")), "order_id", "left")
    return dropped.unionByName(reasons(lines, "order_lines", F.col("order_item_id"), {
        "unknown_item": (F.col("unknown"), F.col("unknown_total")),
        "order_not_in_fact": (F.when(F.col("placed").isNull(), F.col("n")).otherwise(0), F.col("total"))}))
