"""Data-quality checks. Each returns its violations: empty means the check passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values held by two or more rows, with their row counts."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))
              .filter(F.col("n_records") > 1)
              .select(F.col(col).cast("string").alias("value"), "n_records"))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is NULL, all columns, repeats kept."""
    return df.filter(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row."""
    keys = parent.select(F.col(field).alias(col)).filter(F.col(col).isNotNull())
    return child.filter(F.col(col).isNotNull()).join(keys, col, "left_anti").select(*child.columns)


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """Non-NULL values outside ``values`` (exact comparison), with their row counts."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
              .groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))
              .select(F.col(col).cast("string").alias("value"), "n_records"))


def check_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Order IDs held by two or more rows; NULL counts as one value."""
    return (orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("row_count"))
                  .filter(F.col("row_count") > 1))


def check_non_negative(orders: DataFrame, col: str = "total_amount") -> DataFrame:
    """Rows with the column below zero; zero and NULL pass."""
    return orders.filter(F.col(col) < 0).select("order_id", "customer_id", col)


def _bad_order_dates(as_of) -> Column:
    limit = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    return (F.col("first_order") > F.col("last_order")) | (F.col("last_order") > limit)


def check_order_dates(customer_dim: DataFrame, as_of=None) -> DataFrame:
    """First order after last order, or last order after ``as_of`` (default today)."""
    return customer_dim.filter(_bad_order_dates(as_of)).select("customer_id", "first_order", "last_order")


def check_order_before_join(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders dated before their customer joined."""
    return (orders.select("order_id", "customer_id", "order_date")
                  .join(customers.select("customer_id", "join_date"), "customer_id")
                  .filter(F.col("order_date") < F.col("join_date"))
                  .select("order_id", "customer_id", "order_date", "join_date"))


# The accepted menu categories of the build's tests.
ACCEPTED_CATEGORIES = ("Bakery", "Coffee", "Food", "Tea", "Chocolate", "Cold")


def _failures(counts: dict[str, Column]) -> Column:
    """One row per test from an aggregate's counts."""
    return F.inline(F.array(*[F.struct(F.lit(name).alias("test_name"), F.coalesce(n, F.lit(0)).alias("failures"))
                              for name, n in counts.items()]))


def _key_and_row_tests(df: DataFrame, key: str, keys: dict[str, Column], rows: dict[str, Column]) -> DataFrame:
    """Run a table's tests of its key and of single rows in one pass.

    ``rows`` maps tests to the rows that fail them, ``keys`` to the keys that do, by the key and
    the ``copies`` it has. Rows are summed up per key before they are dealt out.
    """
    names = {test: f"_rows{k}" for k, test in enumerate(rows)}
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"),
                                  *[F.count_if(failed).alias(names[test]) for test, failed in rows.items()])
    return per_key.agg(F.array(*[F.count_if(failed) for failed in keys.values()],
                               *[F.sum(names[test]) for test in rows]).alias("n")).select(
        _failures({test: F.col("n")[k] for k, test in enumerate([*keys, *rows])}))


def quality_report(spark: SparkSession, marts: dict[str, DataFrame], as_of=None) -> DataFrame:
    """Run the build's sixteen data tests over the marts; one row per test.

    ``marts`` maps mart names (fct_orders, dim_customers, dim_menu_items,
    fct_experiment_assignments, dim_campaigns) to DataFrames. ``failures`` counts what the
    single checks above would return, but each mart is read once for all tests of its keys
    and rows; tests against another table or a list of values follow on their own.
    """
    fo, dc, dm = marts["fct_orders"], marts["dim_customers"], marts["dim_menu_items"]
    fa, dcp = marts["fct_experiment_assignments"], marts["dim_campaigns"]
    missing = {c: F.col(c).isNull() for c in ("order_id", "customer_id", "menu_item_id", "campaign_id")}
    repeated = F.col("copies") > 1
    counted = [
        _key_and_row_tests(
            fo, "order_id",
            {"unique:fct_orders.order_id": repeated & ~missing["order_id"], "duplicate_order_check": repeated},
            {"not_null:fct_orders.order_id": missing["order_id"],
             "not_null:fct_orders.customer_id": missing["customer_id"],
             "negative_total_check": F.col("total_amount") < 0}),
        _key_and_row_tests(
            dc, "customer_id", {"unique:dim_customers.customer_id": repeated & ~missing["customer_id"]},
            {"not_null:dim_customers.customer_id": missing["customer_id"],
             "order_date_sanity_check": _bad_order_dates(as_of)}),
        _key_and_row_tests(
            dm, "menu_item_id", {"unique:dim_menu_items.menu_item_id": repeated & ~missing["menu_item_id"]},
            {"not_null:dim_menu_items.menu_item_id": missing["menu_item_id"]}),
        fa.agg(F.array(F.count_if(missing["customer_id"]), F.count_if(missing["campaign_id"])).alias("n")).select(
            _failures({"not_null:fct_experiment_assignments.customer_id": F.col("n")[0],
                       "not_null:fct_experiment_assignments.campaign_id": F.col("n")[1]})),
    ]
    for name, violations in (
            ("relationships:fct_orders.customer_id", check_relationship(fo, "customer_id", dc, "customer_id")),
            ("relationships:fct_experiment_assignments.customer_id",
             check_relationship(fa, "customer_id", dc, "customer_id")),
            ("relationships:fct_experiment_assignments.campaign_id",
             check_relationship(fa, "campaign_id", dcp, "campaign_id")),
            ("accepted_values:dim_menu_items.category",
             check_accepted_values(dm, "category", ACCEPTED_CATEGORIES))):
        counted.append(violations.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("test_name"), "failures"))
    return reduce(DataFrame.unionByName, counted).withColumn("passed", F.col("failures") == 0)


def cleaning_comparison(before_after: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Violations before and after each cleaning step, given (rule, before, after) rows."""
    out = None
    for rule, before, after in before_after:
        row = (before.agg(F.count(F.lit(1)).alias("before"))
                     .withColumn("after", after.agg(F.count(F.lit(1))).scalar())
                     .select(F.lit(rule).alias("rule"), "before", "after"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("removed", F.col("before") - F.col("after"))


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose settlement does not match the till, and payments with no order.

    ``orders`` holds one row per order ID. Approved settlement amounts are summed per
    order and compared with the till total in cents; NULL on one side only is a
    mismatch. ``issue`` is ``no_approved_payment`` (no attempt, or none approved),
    ``amount_mismatch`` or ``payment_without_order``. Both sides are aggregated per
    order ID before the join, so the join pairs at most one row from each side, and the
    full outer join reuses the hash partitioning of the two aggregates.
    """
    approved = F.lower(F.trim("payment_status")) == "approved"
    settled = (payments.filter(F.col("order_id").isNotNull())
               .groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("payment_attempts"),
                    F.count(F.when(approved, F.lit(1))).alias("approved_payments"),
                    F.sum(F.when(approved, F.col("amount").cast("decimal(18,2)")))
                     .alias("approved_amount")))
    till = (orders.filter(F.col("order_id").isNotNull())
            .select("order_id", "store_location_id", "order_date", "total_amount"))
    joined = till.withColumn("_till", F.lit(True)).join(settled, "order_id", "full_outer")
    issue = (F.when(F.col("_till").isNull(), F.lit("payment_without_order"))
              .when(F.coalesce(F.col("approved_payments"), F.lit(0)) == 0,
                    F.lit("no_approved_payment"))
              .when(~F.col("approved_amount").eqNullSafe(F.col("total_amount")),
                    F.lit("amount_mismatch")))
    return (joined.withColumn("issue", issue).filter(F.col("issue").isNotNull())
                  .select("order_id", "store_location_id", "order_date", "total_amount",
                          F.coalesce("payment_attempts", F.lit(0)).alias("payment_attempts"),
                          F.coalesce("approved_payments", F.lit(0)).alias("approved_payments"),
                          "approved_amount", "issue"))
