"""Every data test reports a row that breaks it. All rows are made up."""

import datetime as dt

from roastline.operators import quality as Q
from roastline.plans import quality, warehouse

D1, D2, LATE = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2030, 1, 1)
ORDERS = "order_id bigint, customer_id bigint, total_amount int"
CUSTOMERS = "customer_id bigint, first_order date, last_order date"


def _marts(spark, orders, customers, menu, assigned, campaigns):
    frame = spark.createDataFrame
    return {"fct_orders": frame(orders, ORDERS), "dim_customers": frame(customers, CUSTOMERS),
            "dim_menu_items": frame(menu, "menu_item_id bigint, category string"),
            "fct_experiment_assignments": frame(assigned, "customer_id bigint, campaign_id bigint"),
            "dim_campaigns": frame(campaigns, "campaign_id bigint")}


def test_each_rule_finds_its_rows(spark):
    marts = _marts(
        spark,
        orders=[(1, 1, 5), (1, 1, 5), (1, 2, 5), (2, None, 5), (None, 1, 5), (None, 1, 5), (3, 77, -5), (4, 1, None)],
        customers=[(1, D1, D2), (2, D2, D1), (2, D1, D1), (3, D1, LATE), (None, None, None)],
        menu=[(1, "Coffee"), (1, "Toys"), (2, "Toys"), (3, "Games"), (None, None)],
        assigned=[(1, 5), (None, 5), (None, 5), (1, None), (88, 6), (1, 6)],
        campaigns=[(5,), (None,)])
    found = {r.test_name: (r.failures, r.passed) for r in Q.quality_report(spark, marts, as_of=D2).collect()}
    assert found == {name: (n, False) for name, n in {
        "unique:dim_customers.customer_id": 1, "not_null:dim_customers.customer_id": 1,
        "unique:fct_orders.order_id": 1, "not_null:fct_orders.order_id": 2,
        "unique:dim_menu_items.menu_item_id": 1, "not_null:dim_menu_items.menu_item_id": 1,
        "not_null:fct_orders.customer_id": 1, "not_null:fct_experiment_assignments.customer_id": 2,
        "not_null:fct_experiment_assignments.campaign_id": 1, "relationships:fct_orders.customer_id": 1,
        "relationships:fct_experiment_assignments.customer_id": 1,
        "relationships:fct_experiment_assignments.campaign_id": 2,
        "accepted_values:dim_menu_items.category": 2, "duplicate_order_check": 2, "negative_total_check": 1,
        "order_date_sanity_check": 2}.items()}
    assert sorted(r.customer_id for r in Q.check_order_dates(marts["dim_customers"], as_of=D2).collect()) == [2, 3]


def test_empty_marts_pass_every_test(spark):
    rows = Q.quality_report(spark, _marts(spark, [], [], [], [], [])).collect()
    assert len(rows) == 16 and all(r.passed and r.failures == 0 for r in rows)


def test_report_of_the_shop_matches_the_single_checks(spark):
    from roastline.plans.inputs import ShopTables
    from tests.conftest import data_dir

    t = ShopTables(spark, data_dir("odd"))
    found = {r.test_name: r.failures for r in quality.data_quality_report(spark, t.source_dir).collect()}
    assert found["not_null:fct_orders.customer_id"] == Q.check_not_null(t.orders_fact, "customer_id").count()
    assert found["relationships:fct_orders.customer_id"] == Q.check_relationship(
        t.orders_fact, "customer_id", t.customer_dimension, "customer_id").count()
    assert found["order_date_sanity_check"] == Q.check_order_dates(t.customer_dimension).count()


def test_stock_counts_keep_every_row(spark, tmp_path):
    counts = [(1, 7, D1, 5), (1, 7, D1, 5), (2, 7, D2, None), (3, 9, D2, -4)]
    spark.createDataFrame(counts, "LocationID bigint, MenuItemID bigint, SnapshotDate date, OnHandQty int") \
        .write.parquet(f"{tmp_path}/inventory.parquet")
    staged = warehouse.inventory_staged(spark, str(tmp_path))
    assert sorted(map(tuple, staged.collect()), key=str) == sorted(counts, key=str)
