"""Reports over small made-up shop tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlake.operators import constraints, reports, sets

ORDER_SCHEMA = "order_id long, customer_id string, order_date date, status string, total_amount decimal(15,2)"


def _orders(spark, rows):
    return spark.createDataFrame([(i, c, dt.date.fromisoformat(d), s, Decimal(a)) for i, c, d, s, a in rows],
                                 ORDER_SCHEMA)


def test_cohorts_over_more_than_a_year(spark):
    orders = _orders(spark, [
        (1, "ann", "2022-11-30", "completed", 10), (2, "ann", "2022-11-02", "completed", 10),
        (3, "ann", "2023-11-01", "completed", 10), (4, "ann", "2024-01-15", "completed", 10),
        (5, "bob", "2022-11-05", "completed", 10), (6, "bob", "2023-01-31", "completed", 10),
        (7, "cid", "2022-10-01", "cancelled", 10), (8, "cid", "2023-02-01", "completed", 10)])
    november, february = dt.date(2022, 11, 1), dt.date(2023, 2, 1)
    plain = {(r.cohort_month, r.months_since_join): r.active_customers for r in reports.cohort_activity(orders).collect()}
    assert plain == {(november, 0): 2, (november, 2): 1, (november, 12): 1, (november, 14): 1, (february, 0): 1}
    # modulo twelve, month 12 falls on 0, where ann already counts, and month 14 on 2
    wrapped = {(r.cohort_month, r.months_since_join): r.active_customers
               for r in reports.cohort_activity(orders, wrap_years=True).collect()}
    assert wrapped == {(november, 0): 2, (november, 2): 2, (february, 0): 1}


def test_product_performance(spark):
    orders = _orders(spark, [(1, "a", "2024-01-01", "completed", 1), (2, "a", "2024-01-01", "processing", 1),
                             (3, "a", "2024-01-01", "refunded", 1)])
    products = spark.createDataFrame([(1, "pen", "office"), (2, "ink", "office"), (3, "cup", "home"), (4, "mat", "home")],
                                     "product_id long, product_name string, category string")
    items = spark.createDataFrame(
        [(1, 1, 2, Decimal(100), Decimal(10)), (1, 1, 1, Decimal(100), Decimal(0)), (2, 2, 3, Decimal(100), Decimal(50)),
         (2, 3, 1, Decimal(7), Decimal(0)), (3, 4, 9, Decimal(900), Decimal(0))],
        "order_id long, product_id long, quantity int, unit_price decimal(15,2), discount_pct decimal(5,2)")
    found = {r.product_name: (r.total_sold, r.net_revenue, r.avg_discount, r.order_count, r.rank_in_category)
             for r in reports.product_performance(items, products, orders).collect()}
    # pen and ink both gross 300, so they share the first rank; mat was only in a refunded order
    assert found == {"pen": (3, Decimal(280), 5.0, 1, 1), "ink": (3, Decimal(150), 50.0, 1, 1), "cup": (1, Decimal(7), 0.0, 1, 1)}


def test_product_performance_holds_no_table_of_all_orders_and_products(spark):
    orders = _orders(spark, [(1, "a", "2024-01-01", "completed", 1)])
    items = spark.createDataFrame([(1, 1, 1, Decimal(1), Decimal(0))], "order_id long, product_id long, quantity int, "
                                  "unit_price decimal(15,2), discount_pct decimal(5,2)")
    products = spark.createDataFrame([(1, "pen", "office")], "product_id long, product_name string, category string")
    plan = reports.product_performance(items, products, orders)._jdf.queryExecution().executedPlan().toString()
    keys = [line.split("keys=[")[1].split("]")[0] for line in plan.splitlines() if "Aggregate(keys=[" in line]
    assert keys and not any("order_id" in k for k in keys)



def test_top_orders(spark):
    customers = spark.createDataFrame([("a", "Ann"), ("b", "Bob")], "customer_id string, full_name string")
    orders = _orders(spark, [
        (1, "a", "2024-01-01", "completed", 50), (2, "a", "2024-01-02", "completed", 90),
        (3, "a", "2024-01-03", "completed", 50), (4, "b", "2024-01-04", "completed", 50),
        (5, "b", "2024-01-05", "pending", 900), (6, "gone", "2024-01-06", "completed", 800)])
    assert [(r.order_id, r.full_name) for r in reports.top_orders(orders, customers, 3).collect()] == \
        [(2, "Ann"), (1, "Ann"), (3, "Ann")]
    assert [r.order_id for r in reports.top_orders(orders, customers, 9).collect()] == [2, 1, 3, 4]


def test_orphans(spark):
    tables = {
        "customers": spark.createDataFrame([("a",)], "customer_id string"),
        "products": spark.createDataFrame([(1,)], "product_id long"),
        "shop_orders": spark.createDataFrame([(1, "a"), (2, "x"), (3, None)], "order_id long, customer_id string"),
        "order_items": spark.createDataFrame([(1, 1, 1), (2, 9, 1), (3, 2, 8), (4, None, None)],
                                             "item_id long, order_id long, product_id long")}
    assert {tuple(r) for r in constraints.find_orphan_rows(tables).collect()} == {
        ("shop_orders.customer_id", "2", "x"), ("order_items.order_id", "2", "9"), ("order_items.product_id", "3", "8")}


def test_id_sets(spark):
    source = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "customer_id string")
    target = spark.createDataFrame([("b",), ("c",), ("c",), (None,)], "customer_id string")

    def ids(df):
        return sorted(r.customer_id for r in df.collect())

    assert ids(sets.missing_in_target(source, target)) == ["a"]
    assert ids(sets.extra_in_target(source, target)) == ["c"]
    assert ids(sets.common_ids(source, target)) == ["b"]
    assert {tuple(r) for r in sets.sync_plan(source, target).collect()} == {("a", "insert"), ("b", "update"), ("c", "delete")}


def test_revenue_of_the_last_year_there_is(spark):
    orders = _orders(spark, [(1, "a", "9999-12-31", "completed", 5), (2, "a", "9999-01-01", "completed", 7),
                             (3, "a", "9998-12-31", "completed", 9), (4, "a", "9999-12-31", "pending", 9)])
    assert [tuple(r) for r in reports.revenue_for_year(orders, 9999).orderBy("month").collect()] == [(1, 1, 7.0), (12, 1, 5.0)]
    assert reports.revenue_for_year(orders, 12_000).collect() == []
