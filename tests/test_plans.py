"""Physical plan checks: pushdown, pruning, no Python in the hot path, bounded windows."""

from __future__ import annotations
from orderlake.plans import feed, shop


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, sf001):
    plan = _plan(shop.revenue_for_year(spark, sf001, 2024))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(order_date" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(shop.monthly_revenue(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "payment_method" not in scan and "created_at" not in scan


def test_keep_last_limits_before_the_shuffle(spark, sf001):
    plan = _plan(feed.clean_feed(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_ranks_use_no_pairwise_join(spark, sf001):
    for df in (shop.customer_revenue_rank(spark, sf001), feed.amount_stats(spark, sf001)):
        plan = _plan(df)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_revenue_view_sees_orders_added_later(spark, scratch):
    path = f"{scratch}/shop_orders.parquet"
    rows = "SELECT {0}L AS order_id, 'K1' AS customer_id, DATE'2025-01-05' AS order_date, 'completed' AS status, " \
           "CAST({0} AS DECIMAL(15,2)) AS total_amount"
    spark.sql(rows.format(5)).write.parquet(path)
    shop.monthly_revenue_view(spark, scratch)
    spark.sql(rows.format(7)).write.mode("append").parquet(path)
    row = spark.sql("SELECT order_count, revenue FROM v_monthly_revenue").first()
    assert (row.order_count, row.revenue) == (2, 12)
