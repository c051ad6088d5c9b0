"""Shop analytics over the constrained order tables.

Aggregations run before joins (customer names are attached to per-customer
totals, not to orders), so a hot customer is reduced by partial aggregation
and the joins carry one row per customer.  Global ranks and running totals use
:mod:`orderlake.operators.ordering` instead of an unpartitioned window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.config import frozen
from orderlake.operators.common import completed, with_scalars
from orderlake.operators.ordering import rank_with_running_total


def _month(col: str = "order_date"):
    return F.trunc(F.col(col), "month")


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per calendar month: month, orders, revenue."""
    return (completed(orders).groupBy(_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast("decimal(25,2)").alias("revenue")))


def revenue_for_year(orders: DataFrame, year: int = 2024) -> DataFrame:
    """Monthly completed orders and revenue (double) for one calendar year.

    The year is written as a date range so the filter reaches the Parquet scan.
    Years beyond 1 to 9999 have no orders.
    """
    in_year = F.lit(False)
    if _dt.MINYEAR <= year <= _dt.MAXYEAR:
        in_year = F.col("order_date").between(F.lit(_dt.date(year, 1, 1)), F.lit(_dt.date(year, 12, 31)))
    rows = completed(orders).where(in_year)
    return (rows.groupBy(F.month("order_date").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast("double").alias("revenue")))


def monthly_revenue_change(orders: DataFrame) -> DataFrame:
    """Monthly completed-order figures and the change from the previous month present.

    The lag runs over the monthly aggregate (one row per month), which stays
    small whatever the order volume.
    """
    monthly = (completed(orders).groupBy(_month().alias("month"))
               .agg(F.count(F.lit(1)).alias("order_count"),
                    F.count_distinct("customer_id").alias("unique_customers"),
                    F.sum("total_amount").cast("decimal(25,2)").alias("revenue")))
    w = Window.orderBy("month")
    return monthly.select(
        "month", "order_count", "unique_customers", "revenue",
        F.round(F.col("revenue") / F.col("order_count"), 2).cast("decimal(15,2)")
        .alias("avg_order_value"),
        (F.col("revenue") - F.lag("revenue").over(w)).cast("decimal(25,2)").alias("mom_change"))


def _customer_spend(orders: DataFrame) -> DataFrame:
    return (completed(orders).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").cast("decimal(25,2)").alias("total_spent")))


def customer_revenue_rank(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed spend per customer with gap rank, share of total and running total."""
    spend = _customer_spend(orders).join(
        customers.select("customer_id", "full_name", "city"), "customer_id", "inner")
    ranked = rank_with_running_total(spend, "total_spent", "revenue_rank", "running_total")
    grand = spend.agg(F.sum("total_spent").alias("_grand"))
    out = with_scalars(ranked, grand)
    pct = F.round(F.col("total_spent") * F.lit(100) / F.col("_grand"), 2)
    return out.select("customer_id", "full_name", "city", "order_count", "total_spent",
                      F.col("revenue_rank").cast("int").alias("revenue_rank"),
                      pct.cast("decimal(7,2)").alias("pct_of_total"),
                      F.col("running_total").cast("decimal(25,2)").alias("running_total"))


def top_customers(orders: DataFrame, customers: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` customers with the highest completed spend (1 to 50)."""
    if not isinstance(limit, int) or not 1 <= limit <= 50:
        raise ValueError("limit must be an integer from 1 to 50")
    spend = _customer_spend(orders).join(
        customers.select("customer_id", "full_name", "city"), "customer_id", "inner")
    return (spend.select("customer_id", "full_name", "city",
                         F.col("order_count").alias("orders"),
                         F.col("total_spent").cast("double").alias("total_spent"))
            .orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
            .limit(limit))


def top_orders(orders: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest completed orders with the buyer's name; ties by order_id.

    At most ``n`` orders of a customer can be among them, so only those meet the names.
    """
    largest = Window.partitionBy("customer_id").orderBy(F.col("total_amount").desc(), F.col("order_id").asc())
    named = completed(orders).withColumn("_n", F.row_number().over(largest)).where(F.col("_n") <= n).join(customers.select("customer_id", "full_name"),
                                   "customer_id", "inner")
    return (named.select("order_id", "full_name", "order_date", "total_amount", "status")
            .orderBy(F.col("total_amount").desc(), F.col("order_id").asc())
            .limit(n))


def _months_index(col):
    return F.year(col) * 12 + F.month(col)


def purchase_streaks(orders: DataFrame, customers: DataFrame, min_months: int = 2) -> DataFrame:
    """Maximal runs of consecutive months with a completed order, per customer.

    Orders are first reduced to distinct (customer, month) pairs, so a
    customer contributes at most one row per month to the per-customer window.
    """
    months = (completed(orders)
              .select("customer_id", _month().alias("month")).distinct())
    w = Window.partitionBy("customer_id").orderBy("month")
    runs = (months.withColumn("_grp", _months_index(F.col("month")) - F.row_number().over(w))
            .groupBy("customer_id", "_grp")
            .agg(F.count(F.lit(1)).alias("consecutive_months"),
                 F.min("month").alias("streak_start"), F.max("month").alias("streak_end"))
            .where(F.col("consecutive_months") >= min_months))
    return (runs.join(customers.select("customer_id", "full_name"), "customer_id", "inner")
            .select("customer_id", "full_name",
                    F.col("consecutive_months").cast("long").alias("consecutive_months"),
                    "streak_start", "streak_end"))


def cohort_activity(orders: DataFrame, wrap_years: bool = False) -> DataFrame:
    """Distinct buyers per cohort month and months since their first completed order.

    With ``wrap_years`` the month difference is taken modulo 12 before counting.
    """
    months = (completed(orders)
              .select("customer_id", _month().alias("month")).distinct())
    w = Window.partitionBy("customer_id")
    with_cohort = months.withColumn("cohort_month", F.min("month").over(w))
    since = _months_index(F.col("month")) - _months_index(F.col("cohort_month"))
    if wrap_years:
        since = F.pmod(since, F.lit(12))
    grouped = with_cohort.select("customer_id", "cohort_month",
                                 since.cast("int").alias("months_since_join"))
    if wrap_years:
        agg = F.count_distinct("customer_id")
    else:
        agg = F.count(F.lit(1))
    return (grouped.groupBy("cohort_month", "months_since_join")
            .agg(agg.cast("long").alias("active_customers")))


def product_performance(items: DataFrame, products: DataFrame, orders: DataFrame,
                        statuses=("completed", "processing")) -> DataFrame:
    """Per product over completed and processing orders, ranked in category by gross revenue.

    Items are reduced to one row per product before the catalog is joined.
    """
    open_orders = orders.where(F.col("status").isin(list(statuses))).select("order_id")
    # An order counts at the first of its lines for a product.  Lines are sorted for that, which takes far less
    # memory than a distinct count: that holds the sums of every order and product in a hash table.
    same = Window.partitionBy("order_id", "product_id").orderBy("product_id")
    lines = items.join(open_orders, "order_id", "inner").withColumn("_line", F.row_number().over(same))
    qty = F.col("quantity").cast("decimal(10,0)")
    gross_line = qty * F.col("unit_price")
    net_line = gross_line * (F.lit(100) - F.col("discount_pct")) / F.lit(100)
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("total_sold"),
        F.sum(net_line).cast("decimal(38,6)").alias("net_revenue"),
        (F.sum("discount_pct") / F.count(F.lit(1))).cast("double").alias("avg_discount"),
        F.count_if(F.col("_line") == 1).alias("order_count"),
        F.sum(gross_line).alias("_gross"))
    catalog = products.select("product_id", "product_name", "category")
    joined = per_product.join(catalog, "product_id", "inner")
    w = Window.partitionBy("category").orderBy(F.col("_gross").desc())
    return joined.select("category", "product_name", "product_id", "total_sold",
                         "net_revenue", "avg_discount", "order_count",
                         F.rank().over(w).cast("int").alias("rank_in_category"))


def unordered_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Catalog products no order item refers to.

    Item product ids are reduced to distinct values first, so the anti join
    compares the catalog with at most one row per referenced product.
    """
    used = items.select("product_id").distinct()
    return (products.join(used, "product_id", "left_anti")
            .select("product_id", "product_name", "category", "price"))


def monthly_revenue_view(spark, orders_path: str, name: str = "v_monthly_revenue") -> DataFrame:
    """Register the monthly revenue report over a Parquet table as a temporary view.

    The view is SQL text over the table's folder, so every query of it lists the
    folder anew and sees orders added since.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {name} AS
        WITH monthly AS (
          SELECT CAST(trunc(order_date, 'month') AS DATE) AS month, count(*) AS order_count,
                 count(DISTINCT customer_id) AS unique_customers,
                 CAST(sum(total_amount) AS DECIMAL(25,2)) AS revenue
          FROM parquet.`{orders_path.replace("`", "``")}` WHERE status = 'completed' GROUP BY 1)
        SELECT month, order_count, unique_customers, revenue,
               CAST(round(revenue / order_count, 2) AS DECIMAL(15,2)) AS avg_order_value,
               CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DECIMAL(25,2)) AS mom_change
        FROM monthly""")
    return spark.table(name)


def products_bought_together(items: DataFrame, orders: DataFrame, products: DataFrame,
                             statuses=("completed", "processing"), block: int = 1000) -> DataFrame:
    """Pairs of products held by one order: orders with both and with each, and ``lift``, how many times more
    often they meet than by chance.

    The products of an order are dealt into blocks of about ``block``, and every two blocks meet in
    a group of their own, so an order of very many products is spread over many tasks.
    """
    open_orders = orders.where(F.col("status").isin(list(statuses))).select("order_id")
    held = frozen(items.select("order_id", "product_id").join(open_orders, "order_id", "left_semi")
                  .join(products.select("product_id"), "product_id", "left_semi").distinct())
    sizes = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = held.join(sizes, "order_id").withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = dealt.select("order_id", F.col("own").alias("i"), every.alias("j"), F.col("product_id").alias("product_a"))
    second = dealt.select("order_id", every.alias("i"), F.col("own").alias("j"), F.col("product_id").alias("product_b"))
    pairs = (first.join(second, ["order_id", "i", "j"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both")))
    counts, n = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")), sizes.count()
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"product_{side}")
    lift = (F.col("orders_both") * F.lit(n)).cast("double") / (F.col("orders_a") * F.col("orders_b")).cast("double")
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
