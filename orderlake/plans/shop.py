"""Shop reports, lookups and listings over customers, products, shop_orders and order_items."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.config import table_path
from orderlake.operators import lookup, profile, reports
from orderlake.sources.tables import read_table

# Defaults used by the runnable jobs below.
DEFAULT_YEAR = 2024
DEFAULT_TOP_ORDERS = 5
DEFAULT_TOP_CUSTOMERS = 10
DEFAULT_RANGE = (_dt.date(2024, 1, 1), _dt.date(2024, 3, 31))
DEFAULT_LOOKUP_ID = "C000000007"


def _orders(spark, folder):
    return read_table(spark, folder, "shop_orders")


def _customers(spark, folder):
    return read_table(spark, folder, "customers")


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders and revenue per calendar month."""
    return reports.monthly_revenue(_orders(spark, folder))


MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       COUNT(*)::BIGINT AS orders,
       CAST(SUM(total_amount) AS DECIMAL(25,2)) AS revenue
FROM shop_orders WHERE status = 'completed'
GROUP BY 1
"""


def revenue_for_year(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Monthly completed orders and revenue for one year (default 2024)."""
    return reports.revenue_for_year(_orders(spark, folder), year)


REVENUE_FOR_YEAR_SQL = """
SELECT CAST(month(order_date) AS INTEGER) AS month, COUNT(*)::BIGINT AS orders,
       CAST(SUM(total_amount) AS DOUBLE) AS revenue
FROM shop_orders
WHERE status = 'completed' AND order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01'
GROUP BY 1
"""


def monthly_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly completed-order figures with month-over-month revenue change."""
    return reports.monthly_revenue_change(_orders(spark, folder))


MONTHLY_REVENUE_CHANGE_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         COUNT(*)::BIGINT AS order_count,
         COUNT(DISTINCT customer_id)::BIGINT AS unique_customers,
         CAST(SUM(total_amount) AS DECIMAL(25,2)) AS revenue
  FROM shop_orders WHERE status = 'completed' GROUP BY 1)
SELECT month, order_count, unique_customers, revenue,
       CAST(ROUND(revenue / order_count, 2) AS DECIMAL(15,2)) AS avg_order_value,
       CAST(revenue - LAG(revenue) OVER (ORDER BY month) AS DECIMAL(25,2)) AS mom_change
FROM m
"""


def monthly_revenue_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register v_monthly_revenue over the orders and query it."""
    return reports.monthly_revenue_view(spark, table_path(folder, "shop_orders"))


MONTHLY_REVENUE_VIEW_SQL = MONTHLY_REVENUE_CHANGE_SQL


def customer_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Completed spend per customer with rank, share and running total."""
    return reports.customer_revenue_rank(_orders(spark, folder), _customers(spark, folder))


CUSTOMER_REVENUE_RANK_SQL = """
WITH s AS (
  SELECT o.customer_id, c.full_name, c.city, COUNT(*)::BIGINT AS order_count,
         CAST(SUM(o.total_amount) AS DECIMAL(25,2)) AS total_spent
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.status = 'completed'
  GROUP BY o.customer_id, c.full_name, c.city)
SELECT customer_id, full_name, city, order_count, total_spent,
       CAST(RANK() OVER (ORDER BY total_spent DESC) AS INTEGER) AS revenue_rank,
       CAST(ROUND(total_spent * 100 / SUM(total_spent) OVER (), 2) AS DECIMAL(7,2)) AS pct_of_total,
       CAST(SUM(total_spent) OVER (ORDER BY total_spent DESC) AS DECIMAL(25,2)) AS running_total
FROM s
"""


def top_customers(spark: SparkSession, folder: str, limit: int = DEFAULT_TOP_CUSTOMERS) -> DataFrame:
    """The customers with the highest completed spend (default 10)."""
    return reports.top_customers(_orders(spark, folder), _customers(spark, folder), limit)


TOP_CUSTOMERS_SQL = """
SELECT o.customer_id, c.full_name, c.city, COUNT(*)::BIGINT AS orders,
       CAST(SUM(o.total_amount) AS DOUBLE) AS total_spent
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.status = 'completed'
GROUP BY o.customer_id, c.full_name, c.city
ORDER BY total_spent DESC, customer_id ASC
LIMIT 10
"""


def top_orders(spark: SparkSession, folder: str, n: int = DEFAULT_TOP_ORDERS) -> DataFrame:
    """The largest completed orders with the buyer's name (default 5)."""
    return reports.top_orders(_orders(spark, folder), _customers(spark, folder), n)


TOP_ORDERS_SQL = """
SELECT o.order_id, c.full_name, o.order_date, o.total_amount, o.status
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.status = 'completed'
ORDER BY o.total_amount DESC, o.order_id ASC
LIMIT 5
"""


def purchase_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of two or more consecutive months with a completed order."""
    return reports.purchase_streaks(_orders(spark, folder), _customers(spark, folder))


PURCHASE_STREAKS_SQL = """
WITH m AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM shop_orders WHERE status = 'completed'),
g AS (
  SELECT customer_id, month,
         year(month) * 12 + month(month)
           - ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY month) AS grp
  FROM m),
r AS (
  SELECT customer_id, COUNT(*)::BIGINT AS consecutive_months,
         MIN(month) AS streak_start, MAX(month) AS streak_end
  FROM g GROUP BY customer_id, grp HAVING COUNT(*) >= 2)
SELECT r.customer_id, c.full_name, r.consecutive_months, r.streak_start, r.streak_end
FROM r JOIN customers c ON r.customer_id = c.customer_id
"""


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyers by cohort month and elapsed months."""
    return reports.cohort_activity(_orders(spark, folder), wrap_years=False)


def cohort_activity_wrapped(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort table with elapsed months wrapped at twelve."""
    return reports.cohort_activity(_orders(spark, folder), wrap_years=True)


_COHORT_BASE = """
WITH m AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM shop_orders WHERE status = 'completed'),
c AS (
  SELECT customer_id, month, MIN(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m)
"""

COHORT_ACTIVITY_SQL = _COHORT_BASE + """
SELECT cohort_month,
       CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month))
            AS INTEGER) AS months_since_join,
       COUNT(DISTINCT customer_id)::BIGINT AS active_customers
FROM c GROUP BY 1, 2
"""

COHORT_ACTIVITY_WRAPPED_SQL = _COHORT_BASE + """
SELECT cohort_month,
       CAST(((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month))) % 12
            AS INTEGER) AS months_since_join,
       COUNT(DISTINCT customer_id)::BIGINT AS active_customers
FROM c GROUP BY 1, 2
"""


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product sales over completed and processing orders, ranked in category."""
    return reports.product_performance(read_table(spark, folder, "order_items"),
                                       read_table(spark, folder, "products"),
                                       _orders(spark, folder))


PRODUCT_PERFORMANCE_SQL = """
WITH l AS (
  SELECT i.*, p.category, p.product_name
  FROM order_items i
  JOIN products p ON i.product_id = p.product_id
  JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.status IN ('completed', 'processing')),
a AS (
  SELECT product_id, category, product_name,
         SUM(quantity)::BIGINT AS total_sold,
         CAST(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price * (100 - discount_pct) / 100)
              AS DECIMAL(38,6)) AS net_revenue,
         CAST(SUM(discount_pct) AS DOUBLE) / COUNT(*) AS avg_discount,
         COUNT(DISTINCT order_id)::BIGINT AS order_count,
         SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS gross
  FROM l GROUP BY product_id, category, product_name)
SELECT category, product_name, product_id, total_sold, net_revenue, avg_discount, order_count,
       CAST(RANK() OVER (PARTITION BY category ORDER BY gross DESC) AS INTEGER) AS rank_in_category
FROM a
"""


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products bought in the same order, and how much more often than by chance."""
    return reports.products_bought_together(*(read_table(spark, folder, t) for t in ("order_items", "shop_orders", "products")))


def unordered_products(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog products that no order item refers to."""
    return reports.unordered_products(read_table(spark, folder, "products"),
                                      read_table(spark, folder, "order_items"))


UNORDERED_PRODUCTS_SQL = """
SELECT product_id, product_name, category, price FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.product_id)
"""


def customer_search_page(spark: SparkSession, folder: str, city: str | None = "hà nội",
                         search: str | None = None, page: int = 1,
                         page_size: int = 20) -> DataFrame:
    """First page of active customers whose city contains 'hà nội' (any case)."""
    return lookup.customer_search_page(_customers(spark, folder), city, search, page, page_size)


def lookup_customer(spark: SparkSession, folder: str,
                    customer_id: str = DEFAULT_LOOKUP_ID) -> DataFrame:
    """One customer by id (default the busiest buyer)."""
    return lookup.lookup_customer(_customers(spark, folder), customer_id)


LOOKUP_CUSTOMER_SQL = """
SELECT customer_id, full_name, email, phone, city, is_active, created_at
FROM customers WHERE customer_id = 'C000000007'
"""


def orders_between(spark: SparkSession, folder: str, start=DEFAULT_RANGE[0],
                   end=DEFAULT_RANGE[1], status: str | None = None) -> DataFrame:
    """Orders of the first quarter of 2024 (inclusive bounds)."""
    return lookup.orders_between(_orders(spark, folder), start, end, status)


ORDERS_BETWEEN_SQL = """
SELECT * FROM shop_orders WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""


def list_orders_page(spark: SparkSession, folder: str, status: str | None = "completed",
                     date_from=DEFAULT_RANGE[0], date_to=None, page: int = 2,
                     page_size: int = 20) -> DataFrame:
    """Page 2 of completed orders from 2024-01-01 on, ordered by order_id."""
    return lookup.list_orders_page(_orders(spark, folder), status, date_from, date_to, page,
                                   page_size)


LIST_ORDERS_PAGE_SQL = """
WITH m AS (
  SELECT order_id, customer_id, order_date, status, total_amount, created_at
  FROM shop_orders WHERE status = 'completed' AND order_date >= DATE '2024-01-01'),
t AS (SELECT COUNT(*)::BIGINT AS total FROM m),
p AS (SELECT * FROM m ORDER BY order_id LIMIT 20 OFFSET 20)
SELECT p.*, t.total, 2 AS page, 20 AS page_size, CAST(ceil(t.total / 20.0) AS BIGINT) AS pages
FROM t LEFT JOIN p ON TRUE
"""


def customer_city_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of each customer city, to plan a clean-up of the city column."""
    return profile.city_spellings(_customers(spark, folder))


CUSTOMER_CITY_SPELLINGS_SQL = r"""
WITH f AS (
  SELECT city AS spelling,
    regexp_replace(trim(regexp_replace(regexp_replace(
      lower(strip_accents(replace(replace(city, 'đ', 'd'), 'Đ', 'D'))),
      '[.,\-_/]', ' ', 'g'), '[\s\p{Z}]+', ' ', 'g')), '^(thanh pho|tp|tinh) ', '') AS k
  FROM customers WHERE city IS NOT NULL),
g AS (
  SELECT CASE WHEN k = '' THEN NULL
              WHEN k IN ('hcm', 'tphcm', 'sai gon', 'saigon', 'sg') THEN 'ho chi minh'
              WHEN k = 'hn' THEN 'ha noi' ELSE k END AS city_key,
         spelling, COUNT(*)::BIGINT AS customers
  FROM f GROUP BY 1, 2)
SELECT city_key, spelling, customers,
  COUNT(*) OVER (PARTITION BY city_key)::BIGINT AS spellings,
  SUM(customers) OVER (PARTITION BY city_key)::BIGINT AS city_customers,
  row_number() OVER (PARTITION BY city_key ORDER BY customers DESC, spelling) = 1 AS is_most_common
FROM g
"""
