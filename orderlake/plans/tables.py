"""Jobs that check, load and change the shop tables, and plan id syncs.

Jobs that produce a table's next state write it under the session's checkpoint
folder (shared storage on a cluster) and return the reported rows.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import scratch_path
from orderlake.operators import batches, changes, constraints, sets
from orderlake.schemas import CUSTOMERS
from orderlake.sinks.files import write_parquet
from orderlake.sources.tables import read_table

log = logging.getLogger(__name__)

# Fixed run time for the registered jobs, so their outputs are reproducible.
DEFAULT_NOW = _dt.datetime(2026, 1, 1, 0, 0, 0)
SHOP = ("customers", "products", "shop_orders", "order_items")
REQUEST_ORDER = ("received_at", "request_id")


def shop_tables(spark: SparkSession, folder: str) -> dict:
    return {name: read_table(spark, folder, name) for name in SHOP}


def _write_and_analyze(spark: SparkSession, df: DataFrame, path: str, name: str) -> str:
    """Write a table, register it under a fresh name and compute its statistics."""
    write_parquet(df, path)
    table = f"{name}_{uuid.uuid4().hex[:8]}"
    spark.catalog.createTable(table, path=path, source="parquet")
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")
    return table


# --- constraints --------------------------------------------------------------------

def check_row_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Row rule violations of the four shop tables."""
    return constraints.check_row_rules(shop_tables(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated values of the shop tables' unique keys."""
    return constraints.check_unique_keys(shop_tables(spark, folder))


def find_orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows without a parent, for the three relationships."""
    return constraints.find_orphan_rows(shop_tables(spark, folder))


def load_shop_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four tables under their constraints; write them and the rejects."""
    loaded, rejected = constraints.load_shop_tables(shop_tables(spark, folder))
    root = scratch_path(spark, "loaded-shop")
    for name, df in loaded.items():
        _write_and_analyze(spark, df, f"{root}/{name}", name)
    write_parquet(rejected, f"{root}/rejected_rows")
    log.info("loaded shop tables under %s", root)
    return spark.read.parquet(f"{root}/rejected_rows")


# --- candidates and inserts -------------------------------------------------------------

def conform_customer_requests(spark: SparkSession, folder: str,
                              now: _dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Sign-up requests cast to the customers schema with defaults filled in."""
    return changes.conform_table(read_table(spark, folder, "customer_requests"), CUSTOMERS, now)


def validate_customer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Field errors of every sign-up request."""
    return changes.validate_customers(read_table(spark, folder, "customer_requests"))


def register_customers(spark: SparkSession, folder: str,
                       now: _dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Outcome per sign-up request; writes the next customers table."""
    outcomes, next_customers = changes.register_customers(
        read_table(spark, folder, "customers"), read_table(spark, folder, "customer_requests"),
        now)
    write_parquet(next_customers, scratch_path(spark, "registered-customers"))
    return outcomes


def insert_customers_ignore(spark: SparkSession, folder: str,
                            now: _dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Next customers table after inserting requests that clash with nobody."""
    return changes.insert_ignore(read_table(spark, folder, "customers"),
                                 read_table(spark, folder, "customer_requests"), now)


# --- updates, merges, deletes ----------------------------------------------------------

DEFAULT_STATUS_CHANGE = ("pending", _dt.date(2023, 1, 1), "cancelled")


def update_order_status(spark: SparkSession, folder: str, ids: DataFrame | list | None = None,
                        status: str = DEFAULT_STATUS_CHANGE[2]) -> DataFrame:
    """Set a status on given orders; by default cancel orders pending since before 2023."""
    orders = read_table(spark, folder, "shop_orders")
    if ids is None:
        ids = orders.where((F.col("status") == DEFAULT_STATUS_CHANGE[0])
                           & (F.col("order_date") < F.lit(DEFAULT_STATUS_CHANGE[1]))
                           ).select("order_id")
    return changes.update_order_status(orders, ids, status)


def order_status_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all status events into the orders; writes the table and the quarantine."""
    merged, quarantine = changes.order_status_merge(read_table(spark, folder, "shop_orders"),
                                                    read_table(spark, folder, "order_updates"))
    root = scratch_path(spark, "status-merge")
    write_parquet(quarantine, f"{root}/quarantine")
    write_parquet(merged, f"{root}/shop_orders")
    return spark.read.parquet(f"{root}/shop_orders")


DEFAULT_DELETE = ("cancelled", _dt.date(2023, 1, 1))


def delete_orders_cascade(spark: SparkSession, folder: str, condition=None) -> DataFrame:
    """Delete old cancelled orders and their items; returns the next order_items."""
    orders = read_table(spark, folder, "shop_orders")
    items = read_table(spark, folder, "order_items")
    if condition is None:
        condition = (F.col("status") == DEFAULT_DELETE[0]) & (
            F.col("order_date") < F.lit(DEFAULT_DELETE[1]))
    next_orders, next_items = changes.delete_cascade(orders, items, condition)
    write_parquet(next_orders, scratch_path(spark, "orders-after-delete"))
    return next_items


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 price history per product; writes the history table."""
    history = changes.product_price_history(read_table(spark, folder, "products"),
                                            read_table(spark, folder, "price_changes"))
    path = scratch_path(spark, "price-history")
    write_parquet(history, path)
    return spark.read.parquet(path)


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Status versions of every order from its valid events, to see how long
    orders stay in each status."""
    return changes.order_status_history(read_table(spark, folder, "shop_orders"),
                                        read_table(spark, folder, "order_updates"))


ORDER_STATUS_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT u.order_id, u.update_id, u.status, u.updated_at FROM order_updates u
  WHERE u.status IN ('pending','processing','completed','cancelled','refunded')
    AND EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = u.order_id)),
e AS (
  SELECT *, LAG(status) OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS prev
  FROM v),
s AS (SELECT * FROM e WHERE prev IS NULL OR prev <> status),
h AS (
  SELECT order_id, status, updated_at AS valid_from,
    LEAD(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS valid_to,
    update_id AS opened_by
  FROM s)
SELECT order_id, status, valid_from, valid_to, valid_to IS NULL AS is_current, opened_by FROM h
"""


def apply_change_batches(spark: SparkSession, folder: str,
                         now: _dt.datetime | None = None) -> DataFrame:
    """Apply weekly batches all-or-nothing; writes violations and final tables.

    Inserted customers are dated ``now``, by default the time of the run.
    """
    result = batches.apply_change_batches(
        read_table(spark, folder, "customers"), read_table(spark, folder, "shop_orders"),
        read_table(spark, folder, "customer_requests"), read_table(spark, folder, "order_updates"),
        now or _dt.datetime.now())
    root = scratch_path(spark, "change-batches")
    write_parquet(result["report"], f"{root}/batch_report")
    write_parquet(result["violations"], f"{root}/violations")
    write_parquet(result["customers"], f"{root}/customers")
    write_parquet(result["orders"], f"{root}/shop_orders")
    return spark.read.parquet(f"{root}/batch_report")


# --- id sets -----------------------------------------------------------------------------

def _source_target(spark, folder):
    return (read_table(spark, folder, "customer_requests").select("customer_id"),
            read_table(spark, folder, "customers").select("customer_id"))


def distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer ids that placed orders."""
    return sets.distinct_ids(read_table(spark, folder, "shop_orders"), ["customer_id"])


def missing_in_target(spark: SparkSession, folder: str) -> DataFrame:
    """Requested customer ids the customers table lacks."""
    return sets.missing_in_target(*_source_target(spark, folder))


def extra_in_target(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids no request names."""
    return sets.extra_in_target(*_source_target(spark, folder))


def common_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids both requested and present."""
    return sets.common_ids(*_source_target(spark, folder))


def customer_sync_plan(spark: SparkSession, folder: str) -> DataFrame:
    """insert / update / delete per customer id."""
    return sets.sync_plan(*_source_target(spark, folder))


# --- DuckDB statements of the same results ---------------------------------------

_EMAIL_RE = r"(?i)[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}"

CHECK_ROW_RULES_SQL = r"""
WITH r AS (
  SELECT 'customers' AS table_name, customer_id AS row_key, unnest([
    CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END,
    CASE WHEN full_name IS NULL THEN 'not_null:full_name' END,
    CASE WHEN email IS NULL THEN 'not_null:email' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN updated_at IS NULL THEN 'not_null:updated_at' END,
    CASE WHEN is_active IS NULL THEN 'not_null:is_active' END,
    CASE WHEN length(customer_id) > 20 THEN 'max_length:customer_id' END,
    CASE WHEN length(full_name) > 200 THEN 'max_length:full_name' END,
    CASE WHEN length(email) > 200 THEN 'max_length:email' END,
    CASE WHEN length(phone) > 20 THEN 'max_length:phone' END,
    CASE WHEN length(city) > 100 THEN 'max_length:city' END,
    CASE WHEN NOT regexp_full_match(customer_id, 'C[0-9]{3,}') THEN 'customer_id_pattern' END,
    CASE WHEN NOT regexp_full_match(email, 'EMAIL') THEN 'email_pattern' END]) AS rule
  FROM customers
  UNION ALL
  SELECT 'products', CAST(product_id AS VARCHAR), unnest([
    CASE WHEN product_id IS NULL THEN 'not_null:product_id' END,
    CASE WHEN product_name IS NULL THEN 'not_null:product_name' END,
    CASE WHEN category IS NULL THEN 'not_null:category' END,
    CASE WHEN price IS NULL THEN 'not_null:price' END,
    CASE WHEN stock_qty IS NULL THEN 'not_null:stock_qty' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN length(product_name) > 200 THEN 'max_length:product_name' END,
    CASE WHEN length(category) > 100 THEN 'max_length:category' END,
    CASE WHEN price < 0 THEN 'price_non_negative' END,
    CASE WHEN stock_qty < 0 THEN 'stock_non_negative' END])
  FROM products
  UNION ALL
  SELECT 'shop_orders', CAST(order_id AS VARCHAR), unnest([
    CASE WHEN order_id IS NULL THEN 'not_null:order_id' END,
    CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END,
    CASE WHEN order_date IS NULL THEN 'not_null:order_date' END,
    CASE WHEN status IS NULL THEN 'not_null:status' END,
    CASE WHEN total_amount IS NULL THEN 'not_null:total_amount' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN updated_at IS NULL THEN 'not_null:updated_at' END,
    CASE WHEN length(customer_id) > 20 THEN 'max_length:customer_id' END,
    CASE WHEN length(status) > 20 THEN 'max_length:status' END,
    CASE WHEN length(payment_method) > 50 THEN 'max_length:payment_method' END,
    CASE WHEN status NOT IN ('pending','processing','completed','cancelled','refunded')
         THEN 'status_allowed' END,
    CASE WHEN total_amount < 0 THEN 'total_non_negative' END])
  FROM shop_orders
  UNION ALL
  SELECT 'order_items', CAST(item_id AS VARCHAR), unnest([
    CASE WHEN item_id IS NULL THEN 'not_null:item_id' END,
    CASE WHEN order_id IS NULL THEN 'not_null:order_id' END,
    CASE WHEN product_id IS NULL THEN 'not_null:product_id' END,
    CASE WHEN quantity IS NULL THEN 'not_null:quantity' END,
    CASE WHEN unit_price IS NULL THEN 'not_null:unit_price' END,
    CASE WHEN discount_pct IS NULL THEN 'not_null:discount_pct' END,
    CASE WHEN quantity <= 0 THEN 'quantity_positive' END,
    CASE WHEN unit_price < 0 THEN 'unit_price_non_negative' END,
    CASE WHEN discount_pct < 0 OR discount_pct > 100 THEN 'discount_range' END])
  FROM order_items)
SELECT table_name, row_key, rule FROM r WHERE rule IS NOT NULL
""".replace("EMAIL", _EMAIL_RE)

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'customers.customer_id' AS key_name, customer_id AS key_value, COUNT(*)::BIGINT AS n
FROM customers WHERE customer_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'customers.email', email, COUNT(*) FROM customers WHERE email IS NOT NULL
  GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'products.product_id', CAST(product_id AS VARCHAR), COUNT(*) FROM products
  WHERE product_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'shop_orders.order_id', CAST(order_id AS VARCHAR), COUNT(*) FROM shop_orders
  WHERE order_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'order_items.item_id', CAST(item_id AS VARCHAR), COUNT(*) FROM order_items
  WHERE item_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1
UNION ALL SELECT 'order_items.order_id,product_id', CAST(order_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR),
  COUNT(*) FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY order_id, product_id HAVING COUNT(*) > 1
"""

FIND_ORPHAN_ROWS_SQL = """
SELECT 'shop_orders.customer_id' AS relationship, CAST(o.order_id AS VARCHAR) AS child_key,
  o.customer_id AS missing_value
FROM shop_orders o WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'order_items.order_id', CAST(i.item_id AS VARCHAR), CAST(i.order_id AS VARCHAR)
FROM order_items i WHERE i.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'order_items.product_id', CAST(i.item_id AS VARCHAR), CAST(i.product_id AS VARCHAR)
FROM order_items i WHERE i.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""

CONFORM_CUSTOMER_REQUESTS_SQL = """
SELECT customer_id, full_name, email, phone, city,
  TIMESTAMPTZ '2026-01-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS updated_at,
  true AS is_active
FROM customer_requests
"""

VALIDATE_CUSTOMER_REQUESTS_SQL = r"""
SELECT request_id, customer_id, full_name, email, phone, city,
  list_filter([
    CASE WHEN customer_id IS NULL OR NOT regexp_full_match(customer_id, 'C[0-9]{3,}') THEN 'customer_id' END,
    CASE WHEN full_name IS NULL OR length(full_name) < 2 OR length(full_name) > 200 THEN 'full_name' END,
    CASE WHEN email IS NULL OR NOT regexp_full_match(email, 'EMAIL') THEN 'email' END,
    CASE WHEN phone IS NOT NULL AND NOT regexp_full_match(phone, '0[0-9]{9}') THEN 'phone' END],
    lambda x: x IS NOT NULL) AS errors
FROM customer_requests
""".replace("EMAIL", _EMAIL_RE)

UPDATE_ORDER_STATUS_SQL = """
SELECT order_id, customer_id, order_date,
  CASE WHEN status = 'pending' AND order_date < DATE '2023-01-01' THEN 'cancelled' ELSE status END AS status,
  total_amount, payment_method, created_at, updated_at
FROM shop_orders
"""

ORDER_STATUS_MERGE_SQL = """
WITH v AS (
  SELECT DISTINCT u.* FROM order_updates u
  WHERE u.status IN ('pending','processing','completed','cancelled','refunded')
    AND EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = u.order_id)),
l AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
                 ORDER BY updated_at DESC, update_id DESC) AS rn FROM v) WHERE rn = 1)
SELECT o.order_id, o.customer_id, o.order_date,
  CASE WHEN l.updated_at > o.updated_at THEN l.status ELSE o.status END AS status,
  o.total_amount,
  CASE WHEN l.updated_at > o.updated_at AND l.payment_method IS NOT NULL THEN l.payment_method
       ELSE o.payment_method END AS payment_method,
  o.created_at,
  CASE WHEN l.updated_at > o.updated_at THEN l.updated_at ELSE o.updated_at END AS updated_at
FROM shop_orders o LEFT JOIN l ON o.order_id = l.order_id
"""

DELETE_ORDERS_CASCADE_SQL = """
SELECT i.* FROM order_items i
WHERE i.order_id NOT IN (SELECT order_id FROM shop_orders
                         WHERE status = 'cancelled' AND order_date < DATE '2023-01-01')
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH c AS (
  SELECT pc.product_id, pc.changed_at AS valid_from, pc.change_id, pc.new_price AS price
  FROM price_changes pc JOIN products p ON pc.product_id = p.product_id
  WHERE pc.new_price IS NOT NULL AND pc.changed_at >= p.created_at
  UNION ALL SELECT product_id, created_at, -1, price FROM products),
e AS (SELECT product_id, valid_from, arg_max(price, change_id) AS price FROM c GROUP BY product_id, valid_from),
k AS (SELECT *, LAG(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS prev FROM e),
v AS (SELECT * FROM k WHERE prev IS NULL OR price <> prev)
SELECT product_id, CAST(price AS DECIMAL(15,2)) AS price, valid_from,
  LEAD(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
  LEAD(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) IS NULL AS is_current
FROM v
"""

DISTINCT_IDS_SQL = "SELECT DISTINCT customer_id FROM shop_orders"

MISSING_IN_TARGET_SQL = """
SELECT DISTINCT customer_id FROM customer_requests WHERE customer_id IS NOT NULL
EXCEPT SELECT customer_id FROM customers
"""

EXTRA_IN_TARGET_SQL = """
SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL
EXCEPT SELECT customer_id FROM customer_requests WHERE customer_id IS NOT NULL
"""

COMMON_IDS_SQL = """
SELECT DISTINCT customer_id FROM customer_requests WHERE customer_id IS NOT NULL
INTERSECT SELECT customer_id FROM customers
"""

CUSTOMER_SYNC_PLAN_SQL = """
WITH s AS (SELECT DISTINCT customer_id FROM customer_requests WHERE customer_id IS NOT NULL),
t AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)
SELECT coalesce(s.customer_id, t.customer_id) AS customer_id,
  CASE WHEN s.customer_id IS NOT NULL AND t.customer_id IS NOT NULL THEN 'update'
       WHEN s.customer_id IS NOT NULL THEN 'insert' ELSE 'delete' END AS action
FROM s FULL OUTER JOIN t ON s.customer_id = t.customer_id
"""
