"""Writing shop tables in lookup-friendly layouts, and running SQL over them."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.config import scratch_path
from orderlake.schemas import SHOP_ORDERS, SHOP_TABLES
from orderlake.sinks.files import FORMATS, write_clustered, write_formats
from orderlake.sources.files import read_json
from orderlake.sources.tables import read_table

MONTH_COL = "order_month"


def read_back(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    """Read a folder written by :func:`orderlake.sinks.files.write_format`."""
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
    if fmt == "json":
        return read_json(spark, path, schema).drop("file_name", "row_no")
    if fmt == "jsonl":
        return spark.read.schema(schema).json(path)
    return spark.read.schema(schema).parquet(path)


def write_order_formats(spark: SparkSession, folder: str, formats=FORMATS) -> DataFrame:
    """Write shop_orders in four formats and count rows written and read back."""
    orders = read_table(spark, folder, "shop_orders")
    out_dir = scratch_path(spark, "order-formats")
    written = write_formats(orders, out_dir, "shop_orders", formats)
    n_written = orders.count()
    rows = []
    for fmt, path in written.items():
        rows.append((fmt, n_written, read_back(spark, path, fmt, orders.schema).count()))
    return spark.createDataFrame(rows, "format string, rows_written long, rows_read_back long")


def write_orders_layout(spark: SparkSession, orders: DataFrame, path: str,
                        completed_path: str | None = None, register: bool = True) -> dict:
    """Orders partitioned by status and order month, clustered by customer and
    date inside each partition; optionally a completed-only copy.  Statistics
    are refreshed on registered tables."""
    laid = orders.withColumn(MONTH_COL, F.trunc("order_date", "month"))
    suffix = uuid.uuid4().hex[:8]
    main = write_clustered(laid, path, ["status", MONTH_COL], ["customer_id", "order_date"],
                           spark=spark if register else None,
                           table_name=f"orders_layout_{suffix}" if register else None)
    out = {"orders": main}
    if completed_path:
        out["completed"] = write_clustered(
            laid.where(F.col("status") == "completed"), completed_path, [MONTH_COL],
            ["customer_id", "order_date"], spark=spark if register else None,
            table_name=f"orders_completed_{suffix}" if register else None)
    return out


def read_orders_layout(spark: SparkSession, path: str) -> DataFrame:
    """The laid-out orders with the original columns (partition columns restored)."""
    schema = T.StructType(SHOP_ORDERS.schema.fields + [T.StructField(MONTH_COL, T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*SHOP_ORDERS.columns,
                                                          F.col(MONTH_COL))


def orders_by_status(layout: DataFrame, status: str) -> DataFrame:
    """Only the status folder is read."""
    return layout.where(F.col("status") == status).drop(MONTH_COL)


def orders_in_range(layout: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Only the month folders overlapping the range are read."""
    first = start.replace(day=1)
    return layout.where((F.col(MONTH_COL) >= F.lit(first)) & (F.col(MONTH_COL) <= F.lit(end))
                        & F.col("order_date").between(F.lit(start), F.lit(end))).drop(MONTH_COL)


def orders_of_customer(layout: DataFrame, customer_id: str) -> DataFrame:
    """Row-group statistics on the clustered customer column skip other customers."""
    return layout.where(F.col("customer_id") == customer_id).drop(MONTH_COL)


def cluster_orders_layout(spark: SparkSession, folder: str, completed_copy: bool = True) -> DataFrame:
    """Rewrite shop_orders in the lookup layout (and a completed-only copy); read it back."""
    root = scratch_path(spark, "orders-layout")
    write_orders_layout(spark, read_table(spark, folder, "shop_orders"), f"{root}/orders",
                        f"{root}/completed" if completed_copy else None)
    return read_orders_layout(spark, f"{root}/orders").drop(MONTH_COL)


def register_shop_views(spark: SparkSession, folder: str) -> None:
    """Temporary views of the four shop tables under their own names."""
    for name in SHOP_TABLES:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def sql_query(spark: SparkSession, sql: str, params: dict | None = None) -> DataFrame:
    """Run SQL with named, bound parameters (``:name``) over registered views."""
    return spark.sql(sql, args=params or {})


# Revenue by city since a date for one status, with bound parameters.
CITY_REVENUE_SQL = """
SELECT c.city, COUNT(*) AS orders, SUM(o.total_amount) AS revenue
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.status = :status AND o.order_date >= :since
GROUP BY c.city
"""
CITY_REVENUE_PARAMS = {"status": "completed", "since": _dt.date(2024, 1, 1)}


def city_revenue(spark: SparkSession, folder: str, params: dict | None = None) -> DataFrame:
    """Caller SQL over the shop tables: completed revenue per city since 2024."""
    register_shop_views(spark, folder)
    return sql_query(spark, CITY_REVENUE_SQL, params or CITY_REVENUE_PARAMS)


CITY_REVENUE_ORACLE_SQL = """
SELECT c.city, COUNT(*)::BIGINT AS orders, CAST(SUM(o.total_amount) AS DECIMAL(25,2)) AS revenue
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.status = 'completed' AND o.order_date >= DATE '2024-01-01'
GROUP BY c.city
"""

WRITE_ORDER_FORMATS_SQL = """
SELECT f AS format, (SELECT COUNT(*) FROM shop_orders)::BIGINT AS rows_written,
  (SELECT COUNT(*) FROM shop_orders)::BIGINT AS rows_read_back
FROM (VALUES ('csv'), ('json'), ('jsonl'), ('parquet')) t(f)
"""

CLUSTER_ORDERS_LAYOUT_SQL = "SELECT * FROM shop_orders"
