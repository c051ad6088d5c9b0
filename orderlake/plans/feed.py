"""Jobs over the raw order feed table (``order_feed``) and its cleaned form."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import frozen, scratch_path
from orderlake.operators import cleaning, feed, profile
from orderlake.plans.etl import preview_clean, run_etl_frame
from orderlake.sinks.files import write_parquet, write_partitioned, write_report
from orderlake.sources.files import read_partitioned
from orderlake.sources.tables import read_table

FEED_ORDER = ["source_file", "row_no"]


def raw_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed records, every value a string, with their file position."""
    return read_table(spark, folder, "order_feed")


def clean_feed(spark: SparkSession, folder: str, now: datetime | None = None) -> DataFrame:
    """The nine-step cleaning of the feed table (lazy, nothing written)."""
    return cleaning.clean_orders(raw_feed(spark, folder), now=now, order_by=FEED_ORDER)


def clean_order_files(spark: SparkSession, folder: str, now: datetime | None = None,
                      fmt: str = "parquet", partition_by: str | None = None,
                      report: bool = True) -> DataFrame:
    """Clean the feed, write it (and its report) under the checkpoint folder, read it back."""
    out_dir = scratch_path(spark, "clean-orders")
    summary = run_etl_frame(raw_feed(spark, folder), out_dir, "order_feed_clean", fmt,
                            partition_by, report, False, now, FEED_ORDER)
    return spark.read.parquet(summary["output"]) if fmt == "parquet" and not partition_by \
        else clean_feed(spark, folder, now)


def withdraw_feed_files(spark: SparkSession, folder: str, files: Column | None = None,
                        clean: DataFrame | None = None, withdrawn_path: str | None = None) -> DataFrame:
    """Take bad feed files out of the clean order table; one row per order whose row came from one.

    ``files`` selects them by source_file, by default those of 2024.  Writes the next version of the
    table ``clean`` (by default that of the whole feed) and adds the files to the list at
    ``withdrawn_path``, whose files later runs leave out with ``feed.without_files``.
    """
    raw, root = raw_feed(spark, folder), scratch_path(spark, "withdrawn-files")
    chosen = F.col("source_file").startswith("orders_2024") if files is None else files
    listed = withdrawn_path or f"{root}/files"
    raw.where(chosen).select("source_file").distinct().write.mode("append").parquet(listed)
    withdrawn = spark.read.parquet(listed).distinct()
    affected = frozen(feed.withdrawn_orders(raw, withdrawn))
    clean = clean_feed(spark, folder) if clean is None else clean
    write_parquet(feed.withdraw_files(clean, feed.without_files(raw, withdrawn), affected), f"{root}/orders")
    return affected


def preview_clean_orders(spark: SparkSession, folder: str,
                         now: datetime | None = None) -> DataFrame:
    """Dry run: the first five clean rows in input order; nothing is written."""
    return preview_clean(raw_feed(spark, folder), 5, now, FEED_ORDER)


def cleaning_step_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in, out and dropped at each of the nine steps, with the drop rate."""
    return cleaning.cleaning_audit(raw_feed(spark, folder))


def cleaning_audit_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, dropped per step and kept, for each feed file."""
    return cleaning.cleaning_audit_by_file(raw_feed(spark, folder))


def clean_orders_report(spark: SparkSession, folder: str,
                        now: datetime | None = None) -> DataFrame:
    """The one-row profile report of the clean order table, also written as a JSON document."""
    report = profile.profile_report(clean_feed(spark, folder, now), now=now)
    write_report(report, scratch_path(spark, "clean-orders-report"), "order_feed_clean")
    return report


def feed_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed feed revenue per calendar month."""
    return feed.feed_monthly_revenue(clean_feed(spark, folder))


def completed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts of completed clean orders."""
    return feed.completed_amounts(clean_feed(spark, folder))


def total_amount(spark: SparkSession, folder: str, status: str | None = None) -> DataFrame:
    """Sum of clean amounts, overall by default."""
    return feed.total_amount(clean_feed(spark, folder), status)


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders per status."""
    return feed.status_counts(clean_feed(spark, folder))


def status_totals(spark: SparkSession, folder: str, with_records: bool = False) -> DataFrame:
    """Clean orders per status with count and amount total."""
    return feed.status_totals(clean_feed(spark, folder), with_records)


def amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Total, mean and exact median of clean amounts."""
    return feed.amount_stats(clean_feed(spark, folder))


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw feed amount parsed, or the reason it fails."""
    return feed.parse_amounts(raw_feed(spark, folder))


def validate_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders whose customer id has the short C-and-three-digits form."""
    return feed.validate_customer_ids(clean_feed(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Types and null counts of the raw feed's columns."""
    return profile.profile_columns(raw_feed(spark, folder))


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric profile of order items with exact quartiles."""
    return profile.profile_numeric(read_table(spark, folder, "order_items"))


def profile_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric profile of order items with approximate quartiles."""
    return profile.profile_numeric(read_table(spark, folder, "order_items"), approximate=True)


def write_partitioned_feed(spark: SparkSession, folder: str,
                           partition_by: str = "status") -> DataFrame:
    """Write the clean feed split by ``partition_by`` and count rows per value read back."""
    clean = clean_feed(spark, folder)
    if partition_by not in clean.columns:
        raise ValueError(f"cannot partition by unknown column: {partition_by}")
    target = scratch_path(spark, "partitioned-feed")
    write_partitioned(clean, target, "parquet", partition_by)
    back = read_partitioned(spark, target, "parquet", clean.schema, partition_by)
    return back.groupBy(partition_by).agg(F.count(F.lit(1)).alias("rows"))


# --- DuckDB statements of the same results ------------------------------------------

_WS = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]"

CLEAN_FEED_CTE = r"""
WITH s AS (
  SELECT source_file, row_no,
    lower(regexp_replace(order_id, '^WS+|WS+$', '', 'g')) AS order_id,
    lower(regexp_replace(customer_id, '^WS+|WS+$', '', 'g')) AS customer_id,
    lower(regexp_replace(product, '^WS+|WS+$', '', 'g')) AS product,
    lower(regexp_replace(amount, '^WS+|WS+$', '', 'g')) AS amount,
    lower(regexp_replace(status, '^WS+|WS+$', '', 'g')) AS status,
    lower(regexp_replace(date, '^WS+|WS+$', '', 'g')) AS date
  FROM order_feed),
n AS (
  SELECT * REPLACE (coalesce(status, 'unknown') AS status) FROM s
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL),
a AS (
  SELECT * REPLACE (TRY_CAST(TRY_CAST(amount AS DECIMAL(38,2)) AS DECIMAL(15,2)) AS amount),
    amount AS amount_text
  FROM n WHERE regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')),
v AS (
  SELECT * REPLACE (
    CASE WHEN status IN ('completed','pending','cancelled','failed','in_progress')
         THEN status ELSE 'unknown' END AS status)
  FROM a
  WHERE amount IS NOT NULL
    AND NOT (amount_text LIKE '-%' AND regexp_matches(regexp_extract(amount_text, '^-([0-9.]*)', 1), '[1-9]'))),
d AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS TIMESTAMP)
         WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ t][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN CAST(TRY_STRPTIME(replace(date, 't', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
    END AS date)
  FROM v),
k AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY source_file DESC, row_no DESC) AS rn
  FROM d WHERE date IS NOT NULL AND year(date) >= 1),
clean AS (
  SELECT source_file, row_no, order_id, customer_id, product, amount, status, date,
    CASE WHEN amount < 1000000 THEN 'low' WHEN amount < 5000000 THEN 'medium'
         WHEN amount < 10000000 THEN 'high' ELSE 'premium' END AS amount_tier,
    dayname(date) AS day_of_week, CAST(weekofyear(date) AS INTEGER) AS week_num,
    isodow(date) >= 6 AS is_weekend
  FROM k WHERE rn = 1)
""".replace("WS", _WS)

FEED_MONTHLY_REVENUE_SQL = CLEAN_FEED_CTE + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, COUNT(*)::BIGINT AS orders,
       CAST(SUM(amount) AS DECIMAL(25,2)) AS revenue
FROM clean WHERE status = 'completed' GROUP BY 1
"""

COMPLETED_AMOUNTS_SQL = CLEAN_FEED_CTE + """
SELECT order_id, amount FROM clean WHERE status = 'completed' AND amount IS NOT NULL
"""

TOTAL_AMOUNT_SQL = CLEAN_FEED_CTE + """
SELECT CAST(coalesce(SUM(amount), 0) AS DECIMAL(25,2)) AS total FROM clean
"""

STATUS_COUNTS_SQL = CLEAN_FEED_CTE + """
SELECT status, COUNT(*)::BIGINT AS n FROM clean GROUP BY status
"""

STATUS_TOTALS_SQL = CLEAN_FEED_CTE + """
SELECT status, COUNT(*)::BIGINT AS n, CAST(coalesce(SUM(amount), 0) AS DECIMAL(25,2)) AS total,
       CAST(NULL AS VARCHAR[]) AS order_ids
FROM clean GROUP BY status
"""

AMOUNT_STATS_SQL = CLEAN_FEED_CTE + """
SELECT CAST(coalesce(SUM(amount), 0) AS DOUBLE) AS total,
       CAST(SUM(amount) AS DOUBLE) / COUNT(amount) AS mean,
       CAST(quantile_cont(CAST(amount AS DOUBLE), 0.5) AS DOUBLE) AS median
FROM clean
"""

VALIDATE_CUSTOMER_IDS_SQL = CLEAN_FEED_CTE + """
SELECT order_id, customer_id, amount, status FROM clean
WHERE regexp_full_match(customer_id, '[cC][0-9]{3}')
"""

CLEANING_STEP_AUDIT_SQL = CLEAN_FEED_CTE + """
, c AS (
  SELECT (SELECT COUNT(*) FROM order_feed) AS n1, (SELECT COUNT(*) FROM n) AS n3,
         (SELECT COUNT(*) FROM v) AS n4, (SELECT COUNT(*) FROM k) AS n6,
         (SELECT COUNT(*) FROM clean) AS n7),
steps AS (
  SELECT * FROM (VALUES (1, 'Validate schema'), (2, 'Standardize columns'), (3, 'Handle nulls'),
    (4, 'Validate amounts'), (5, 'Validate statuses'), (6, 'Parse dates'), (7, 'Deduplicate'),
    (8, 'Enrich data'), (9, 'Add metadata')) t(step_no, step))
SELECT CAST(step_no AS INTEGER) AS step_no, step,
  CAST(CASE step_no WHEN 1 THEN n1 WHEN 2 THEN n1 WHEN 3 THEN n1 WHEN 4 THEN n3 WHEN 5 THEN n4
       WHEN 6 THEN n4 WHEN 7 THEN n6 ELSE n7 END AS BIGINT) AS rows_in,
  CAST(CASE step_no WHEN 1 THEN n1 WHEN 2 THEN n1 WHEN 3 THEN n3 WHEN 4 THEN n4 WHEN 5 THEN n4
       WHEN 6 THEN n6 ELSE n7 END AS BIGINT) AS rows_out,
  rows_in - rows_out AS dropped,
  CASE WHEN n1 = 0 THEN NULL ELSE round(100.0 * (1 - n7 / n1), 1) END AS drop_rate
FROM steps, c
"""

CLEANING_AUDIT_BY_FILE_SQL = CLEAN_FEED_CTE + """
, t AS (
  SELECT source_file, COUNT(*) AS n FROM order_feed GROUP BY 1),
t3 AS (SELECT source_file, COUNT(*) AS n FROM n GROUP BY 1),
t4 AS (SELECT source_file, COUNT(*) AS n FROM v GROUP BY 1),
t6 AS (SELECT source_file, COUNT(*) AS n FROM k GROUP BY 1),
t7 AS (SELECT source_file, COUNT(*) AS n FROM k WHERE rn = 1 GROUP BY 1)
SELECT t.source_file, t.n::BIGINT AS rows_in,
  (t.n - coalesce(t3.n, 0))::BIGINT AS dropped_nulls,
  (coalesce(t3.n, 0) - coalesce(t4.n, 0))::BIGINT AS dropped_amounts,
  (coalesce(t4.n, 0) - coalesce(t6.n, 0))::BIGINT AS dropped_dates,
  (coalesce(t6.n, 0) - coalesce(t7.n, 0))::BIGINT AS dropped_duplicates,
  coalesce(t7.n, 0)::BIGINT AS rows_kept
FROM t LEFT JOIN t3 USING (source_file) LEFT JOIN t4 USING (source_file)
  LEFT JOIN t6 USING (source_file) LEFT JOIN t7 USING (source_file)
"""

PARSE_AMOUNTS_SQL = r"""
WITH t AS (
  SELECT source_file, row_no, amount,
    regexp_replace(replace(replace(amount, ',', ''), 'VND', ''), '^WS+|WS+$', '', 'g') AS x
  FROM order_feed),
p AS (
  SELECT *, regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AS ok,
    TRY_CAST(TRY_CAST(x AS DECIMAL(38,2)) AS DECIMAL(15,2)) AS val,
    x LIKE '-%' AND regexp_matches(regexp_extract(x, '^-([0-9.]*)', 1), '[1-9]') AS neg
  FROM t)
SELECT source_file, row_no, amount,
  coalesce(ok AND val IS NOT NULL AND NOT neg, false) AS success,
  CASE WHEN ok AND val IS NOT NULL AND NOT neg THEN val END AS data,
  CASE WHEN ok AND val IS NOT NULL AND NOT neg THEN NULL
       WHEN ok AND neg THEN 'negative' ELSE 'unparseable' END AS error
FROM p
""".replace("WS", _WS)

PROFILE_COLUMNS_SQL = """
SELECT column_name, data_type, null_count, row_count, column_count FROM (
  SELECT 1 AS pos, 'source_file' AS column_name, 'string' AS data_type,
         COUNT(*) FILTER (WHERE source_file IS NULL)::BIGINT AS null_count FROM order_feed
  UNION ALL SELECT 2, 'row_no', 'bigint', COUNT(*) FILTER (WHERE row_no IS NULL) FROM order_feed
  UNION ALL SELECT 3, 'order_id', 'string', COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_feed
  UNION ALL SELECT 4, 'customer_id', 'string', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM order_feed
  UNION ALL SELECT 5, 'product', 'string', COUNT(*) FILTER (WHERE product IS NULL) FROM order_feed
  UNION ALL SELECT 6, 'amount', 'string', COUNT(*) FILTER (WHERE amount IS NULL) FROM order_feed
  UNION ALL SELECT 7, 'status', 'string', COUNT(*) FILTER (WHERE status IS NULL) FROM order_feed
  UNION ALL SELECT 8, 'date', 'string', COUNT(*) FILTER (WHERE date IS NULL) FROM order_feed
  UNION ALL SELECT 9, 'note', 'string', COUNT(*) FILTER (WHERE note IS NULL) FROM order_feed) p,
  (SELECT COUNT(*)::BIGINT AS row_count, 9 AS column_count FROM order_feed) r
ORDER BY pos
"""

_PROFILE_ONE = """
SELECT '{c}' AS column_name, COUNT({c})::BIGINT AS count, AVG(CAST({c} AS DOUBLE)) AS mean,
  STDDEV_SAMP(CAST({c} AS DOUBLE)) AS std, CAST(MIN({c}) AS DOUBLE) AS min,
  quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50,
  quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, CAST(MAX({c}) AS DOUBLE) AS max
FROM order_items"""

PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(
    _PROFILE_ONE.format(c=c) for c in
    ["item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct"])

WRITE_PARTITIONED_FEED_SQL = CLEAN_FEED_CTE + """
SELECT status, COUNT(*)::BIGINT AS rows FROM clean GROUP BY status
"""
