"""The nine-step order feed cleaning, as composable DataFrame steps.

Step order is part of the semantics: deduplication follows validation, so the
last *valid* row of an order wins.  Input order is carried by explicit
ordering columns (for feed records: source file, then row number), captured
before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.amounts import valid_feed_amount
from orderlake.functions.dates import parse_iso_timestamp_ntz
from orderlake.functions.text import strip_unicode
from orderlake.schemas import (AMOUNT_TIERS, FEED_COLUMNS, FEED_SOURCE_TAG,
                               FEED_STATUSES, UNKNOWN_STATUS)

STEP_NAMES = ["Validate schema", "Standardize columns", "Handle nulls", "Validate amounts",
              "Validate statuses", "Parse dates", "Deduplicate", "Enrich data", "Add metadata"]

DEFAULT_ORDER = ("source_file", "row_no")


def require_columns(df: DataFrame, required: Sequence[str] = FEED_COLUMNS,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Keep the required columns in order (plus ``keep``); fail naming all missing ones."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    extra = [c for c in keep if c not in required]
    return df.select(*[F.col(c).cast("string").alias(c) for c in required], *extra)


def standardize_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip Unicode white space from and lower-case string values; nulls stay null."""
    cols = FEED_COLUMNS if columns is None else list(columns)
    return df.withColumns({c: F.lower(strip_unicode(F.col(c))) for c in cols})


def handle_nulls(df: DataFrame, required: Sequence[str] = ("order_id", "customer_id", "amount"),
                 defaults: dict | None = None) -> DataFrame:
    """Drop rows missing a required value; fill optional ones with defaults."""
    fills = {"status": UNKNOWN_STATUS} if defaults is None else defaults
    return df.dropna(subset=list(required)).fillna(fills)


def validate_amounts(df: DataFrame) -> DataFrame:
    """Amount as decimal(15,2); drop unparseable and negative amounts, keep zero."""
    return df.withColumn("amount", valid_feed_amount(F.col("amount"))).where(
        F.col("amount").isNotNull())


def validate_statuses(df: DataFrame, allowed: Sequence[str] = FEED_STATUSES) -> DataFrame:
    """Statuses outside ``allowed`` become 'unknown'; no row is dropped."""
    return df.withColumn("status", F.when(F.col("status").isin(list(allowed)), F.col("status"))
                         .otherwise(F.lit(UNKNOWN_STATUS)))


def parse_dates(df: DataFrame) -> DataFrame:
    """Parse ISO dates and date-times into timestamp_ntz; drop failures."""
    return df.withColumn("date", parse_iso_timestamp_ntz(F.col("date"))).where(
        F.col("date").isNotNull())


def dedupe_keep_last(df: DataFrame, keys: Sequence[str] = ("order_id",),
                     order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Last row per key in input order.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated keys are reduced map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_by])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def amount_tier(amount: Column) -> Column:
    """Tier label of a non-negative amount; null outside the tiers."""
    expr = None
    for (label, low), nxt in zip(AMOUNT_TIERS, AMOUNT_TIERS[1:] + [(None, None)]):
        cond = amount >= F.lit(low)
        if nxt[1] is not None:
            cond = cond & (amount < F.lit(nxt[1]))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def calendar_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add day_of_week (full English name), ISO week_num and is_weekend
    (Saturday or Sunday) of ``date_col``."""
    return df.withColumns({
        "day_of_week": F.date_format(date_col, "EEEE"),
        "week_num": F.weekofyear(date_col).cast("int"),
        "is_weekend": F.weekday(date_col) >= 5,
    })


def enrich(df: DataFrame) -> DataFrame:
    """Add amount_tier and the calendar features of the order date."""
    return calendar_features(df.withColumn("amount_tier", amount_tier(F.col("amount"))))


def processed_at_text(now: datetime | None = None) -> str:
    """One ISO-8601 run time shared by every row of a run."""
    return (now or datetime.now()).isoformat()


def add_lineage(df: DataFrame, source: str = FEED_SOURCE_TAG,
                now: datetime | None = None) -> DataFrame:
    """Add ``_processed_at`` (one ISO string per run) and ``_source``."""
    return df.withColumns({"_processed_at": F.lit(processed_at_text(now)),
                           "_source": F.lit(source)})


def clean_orders(raw: DataFrame, now: datetime | None = None,
                 order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """All nine cleaning steps; twelve output columns, one row per order_id."""
    order_by = list(order_by)
    out = (require_columns(raw, FEED_COLUMNS, keep=order_by)
           .transform(standardize_strings)
           .transform(handle_nulls)
           .transform(validate_amounts)
           .transform(validate_statuses)
           .transform(parse_dates)
           .transform(lambda d: dedupe_keep_last(d, ["order_id"], order_by))
           .transform(enrich)
           .transform(lambda d: add_lineage(d, now=now)))
    return out.select(*FEED_COLUMNS, "amount_tier", "day_of_week", "week_num", "is_weekend",
                      "_processed_at", "_source")


def clean_before_dedupe(raw: DataFrame, order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Steps 1 to 6: rows that survive validation, with their ordering columns."""
    return (require_columns(raw, FEED_COLUMNS, keep=list(order_by))
            .transform(standardize_strings)
            .transform(handle_nulls)
            .transform(validate_amounts)
            .transform(validate_statuses)
            .transform(parse_dates))


def finish_clean(valid: DataFrame, now: datetime | None = None,
                 order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Steps 7 to 9 over rows that passed steps 1 to 6."""
    out = (dedupe_keep_last(valid, ["order_id"], list(order_by))
           .transform(enrich)
           .transform(lambda d: add_lineage(d, now=now)))
    return out.select(*FEED_COLUMNS, "amount_tier", "day_of_week", "week_num", "is_weekend",
                      "_processed_at", "_source")


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows in, out and dropped per step, and the overall drop rate.

    Each row is tagged with the step that drops it and everything is counted in
    one aggregation; the deduplicated count is the number of distinct order ids
    among rows surviving validation.
    """
    required = require_columns(raw, FEED_COLUMNS)
    std = standardize_strings(required)
    fail3 = (F.col("order_id").isNull() | F.col("customer_id").isNull()
             | F.col("amount").isNull())
    fail4 = valid_feed_amount(F.col("amount")).isNull()
    fail6 = parse_iso_timestamp_ntz(F.col("date")).isNull()
    tagged = std.select(
        F.when(fail3, 3).when(fail4, 4).when(fail6, 6).alias("drop_step"),
        F.col("order_id"))
    counts = tagged.agg(
        F.count(F.lit(1)).alias("n_in"),
        F.count_if(F.col("drop_step") == 3).alias("d3"),
        F.count_if(F.col("drop_step") == 4).alias("d4"),
        F.count_if(F.col("drop_step") == 6).alias("d6"),
        F.count_distinct(F.when(F.col("drop_step").isNull(), F.col("order_id"))).alias("n_out"),
    )
    after3 = F.col("n_in") - F.col("d3")
    after4 = after3 - F.col("d4")
    after6 = after4 - F.col("d6")
    outs = [F.col("n_in"), F.col("n_in"), after3, after4, after4, after6,
            F.col("n_out"), F.col("n_out"), F.col("n_out")]
    ins = [F.col("n_in")] + outs[:-1]
    rate = F.round(F.lit(100.0) * (F.lit(1.0) - F.try_divide(
        F.col("n_out").cast("double"), F.col("n_in").cast("double"))), 1)
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"),
                 ins[i].cast("long").alias("rows_in"), outs[i].cast("long").alias("rows_out"))
        for i, name in enumerate(STEP_NAMES)])
    return (counts.select(F.explode(rows).alias("s"), rate.alias("drop_rate"))
            .select(F.col("s.step_no").cast("int").alias("step_no"), "s.step", "s.rows_in",
                    "s.rows_out", (F.col("s.rows_in") - F.col("s.rows_out")).alias("dropped"),
                    F.col("drop_rate").cast("double").alias("drop_rate")))


def cleaning_audit_by_file(raw: DataFrame, file_col: str = "source_file",
                           order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Per input file: rows read, rows dropped by nulls, amounts, dates and
    deduplication, and rows kept.

    A duplicate counts as dropped in the file of the row that lost; the kept
    row of an order belongs to its own file.  Rows are tagged with their
    dropping step in one pass.  Valid rows are first counted per order and
    position (identical repeats share a position), and the kept position of
    each order is the largest, found by a partial max aggregate, so an order id
    repeated on a third of the rows is reduced in every task before any
    shuffle.  Everything is counted in one aggregation per file.
    """
    order_by = list(order_by)
    std = standardize_strings(require_columns(raw, FEED_COLUMNS, keep=order_by))
    fail3 = (F.col("order_id").isNull() | F.col("customer_id").isNull()
             | F.col("amount").isNull())
    fail4 = valid_feed_amount(F.col("amount")).isNull()
    fail6 = parse_iso_timestamp_ntz(F.col("date")).isNull()
    tagged = std.select(*order_by, F.col(file_col).alias("_file"), "order_id",
                        F.when(fail3, 3).when(fail4, 4).when(fail6, 6).alias("drop_step"))
    dropped = tagged.where(F.col("drop_step").isNotNull()).select(
        "_file", "drop_step", F.lit(1).cast("long").alias("_rows"),
        F.lit(0).cast("long").alias("_kept"))
    copies = (tagged.where(F.col("drop_step").isNull())
              .groupBy("order_id", *order_by, "_file")
              .agg(F.count(F.lit(1)).alias("_rows")))
    last = copies.groupBy("order_id").agg(F.max(F.struct(*order_by)).alias("_last"))
    marks = last.select(F.col("order_id").alias("_oid"),
                        *[F.col(f"_last.{c}").alias(f"_k{i}") for i, c in enumerate(order_by)],
                        F.lit(1).cast("long").alias("_kept"))
    cond = F.col("order_id") == F.col("_oid")
    for i, c in enumerate(order_by):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_k{i}"))
    valid = copies.join(marks, cond, "left").select(
        "_file", F.lit(None).cast("int").alias("drop_step"), "_rows",
        F.coalesce(F.col("_kept"), F.lit(0)).cast("long").alias("_kept"))
    counted = dropped.unionByName(valid)
    return counted.groupBy(F.col("_file").alias("source_file")).agg(
        F.sum("_rows").alias("rows_in"),
        F.sum(F.when(F.col("drop_step") == 3, F.col("_rows")).otherwise(0)).alias("dropped_nulls"),
        F.sum(F.when(F.col("drop_step") == 4, F.col("_rows")).otherwise(0)).alias(
            "dropped_amounts"),
        F.sum(F.when(F.col("drop_step") == 6, F.col("_rows")).otherwise(0)).alias("dropped_dates"),
        F.sum(F.when(F.col("drop_step").isNull(), F.col("_rows") - F.col("_kept"))
              .otherwise(0)).alias("dropped_duplicates"),
        F.sum("_kept").alias("rows_kept"))
