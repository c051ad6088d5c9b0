"""Reports over the cleaned order feed: totals, counts, statistics, id checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.amounts import parse_money
from orderlake.operators import cleaning
from orderlake.operators.ordering import exact_quantiles

# Feed customer ids of the short form: C and exactly three ASCII digits.
SHORT_CUSTOMER_ID = r"\A[cC][0-9]{3}\z"


def completed_amounts(clean: DataFrame) -> DataFrame:
    """order_id and amount of completed orders with an amount."""
    return (clean.where((F.col("status") == "completed") & F.col("amount").isNotNull())
            .select("order_id", "amount"))


def total_amount(clean: DataFrame, status: str | None = None) -> DataFrame:
    """One row: the sum of amount, overall or for one status; 0 when nothing qualifies."""
    rows = clean if status is None else clean.where(F.col("status") == F.lit(status))
    return rows.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(25,2)").alias("total"))


def status_counts(clean: DataFrame) -> DataFrame:
    """Rows per status."""
    return clean.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def status_totals(clean: DataFrame, with_records: bool = False) -> DataFrame:
    """Rows and amount total per status; with ``with_records`` also the sorted order ids.

    The id arrays hold a whole status group in one row, so request them only
    for feeds whose groups fit in memory.
    """
    aggs = [F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(25,2)").alias("total")]
    if with_records:
        aggs.append(F.array_sort(F.collect_list("order_id")).alias("order_ids"))
    out = clean.groupBy("status").agg(*aggs)
    if not with_records:
        out = out.withColumn("order_ids", F.lit(None).cast("array<string>"))
    return out


def amount_stats(clean: DataFrame) -> DataFrame:
    """One row: total, mean and exact median of amount, as doubles.

    The amounts are persisted while the sum and the distributed median run,
    and the one-row result is returned as a small DataFrame.
    """
    data = clean.select("amount").persist()
    try:
        sums = data.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("total"),
                        F.try_divide(F.sum("amount"), F.count("amount")).cast("double")
                        .alias("mean")).first()
        median = exact_quantiles(data, ["amount"], [0.5]).first()
    finally:
        data.unpersist()
    row = (sums.total, sums.mean, None if median is None else median.q)
    return clean.sparkSession.createDataFrame([row], "total double, mean double, median double")


def parse_amounts(feed: DataFrame, column: str = "amount",
                  keep: tuple = ("source_file", "row_no")) -> DataFrame:
    """Every row with its amount text parsed: success, data (decimal(15,2)) and error."""
    parsed = parse_money(F.col(column))
    return feed.select(*keep, column, parsed.success.alias("success"),
                       parsed.data.alias("data"), parsed.error.alias("error"))


def validate_customer_ids(clean: DataFrame, digits: int = 3) -> DataFrame:
    """Clean orders whose customer id is C (any case) and exactly ``digits`` digits."""
    pattern = SHORT_CUSTOMER_ID.replace("{3}", "{%d}" % digits)
    return (clean.where(F.col("customer_id").rlike(pattern))
            .select("order_id", "customer_id", "amount", "status"))


def feed_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Completed feed orders and revenue per calendar month of their date."""
    return (clean.where(F.col("status") == "completed")
            .groupBy(F.trunc(F.col("date").cast("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("amount").cast("decimal(25,2)").alias("revenue")))


def without_files(raw: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Feed rows that don't come from a ``withdrawn`` file (source_file)."""
    return raw.join(withdrawn, "source_file", "left_anti").select(raw.columns)


def withdrawn_orders(raw: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """``order_id, outcome, source_file, row_no``: clean orders whose row came from a ``withdrawn`` file, and
    the feed row that stands now; orders without another valid row are 'removed'.

    Both rows are found by partial aggregates, so an order id on very many rows is no hot key.
    """
    rows = cleaning.clean_before_dedupe(raw).select("order_id", "source_file", "row_no").join(
        withdrawn.distinct().withColumn("_gone", F.lit(True)), "source_file", "left")
    row = F.struct("source_file", "row_no", "_gone")
    orders = rows.groupBy("order_id").agg(F.max(row).alias("_last"), F.max(F.when(F.col("_gone").isNull(), row)).alias("_next"))
    return orders.where("_last._gone").select(
        "order_id", F.when(F.col("_next").isNull(), "removed").otherwise("replaced").alias("outcome"),
        "_next.source_file", "_next.row_no")


def withdraw_files(clean: DataFrame, remaining: DataFrame, affected: DataFrame, now: datetime | None = None) -> DataFrame:
    """The clean order table after the changes of ``withdrawn_orders``.  Affected orders alone are built
    again, from the ``remaining`` feed rows."""
    again = cleaning.finish_clean(cleaning.clean_before_dedupe(remaining).join(affected, "order_id", "left_semi"), now)
    return clean.join(affected, "order_id", "left_anti").select(clean.columns).unionByName(again)
