"""Upkeep of the shop tables: duplicate customers and records that nothing refers to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import strip_unicode
from orderlake.schemas import EMAIL_PATTERN


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """``customer_id, kept_customer_id``: customers that share an email with one registered earlier.

    Emails are compared without outer white space and ignoring case; those that are no valid
    address match nobody.  The earliest customer is kept, on a tie the one with the smallest id.
    """
    email = strip_unicode(F.col("email"))
    valid = customers.withColumn("_email", F.lower(email)).where(email.rlike(EMAIL_PATTERN))
    first = valid.groupBy("_email").agg(F.min(F.struct("created_at", "customer_id")).alias("_first"))
    return valid.join(first, "_email").select("customer_id", F.col("_first.customer_id").alias("kept_customer_id")).where(
        F.col("customer_id") != F.col("kept_customer_id"))


def merge_customers(customers: DataFrame, orders: DataFrame, merged: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove the ``merged`` customers (of ``duplicate_customers``) and give their orders to those kept.

    Returns the next customers, the next orders, and per merged customer the number of orders moved."""
    next_orders = orders.join(merged, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("kept_customer_id", "customer_id")).select(orders.columns)
    moved = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_moved"))
    report = merged.join(moved, "customer_id", "left").withColumn("orders_moved", F.coalesce("orders_moved", F.lit(0)))
    return customers.join(merged, "customer_id", "left_anti").select(customers.columns), next_orders, report.select(
        "customer_id", "kept_customer_id", "orders_moved")


def purge_unused(records: DataFrame, key: str, condition: Column, referring: DataFrame,
                 table_name: str) -> tuple[DataFrame, DataFrame]:
    """Delete the rows of ``records`` that match ``condition`` and that no row of ``referring`` names in its
    column ``key``; each row is decided alone.

    Returns the next table and per chosen row ``table_name, row_key, references, outcome`` ('deleted' or
    'refused').
    """
    used = referring.groupBy(key).agg(F.count(F.lit(1)).alias("references"))
    decided = (records.where(F.coalesce(condition, F.lit(False))).select(key).join(used, key, "left")
               .withColumn("references", F.coalesce("references", F.lit(0)))
               .withColumn("outcome", F.when(F.col("references") == 0, "deleted").otherwise("refused")))
    kept = records.join(decided.where("outcome = 'deleted'"), key, "left_anti").select(records.columns)
    return kept, decided.select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                                "references", "outcome")
