"""Jobs that merge duplicate customers and purge unused records; each writes the next tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import frozen, scratch_path
from orderlake.operators import upkeep
from orderlake.sinks.files import write_parquet
from orderlake.sources.tables import read_tables


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge customers registered more than once under one email; one row per customer merged away."""
    customers, orders = read_tables(spark, folder, "customers", "shop_orders")
    merged = frozen(upkeep.duplicate_customers(customers))
    next_customers, next_orders, report = upkeep.merge_customers(customers, orders, merged)
    root = scratch_path(spark, "merged-customers")
    write_parquet(next_customers, f"{root}/customers")
    write_parquet(next_orders, f"{root}/shop_orders")
    return report


def purge_unused_records(spark: SparkSession, folder: str, customers_to_delete: Column | None = None,
                         products_to_delete: Column | None = None) -> DataFrame:
    """Delete inactive customers and sold-out products, or those given, unless something refers to them."""
    customers, products, orders, items = read_tables(spark, folder, "customers", "products", "shop_orders", "order_items")
    inactive = ~F.col("is_active") if customers_to_delete is None else customers_to_delete
    sold_out = F.col("stock_qty") == 0 if products_to_delete is None else products_to_delete
    root, reports = scratch_path(spark, "purged"), []
    for name, records, key, chosen, referring in (("customers", customers, "customer_id", inactive, orders),
                                                  ("products", products, "product_id", sold_out, items)):
        kept, report = upkeep.purge_unused(records, key, chosen, referring, name)
        write_parquet(kept, f"{root}/{name}")
        reports.append(report)
    return reports[0].unionByName(reports[1])
