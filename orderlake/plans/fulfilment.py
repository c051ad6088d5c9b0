"""Jobs that audit bills, plan deliveries and restate revenue of shop orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.config import frozen, scratch_path
from orderlake.operators import fulfilment
from orderlake.sinks.files import write_parquet
from orderlake.sources.tables import read_tables


def audit_order_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of every order's bill; writes the items billed off price, with both prices."""
    orders, *others = read_tables(spark, folder, "shop_orders", "order_items", "products", "price_changes")
    priced = frozen(fulfilment.price_items(orders, *others))
    write_parquet(fulfilment.off_price(priced), scratch_path(spark, "items-off-price"))
    return fulfilment.audit_order_billing(orders, priced)


def plan_order_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Which open orders can ship from stock; writes the units short per product."""
    orders, items, products = read_tables(spark, folder, "shop_orders", "order_items", "products")
    claims = frozen(fulfilment.queue_claims(orders, items, products))
    write_parquet(fulfilment.short_products(claims, products), scratch_path(spark, "short-products"))
    return fulfilment.plan_order_shipping(claims)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of published monthly revenue by the week in which status events arrived."""
    return fulfilment.revenue_restatements(*read_tables(spark, folder, "shop_orders", "order_updates"))


def allocate_order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Every completed order's total spread over its items."""
    return fulfilment.allocate_order_revenue(*read_tables(spark, folder, "shop_orders", "order_items"))
