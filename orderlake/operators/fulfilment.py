"""Bills, deliveries and corrected revenue of shop orders."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.config import frozen
from orderlake.operators.changes import classify_status_events, product_price_history
from orderlake.operators.ordering import ordered_prefix, value_in_force

OPEN_STATUSES = ("pending", "processing")


def price_items(orders: DataFrame, items: DataFrame, products: DataFrame, changes: DataFrame) -> DataFrame:
    """Items of existing orders with ``price_in_force``: their product's price when the order was
    created, null when the product was unknown then."""
    dated = items.join(orders.select("order_id", "created_at"), "order_id")
    history = product_price_history(products, changes)
    return value_in_force(dated, history, "product_id", "created_at", "valid_from", "price", "price_in_force")


def off_price(priced: DataFrame) -> DataFrame:
    """Items of ``price_items`` billed at another price than the one in force."""
    return priced.where(F.col("unit_price") != F.col("price_in_force"))


def audit_order_billing(orders: DataFrame, priced: DataFrame) -> DataFrame:
    """Per order its total, the exact total of its items after discount, their difference, and how
    many items are billed off price or have no price in force.

    ``priced`` comes from ``price_items``.  Orders without items have an items total of 0.
    """
    paid = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
            * (F.lit(100) - F.col("discount_pct")) * F.lit(Decimal("0.01")))
    bills = priced.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum(paid).alias("items_total"),
        F.count_if(F.col("unit_price") != F.col("price_in_force")).alias("items_off_price"),
        F.count_if(F.col("price_in_force").isNull()).alias("items_unpriced"))
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("item_count", "items_off_price", "items_unpriced")}
    total = F.coalesce("items_total", F.lit(0)).cast("decimal(38,6)")
    return (orders.select("order_id", "total_amount").join(bills, "order_id", "left")
            .withColumns({**counts, "items_total": total})
            .select("order_id", "total_amount", "item_count", "items_total",
                    (F.col("total_amount") - F.col("items_total")).cast("decimal(38,6)").alias("difference"),
                    "items_off_price", "items_unpriced"))


def queue_claims(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Units that open orders claim of each product, with ``covered``: whether stock lasts for the claim
    and all before it, in order of created_at, order_id and item_id.

    Claims are summed per product and day first.  That shows the day on which a product's stock
    runs out, and only the claims of that day are put in order one by one, so a product
    that many orders want doesn't fill one task.
    """
    claims = (items.where(F.col("quantity") > 0).select("order_id", "item_id", "product_id", "quantity")
              .join(orders.where(F.col("status").isin(*OPEN_STATUSES)).select("order_id", "created_at"), "order_id")
              .withColumn("day", F.to_date("created_at")))
    claims = frozen(claims)  # read for the sums and for the claims themselves
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    stock = products.select("product_id", F.col("stock_qty").cast("long").alias("stock"))
    days = (claims.groupBy("product_id", "day").agg(F.sum("quantity").alias("wanted"))
            .withColumn("before", F.coalesce(F.sum("wanted").over(earlier), F.lit(0)))
            .join(stock, "product_id", "left").withColumn("stock", F.coalesce("stock", F.lit(0))))
    placed = claims.join(days, ["product_id", "day"])
    runs_out = (F.col("before") < F.col("stock")) & (F.col("before") + F.col("wanted") > F.col("stock"))
    so_far = Window.partitionBy("product_id", "day").orderBy("created_at", "order_id", "item_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    result = ["order_id", "item_id", "product_id", "quantity", "covered"]
    settled = placed.where(~runs_out).withColumn("covered", F.col("before") + F.col("wanted") <= F.col("stock"))
    divided = placed.where(runs_out).withColumn(
        "covered", F.col("before") + F.sum("quantity").over(so_far) <= F.col("stock"))
    return settled.select(result).unionByName(divided.select(result))


def plan_order_shipping(claims: DataFrame) -> DataFrame:
    """Per open order with claims (of ``queue_claims``): how many there are, how many stock covers, and
    whether it covers all."""
    counts = claims.groupBy("order_id").agg(F.count(F.lit(1)).alias("claims"),
                                            F.count_if("covered").alias("claims_covered"))
    return counts.withColumn("can_ship", F.col("claims") == F.col("claims_covered"))


def short_products(claims: DataFrame, products: DataFrame) -> DataFrame:
    """Products of which open orders claim more than there is: units claimed, in stock and short."""
    wanted = claims.groupBy("product_id").agg(F.sum("quantity").alias("units_claimed"))
    stock = F.coalesce(F.col("stock_qty").cast("long"), F.lit(0))
    return (wanted.join(products.select("product_id", "stock_qty"), "product_id", "left")
            .select("product_id", "units_claimed", stock.alias("stock_qty"),
                    (F.col("units_claimed") - stock).alias("units_short"))
            .where(F.col("units_short") > 0))


def revenue_restatements(orders: DataFrame, events: DataFrame) -> DataFrame:
    """How the status events arriving in each week (``batch_no``) changed the completed revenue of
    each calendar month: orders added and removed, and the revenue between.

    An order's status after a week is that of its latest valid event so far, by updated_at and
    update_id, if newer than the order itself.  The events are reduced to the latest of each order and
    week, and a running maximum over an order's weeks replays all weekly merges at once.
    """
    latest = classify_status_events(orders.select("order_id"), events).where(F.col("_problem").isNull()).groupBy(
        "order_id", "batch_no").agg(F.max(F.struct("updated_at", "update_id", "status")).alias("_event"))
    known = orders.select("order_id", F.trunc("order_date", "month").alias("month"), "total_amount",
                          F.col("status").alias("_status"), F.col("updated_at").alias("_updated_at"))
    weeks = Window.partitionBy("order_id").orderBy("batch_no")
    states = (latest.join(known, "order_id").where(F.col("_event.updated_at") > F.col("_updated_at"))
              .withColumn("_now", F.max("_event").over(weeks)["status"] == "completed")
              .withColumn("_before", F.lag("_now").over(weeks))
              .withColumn("_before", F.coalesce("_before", F.col("_status") == "completed", F.lit(False))))
    sign = F.when(F.col("_now"), 1).otherwise(-1)
    return (states.where(F.col("_now") != F.col("_before")).groupBy("batch_no", "month")
            .agg(F.count_if("_now").alias("orders_added"), F.count_if(~F.col("_now")).alias("orders_removed"),
                 F.sum(F.col("total_amount") * sign).cast("decimal(25,2)").alias("revenue_change")))


def allocate_order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``order_id, item_id, product_id, revenue``: each completed order's total spread over its items by
    their price after discount, so that revenue by product adds up to that by month.

    Items of an order without any price share equally.  An order without items keeps its total in one
    row without item.  An item's revenue is the difference between the totals, each rounded
    down to hundredths, due up to and before it, so an order's items always sum to its total.
    """
    price = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") * (F.lit(100) - F.col("discount_pct"))
             * F.lit(10_000)).cast("decimal(38,0)")
    lines = (orders.where(F.col("status") == "completed").select("order_id", "total_amount").join(items, "order_id", "left")
             .select("order_id", "total_amount", "item_id", "product_id",
                     F.greatest(F.coalesce(price, F.lit(0)), F.lit(0)).cast("decimal(38,0)").alias("_weight")))
    sums = lines.groupBy("order_id").agg(F.sum("_weight").alias("_sum"), F.count(F.lit(1)).alias("_lines"))
    free = F.col("_sum") == 0
    weighed = lines.join(sums, "order_id").withColumns({
        "_weight": F.when(free, F.lit(1)).otherwise(F.col("_weight")).cast("decimal(38,0)"),
        "_sum": F.when(free, F.col("_lines")).otherwise(F.col("_sum")).cast("decimal(38,0)")})
    placed = ordered_prefix(weighed, ["order_id", "item_id", "product_id", "_weight"], {"_due": F.col("_weight")}, ["order_id"])
    cents = placed.withColumn("_cents", (F.col("total_amount") * 100).cast("decimal(17,0)"))
    return cents.select("order_id", "item_id", "product_id", F.expr(
        "cast(((_cents * cast(_due_before + _weight AS decimal(38,0))) div _sum"
        " - (_cents * cast(_due_before AS decimal(38,0))) div _sum) * 0.01BD AS decimal(15,2))").alias("revenue"))
