"""Schemas, allowed values and declared rules of the order feed and the shop tables.

Two order models stay separate: the raw order *feed* (files of loosely typed
records that are cleaned) and the constrained *shop* tables (customers,
products, shop_orders, order_items) that reports and table changes run on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# --- order feed -----------------------------------------------------------

# The six columns every order feed must carry, in output order.
FEED_COLUMNS = ["order_id", "customer_id", "product", "amount", "status", "date"]

# Feed statuses kept by cleaning; anything else becomes "unknown".
FEED_STATUSES = ["completed", "pending", "cancelled", "failed", "in_progress"]
UNKNOWN_STATUS = "unknown"

# Lineage tag written on every cleaned row.
FEED_SOURCE_TAG = "orders_etl_v1"

# Amount tiers: (label, lower bound inclusive); the last tier is unbounded.
AMOUNT_TIERS = [("low", 0), ("medium", 1_000_000), ("high", 5_000_000),
                ("premium", 10_000_000)]

# Raw feed record as read from any file format: every value is text.
RAW_FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_COLUMNS + ["note"]])

CLEAN_FEED_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("amount", T.DecimalType(15, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("amount_tier", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("week_num", T.IntegerType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("_processed_at", T.StringType()),
    T.StructField("_source", T.StringType()),
])

# Text tokens a CSV field may use for "no value"; such fields read as null.
CSV_NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
                   "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
                   "1.#QNAN", "-1.#QNAN"]

# --- shop tables ------------------------------------------------------------

# Order statuses the shop database accepts.
SHOP_STATUSES = ["pending", "processing", "completed", "cancelled", "refunded"]

# Patterns of the shop's CHECK constraints, anchored on the whole value.
CUSTOMER_ID_PATTERN = r"\AC[0-9]{3,}\z"
EMAIL_PATTERN = r"(?i)\A[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}\z"
PHONE_PATTERN = r"\A0[0-9]{9}\z"


@dataclass(frozen=True)
class TableSpec:
    """Declared shape of one shop table: columns, keys, limits and checks."""

    name: str
    schema: T.StructType
    primary_key: list
    nullable: tuple = ()
    max_length: dict = field(default_factory=dict)
    unique: tuple = ()
    defaults: dict = field(default_factory=dict)

    @property
    def columns(self) -> list:
        return [f.name for f in self.schema.fields]


CUSTOMERS = TableSpec(
    name="customers",
    schema=T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("is_active", T.BooleanType()),
    ]),
    primary_key=["customer_id"],
    nullable=("phone", "city"),
    max_length={"customer_id": 20, "full_name": 200, "email": 200, "phone": 20, "city": 100},
    unique=(("customer_id",), ("email",)),
    defaults={"created_at": "now", "updated_at": "now", "is_active": True},
)

PRODUCTS = TableSpec(
    name="products",
    schema=T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DecimalType(15, 2)),
        T.StructField("stock_qty", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    primary_key=["product_id"],
    max_length={"product_name": 200, "category": 100},
    unique=(("product_id",),),
    defaults={"stock_qty": 0, "created_at": "now"},
)

SHOP_ORDERS = TableSpec(
    name="shop_orders",
    schema=T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", T.DecimalType(15, 2)),
        T.StructField("payment_method", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    primary_key=["order_id"],
    nullable=("payment_method",),
    max_length={"customer_id": 20, "status": 20, "payment_method": 50},
    unique=(("order_id",),),
    defaults={"order_date": "today", "status": "pending", "created_at": "now",
              "updated_at": "now"},
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    schema=T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(15, 2)),
        T.StructField("discount_pct", T.DecimalType(5, 2)),
    ]),
    primary_key=["item_id"],
    unique=(("item_id",), ("order_id", "product_id")),
    defaults={"discount_pct": 0},
)

SHOP_TABLES = {spec.name: spec for spec in (CUSTOMERS, PRODUCTS, SHOP_ORDERS, ORDER_ITEMS)}

# Child column -> (parent table, parent column) for the three relationships.
FOREIGN_KEYS = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
]

CUSTOMER_OUTPUT_COLUMNS = ["customer_id", "full_name", "email", "phone", "city",
                           "is_active", "created_at"]
