"""Merging and purging against plain Python versions on the tables, and on their own results."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from pyspark.sql import functions as F

from orderlake.config import table_path
from orderlake.operators import upkeep
from orderlake.plans import upkeep as jobs
from orderlake.schemas import EMAIL_PATTERN


def _rows(spark, folder, name):
    return spark.read.parquet(table_path(folder, name)).collect()


def _merged(customers):
    first, pattern = {}, re.compile(EMAIL_PATTERN.replace(r"\z", r"\Z"))
    groups = [(r.email.strip().lower(), r) for r in customers if pattern.search(r.email.strip())]
    for email, r in sorted(groups, key=lambda g: (g[1].created_at, g[1].customer_id)):
        first.setdefault(email, r.customer_id)
    return {r.customer_id: first[email] for email, r in groups if first[email] != r.customer_id}


def test_merge_equals_a_plain_version(spark, sf001):
    merged = _merged(_rows(spark, sf001, "customers"))
    orders = Counter(r.customer_id for r in _rows(spark, sf001, "shop_orders"))
    found = jobs.merge_duplicate_customers(spark, sf001).collect()
    assert sorted(map(tuple, found)) == sorted((i, kept, orders[i]) for i, kept in merged.items()) != []


def test_merging_keeps_orders_and_settles(spark):
    at = lambda d: dt.datetime(2024, 1, d)
    customers = spark.createDataFrame(
        [("b", " An@x.vn ", at(2)), ("a", "an@X.vn", at(2)), ("c", "an@x.vn", at(3)), ("d", "an at x.vn", at(1)),
         ("e", "an at x.vn", at(1)), ("f", None, at(1)), ("g", "an@x.vn ", at(4))],
        "customer_id string, email string, created_at timestamp")
    orders = spark.createDataFrame([(1, "b"), (2, "b"), (3, "c"), (4, "a"), (5, "gone"), (6, None), (7, "B")],
                                   "order_id long, customer_id string")
    merged = upkeep.duplicate_customers(customers)
    kept, moved, report = upkeep.merge_customers(customers, orders, merged)
    assert sorted(map(tuple, report.collect())) == [("b", "a", 2), ("c", "a", 1), ("g", "a", 0)]
    assert sorted(r.customer_id for r in kept.collect()) == ["a", "d", "e", "f"]
    assert dict(map(tuple, moved.collect())) == {1: "a", 2: "a", 3: "a", 4: "a", 5: "gone", 6: None, 7: "B"}
    assert upkeep.duplicate_customers(kept).isEmpty()


def test_purge_equals_a_plain_version(spark, sf001):
    orders = Counter(r.customer_id for r in _rows(spark, sf001, "shop_orders"))
    items = Counter(r.product_id for r in _rows(spark, sf001, "order_items"))
    chosen = [("customers", r.customer_id, orders[r.customer_id]) for r in _rows(spark, sf001, "customers") if not r.is_active]
    chosen += [("products", str(r.product_id), items[r.product_id]) for r in _rows(spark, sf001, "products") if r.stock_qty == 0]
    assert sorted(map(tuple, jobs.purge_unused_records(spark, sf001).collect())) == \
        sorted((*c, "refused" if c[2] else "deleted") for c in chosen)


def test_one_refusal_stops_no_other_deletion(spark):
    products = spark.createDataFrame([(1, 0), (2, 0), (3, 5), (4, None)], "product_id long, stock_qty int")
    items = spark.createDataFrame([(2,), (2,), (9,), (None,)], "product_id long")
    sold_out = F.col("stock_qty") == 0
    kept, report = upkeep.purge_unused(products, "product_id", sold_out, items, "products")
    assert sorted(map(tuple, report.collect())) == [("products", "1", 0, "deleted"), ("products", "2", 2, "refused")]
    assert sorted(r.product_id for r in kept.collect()) == [2, 3, 4]
    assert upkeep.purge_unused(kept, "product_id", sold_out, items, "products")[0].count() == 3
