"""Bills, deliveries and restated revenue against plain Python versions, on made-up rows and the tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from orderlake.config import table_path
from orderlake.operators import changes, fulfilment
from orderlake.plans import fulfilment as jobs

SHOP = ("pending", "processing", "completed", "cancelled", "refunded")


def _tables(spark, folder, *names):
    return [[r.asDict() for r in spark.read.parquet(table_path(folder, n)).collect()] for n in names]


def _histories(products, price_changes):
    """Per product its versions (start, price), oldest first."""
    out = {}
    for p in products:
        at = {p["created_at"]: (-1, p["price"])}
        for c in price_changes:
            if c["product_id"] == p["product_id"] and c["new_price"] is not None and c["changed_at"] >= p["created_at"]:
                at[c["changed_at"]] = max(at.get(c["changed_at"], (-2, 0)), (c["change_id"], c["new_price"]))
        out[p["product_id"]] = versions = []
        for start in sorted(at):
            if not versions or versions[-1][1] != at[start][1]:
                versions.append((start, at[start][1]))
    return out


def _audit(orders, items, products, price_changes):
    history, of_order = _histories(products, price_changes), defaultdict(list)
    for i in items:
        of_order[i["order_id"]].append(i)
    for o in orders:
        own = of_order[o["order_id"]]
        total = sum(Fraction(i["quantity"]) * Fraction(i["unit_price"]) * (1 - Fraction(i["discount_pct"]) / 100) for i in own)
        prices = [next((p for start, p in reversed(history.get(i["product_id"], [])) if start <= o["created_at"]), None)
                  for i in own]
        yield (o["order_id"], o["total_amount"], len(own), total, Fraction(o["total_amount"]) - total,
               sum(p is not None and p != i["unit_price"] for p, i in zip(prices, own)), prices.count(None))


def _exact(rows):
    return sorted(tuple(Fraction(v) if isinstance(v, Decimal) else v for v in r) for r in rows)


def test_billing_audit_equals_a_plain_version(spark, sf0001):
    tables = _tables(spark, sf0001, "shop_orders", "order_items", "products", "price_changes")
    found = jobs.audit_order_billing(spark, sf0001)
    assert dict(found.dtypes)["items_total"] == dict(found.dtypes)["difference"] == "decimal(38,6)"
    assert _exact(found.collect()) == _exact(_audit(*tables))


@pytest.fixture(scope="module")
def catalog(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    products = spark.createDataFrame([(1, Decimal(10), 5, day(2)), (2, Decimal(7), 0, day(1))],
                                     "product_id long, price decimal(15,2), stock_qty int, created_at timestamp")
    price_changes = spark.createDataFrame(
        [(1, 1, Decimal(12), day(2)), (2, 1, Decimal(11), day(2)), (3, 1, None, day(3)), (4, 1, Decimal(11), day(4)),
         (5, 1, Decimal(15), day(25)), (5, 1, Decimal(15), day(25)), (6, 1, Decimal(99), day(1)), (7, 9, Decimal(1), day(5))],
        "change_id long, product_id long, new_price decimal(15,2), changed_at timestamp")
    return products, price_changes


def test_a_change_at_creation_replaces_the_catalog_price(catalog):
    history = changes.product_price_history(*catalog).where("product_id = 1").orderBy("valid_from").collect()
    first, second = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 25)
    assert [tuple(r)[1:] for r in history] == [(Decimal(11), first, second, False), (Decimal(15), second, None, True)]


def test_prices_at_the_edges_of_versions(spark, catalog):
    at = [dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 24, 23, 59),
          dt.datetime(2024, 1, 25), dt.datetime(2025, 6, 1)]
    orders = spark.createDataFrame(list(enumerate(at)), "order_id long, created_at timestamp")
    items = spark.createDataFrame([(i, p) for i in range(5) for p in (1, 3)] + [(9, 1)], "order_id long, product_id long")
    found = fulfilment.price_items(orders, items, *catalog).collect()
    assert sorted((r.product_id, r.order_id, r.price_in_force) for r in found if r.product_id == 1) == \
        [(1, 0, None), (1, 1, Decimal(11)), (1, 2, Decimal(11)), (1, 3, Decimal(15)), (1, 4, Decimal(15))]
    assert {r.price_in_force for r in found if r.product_id == 3} == {None} and len(found) == 10


def _shipping(orders, items, products):
    stock = {p["product_id"]: p["stock_qty"] for p in products}
    when = {o["order_id"]: o["created_at"] for o in orders if o["status"] in ("pending", "processing")}
    queue = sorted((i for i in items if i["order_id"] in when and i["quantity"] > 0),
                   key=lambda i: (when[i["order_id"]], i["order_id"], i["item_id"]))
    used, covered = defaultdict(int), defaultdict(list)
    for i in queue:
        used[i["product_id"]] += i["quantity"]
        covered[i["order_id"]].append(used[i["product_id"]] <= stock.get(i["product_id"], 0))
    return sorted((o, len(c), sum(c), all(c)) for o, c in covered.items())


def test_shipping_plan_equals_a_plain_queue(spark, sf0001):
    expected = _shipping(*_tables(spark, sf0001, "shop_orders", "order_items", "products"))
    assert sorted(map(tuple, jobs.plan_order_shipping(spark, sf0001).collect())) == expected


def test_a_claim_too_large_blocks_those_after_it(spark, catalog):
    noon = dt.datetime(2024, 3, 1, 12)
    orders = spark.createDataFrame([(1, "pending", noon), (2, "processing", noon), (3, "pending", noon),
                                    (4, "completed", noon), (5, "pending", noon - dt.timedelta(days=2))],
                                   "order_id long, status string, created_at timestamp")
    items = spark.createDataFrame([(1, 1, 1, 2), (2, 2, 1, 3), (3, 3, 1, 1), (4, 4, 1, 5), (5, 5, 1, 2), (6, 5, 8, 1),
                                   (7, 3, 2, 0), (8, 1, 1, -4)], "item_id long, order_id long, product_id long, quantity int")
    claims = fulfilment.queue_claims(orders, items, catalog[0])
    # five in stock: order 5 takes two, order 1 two, order 2 wants three, so order 3 waits as well
    assert sorted(map(tuple, fulfilment.plan_order_shipping(claims).collect())) == \
        [(1, 1, 1, True), (2, 1, 0, False), (3, 1, 0, False), (5, 2, 1, False)]
    assert sorted(map(tuple, fulfilment.short_products(claims, catalog[0]).collect())) == [(1, 8, 5, 3), (8, 1, 0, 1)]


def _restated(orders, events):
    """Merges week by week and compares the states."""
    known = {o["order_id"]: o for o in orders}
    state, out, best = {i: o["status"] for i, o in known.items()}, defaultdict(lambda: [0, 0, 0]), {}
    for week in sorted({e["batch_no"] for e in events}):
        for e in events:
            if e["batch_no"] == week and e["status"] in SHOP and e["order_id"] in known:
                key = (e["updated_at"], e["update_id"], e["status"])
                best[e["order_id"]] = max(best.get(e["order_id"], key), key)
        for i, (at, _, status) in best.items():
            if at > known[i]["updated_at"] and state[i] != status:
                change = (status == "completed") - (state[i] == "completed")
                if change:
                    row = out[week, known[i]["order_date"].replace(day=1)]
                    row[0 if change > 0 else 1] += 1
                    row[2] += change * known[i]["total_amount"]
                state[i] = status
    return sorted((*key, *row) for key, row in out.items())


def test_restatements_equal_weekly_merges(spark, sf0001):
    expected = _restated(*_tables(spark, sf0001, "shop_orders", "order_updates"))
    assert sorted(map(tuple, jobs.revenue_restatements(spark, sf0001).collect())) == expected != []


def test_an_order_completed_late_and_refunded_later(spark):
    at = lambda d: dt.datetime(2024, 5, d)
    orders = spark.createDataFrame([(1, dt.date(2024, 4, 30), "pending", Decimal(9), at(1))],
                                   "order_id long, order_date date, status string, total_amount decimal(15,2), updated_at timestamp")
    events = spark.createDataFrame(
        [(1, 1, 1, "completed", at(3)), (2, 2, 1, "pending", at(2)), (3, 3, 1, "refunded", at(9)), (3, 3, 1, "refunded", at(9)),
         (4, 4, 1, "completed", at(8)), (5, 4, 1, "lost", at(10)), (6, 4, 2, "completed", at(10))],
        "update_id long, batch_no int, order_id long, status string, updated_at timestamp")
    april = dt.date(2024, 4, 1)
    assert sorted(map(tuple, fulfilment.revenue_restatements(orders, events).collect())) == \
        [(1, april, 1, 0, Decimal(9)), (3, april, 0, 1, Decimal(-9))]
