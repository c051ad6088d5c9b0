"""Revenue shares, products bought together, the word index and withdrawn feed files against plain
Python versions, on the tables and on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from orderlake.config import table_path
from orderlake.operators import cleaning, feed, fulfilment, reports, web
from orderlake.plans import feed as feed_jobs
from orderlake.plans import fulfilment as order_jobs
from orderlake.plans import shop, web as web_jobs


def _rows(spark, folder, *names):
    return [spark.read.parquet(table_path(folder, n)).collect() for n in names]


def _check_shares(found, orders, items):
    """Items of completed orders, their exact shares, and the totals they must sum to."""
    totals = {o.order_id: o.total_amount for o in orders if o.status == "completed"}
    own, got, ids = defaultdict(list), defaultdict(Decimal), Counter()
    for i in items:
        own[i.order_id].append(i)
    weight = lambda i: max(Fraction(0), Fraction(i.quantity) * Fraction(i.unit_price) * (100 - Fraction(i.discount_pct)))
    by_id = {(i.order_id, i.item_id): i for i in items}
    for r in found:
        got[r.order_id] += r.revenue
        ids[r.order_id, r.item_id, r.product_id] += 1
        if r.item_id is not None:
            whole, n = sum(map(weight, own[r.order_id])), len(own[r.order_id])
            share = weight(by_id[r.order_id, r.item_id]) / whole if whole else Fraction(1, n)
            assert r.revenue >= 0 and abs(Fraction(r.revenue) - share * Fraction(totals[r.order_id])) < Fraction(1, 100)
    assert dict(got) == totals
    assert ids == Counter((o, i.item_id, i.product_id) for o in totals for i in own[o]) + Counter(
        (o, None, None) for o in totals if not own[o])


def test_revenue_shares_sum_to_order_totals(spark, sf0001):
    found = order_jobs.allocate_order_revenue(spark, sf0001)
    assert dict(found.dtypes)["revenue"] == "decimal(15,2)"
    _check_shares(found.collect(), *_rows(spark, sf0001, "shop_orders", "order_items"))


def test_revenue_shares_of_odd_orders(spark):
    orders = spark.createDataFrame(
        [(1, "completed", Decimal("100.00")), (2, "completed", Decimal("0.05")), (3, "completed", Decimal("7.77")),
         (4, "pending", Decimal("5.00")), (5, "completed", Decimal("9999999999999.99"))],
        "order_id long, status string, total_amount decimal(15,2)")
    items = spark.createDataFrame(
        [(i, 1, 7, 1, Decimal("3.33"), Decimal(0)) for i in range(3)]  # one product three times
        + [(i, 2, i, 1, Decimal(0), Decimal(0)) for i in range(10, 17)]  # seven free items share 5 hundredths
        + [(20, 4, 1, 1, Decimal(1), Decimal(0)), (21, 9, 1, 1, Decimal(1), Decimal(0))]  # other and missing orders
        + [(30, 5, 1, 3, Decimal("4999999999999.99"), Decimal("12.50")), (31, 5, 2, -2, Decimal(5), Decimal(0)),
           (32, 5, 3, 1, Decimal("0.01"), Decimal("99.99"))],
        "item_id long, order_id long, product_id long, quantity int, unit_price decimal(15,2), discount_pct decimal(5,2)")
    _check_shares(fulfilment.allocate_order_revenue(orders, items).collect(), orders.collect(), items.collect())


def _pairs(items, orders, products):
    known, counted = {p.product_id for p in products}, {o.order_id for o in orders if o.status in ("completed", "processing")}
    held = defaultdict(set)
    for i in items:
        if i.order_id in counted and i.product_id in known:
            held[i.order_id].add(i.product_id)
    single = Counter(p for own in held.values() for p in own)
    both = Counter(pair for own in held.values() for pair in itertools.combinations(sorted(own), 2))
    return [(a, b, n, single[a], single[b], pytest.approx(n * len(held) / (single[a] * single[b])))
            for (a, b), n in sorted(both.items())]


@pytest.mark.parametrize("block", [1, 1000])
def test_products_bought_together(spark, sf0001, block):
    tables = [spark.read.parquet(table_path(sf0001, t)) for t in ("order_items", "shop_orders", "products")]
    found = sorted(tuple(r) for r in reports.products_bought_together(*tables, block=block).collect())
    expected = _pairs(*[t.collect() for t in tables])
    assert found == expected and len(found) > 100


def _words(line):
    keep = lambda c: unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd"
    return "".join(c if keep(c) else " " for c in unicodedata.normalize("NFC", line).lower()).split()


def _index(pages, lines):
    last = {}
    for p in pages:
        if p.http_code == 200:
            last[p.url] = max(last.get(p.url, (p.fetched_at, p.page_id)), (p.fetched_at, p.page_id))
    urls, found = {page: url for url, (_, page) in last.items()}, defaultdict(list)
    for r in lines:
        for word in _words(r.line) if r.page_id in urls else ():
            found[word, r.page_id].append(r.line_no)
    return sorted((w, p, urls[p], len(n), sorted(set(n))) for (w, p), n in found.items())


def test_word_index(spark, sf0001):
    found = web_jobs.index_crawled_pages(spark, sf0001)
    pages, lines = _rows(spark, sf0001, "web_pages")[0], web_jobs.extract_page_text(spark, sf0001).collect()
    assert sorted(tuple(r) for r in found.collect()) == _index(pages, lines)
    plan = found.where("word = 'data'")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(word,data)" in plan  # files skip other words by their statistics


def test_words_of_accented_text_and_repeated_fetches(spark):
    at = dt.datetime(2024, 1, 1)
    pages = spark.createDataFrame(
        [(1, "u", at, 200, "<p>old</p>"), (2, "u", at, 200, "<p>HÀ NỘI, ha-noi</p>\nHà 2x2"), (3, "u", at, 500, "<p>error</p>"),
         (4, "v", at, 200, None), (5, "w", at, 200, "ha ha")],
        "page_id long, url string, fetched_at timestamp, http_code int, html string")
    index = web.index_words(pages)
    assert {(r.word, r.page_id): (r.occurrences, r.line_nos) for r in index.collect()} == {
        ("hà", 2): (2, [1, 2]), ("nội", 2): (1, [1]), ("ha", 2): (1, [1]), ("noi", 2): (1, [1]), ("2x2", 2): (1, [2]),
        ("ha", 5): (2, [1])}
    assert [tuple(r) for r in web.find_pages(index, "HA noi").collect()] == [(2, "u", 2)]


@pytest.mark.parametrize("choice", ["orders_2024", "orders_2023", "none"])
def test_withdrawn_files(spark, sf0001, choice):
    raw = feed_jobs.raw_feed(spark, sf0001)
    files = raw.where(F.col("source_file").startswith(choice)).select("source_file").distinct()
    remaining, now = feed.without_files(raw, files), dt.datetime(2025, 1, 1)
    affected = feed.withdrawn_orders(raw, files)
    before, after = cleaning.clean_orders(raw, now), cleaning.clean_orders(remaining, now)
    table = feed.withdraw_files(before, remaining, affected, now)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(table) == rows(after)
    assert rows(feed.withdraw_files(table, remaining, affected, now)) == rows(after)  # again: no change

    place, gone = {}, {r.source_file for r in files.collect()}
    for r in cleaning.clean_before_dedupe(raw).collect():
        for key in ("all", r.source_file in gone):
            place[key, r.order_id] = max(place.get((key, r.order_id), ("", 0)), (r.source_file, r.row_no))
    expected = {(order, "replaced" if (False, order) in place else "removed", *place.get((False, order), (None, None)))
                for (key, order), (file, _) in place.items() if key == "all" and file in gone}
    assert {tuple(r) for r in affected.collect()} == expected


def test_withdrawing_writes_the_list_of_files(spark, sf0001, scratch):
    found = feed_jobs.withdraw_feed_files(spark, sf0001, withdrawn_path=scratch + "/withdrawn")
    listed = spark.read.parquet(scratch + "/withdrawn")
    left = feed.withdrawn_orders(feed.without_files(feed_jobs.raw_feed(spark, sf0001), listed), listed)
    assert found.columns == ["order_id", "outcome", "source_file", "row_no"] and left.isEmpty()
