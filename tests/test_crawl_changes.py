"""Changes between successive fetches against a plain Python version, on made-up pages and the tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from orderlake.config import table_path
from orderlake.operators import web

SCHEMA = "page_id long, url string, fetched_at timestamp, http_code int, html string"


def _expected(fetches, lines):
    by_url = defaultdict(list)
    for f in fetches:
        if f["http_code"] == 200:
            by_url[f["url"]].append((f["fetched_at"], f["page_id"]))
    for url, own in by_url.items():
        own.sort()
        for (_, before), (_, now) in zip(own, own[1:]):
            yield from ((now, before, url, "added", x) for x in lines[now] - lines[before])
            yield from ((now, before, url, "removed", x) for x in lines[before] - lines[now])


def _check(pages):
    lines = defaultdict(set)
    for r in web.extract_page_text(pages).collect():
        lines[r.page_id].add(r.line)
    expected = sorted(_expected([r.asDict() for r in pages.drop("html").collect()], lines))
    assert sorted(map(tuple, web.crawl_changes(pages).collect())) == expected
    return expected


def test_changes_equal_a_plain_version(spark, sf001):
    assert _check(spark.read.parquet(table_path(sf001, "web_pages")))


def test_failed_fetches_ties_and_empty_pages(spark):
    at = lambda h: dt.datetime(2024, 1, 1, h)
    rows = [(1, "u", at(1), 200, "<p>a</p>\nb\nb"), (2, "u", at(2), 404, "gone"), (4, "u", at(3), 200, "b\n a "),
            (3, "u", at(3), 200, "B\na"), (5, "u", at(4), 200, None), (6, "U", at(4), 200, "x"), (7, "v", at(1), 200, "x")]
    assert [r[:2] + r[3:] for r in _check(spark.createDataFrame(rows, SCHEMA))] == [
        (3, 1, "added", "B"), (3, 1, "removed", "b"), (4, 3, "added", "b"), (4, 3, "removed", "B"),
        (5, 4, "removed", "a"), (5, 4, "removed", "b")]
