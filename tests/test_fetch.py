"""The fetch stage with scripted transports: retries, waits and failures."""

from __future__ import annotations

import os

from pyspark import TaskContext

from orderlake.sources import web


def test_retry_waits_and_codes():
    calls, waits = [], []
    script = {"u1": [200], "u2": [429, 429, 200], "u3": [500, 404, 301], "u4": [301, 301, 301]}

    def transport(url, connect, total):
        calls.append(url)
        code = script[url].pop(0)
        return (code, "body" if code == 200 else None, None if code == 200 else f"HTTP {code}")

    r1 = web.fetch_with_retries("u1", transport, sleep=waits.append)
    r2 = web.fetch_with_retries("u2", transport, sleep=waits.append)
    r3 = web.fetch_with_retries("u3", transport, sleep=waits.append)
    assert r1 == ("u1", 200, 1, "body", None)
    assert r2[:4] == ("u2", 200, 3, "body")
    assert r3[1:3] == (301, 3) and r3[3] is None
    assert waits == [5, 5, 1, 1]


def test_fetch_pages_over_files(spark, scratch):
    # Made-up pages written as local files and fetched through file:// URLs.
    paths = []
    for i in range(6):
        p = os.path.join(scratch, f"p{i}.html")
        with open(p, "w", encoding="utf-8") as fh:
            fh.write(f"<p>trang {i}</p>")
        paths.append("file://" + p)
    urls = spark.createDataFrame([(u,) for u in paths + ["file://" + scratch + "/none.html"]],
                                 "url string")
    got = {r.url: r for r in web.fetch_pages(urls, sleep=lambda s: None).collect()}
    assert got[paths[3]].html == "<p>trang 3</p>" and got[paths[3]].http_code == 200
    missing = got["file://" + scratch + "/none.html"]
    assert missing.html is None and missing.attempts == 3 and missing.error


def test_fetch_json_parses_and_reports_errors(spark, scratch):
    p = os.path.join(scratch, "doc.json")
    with open(p, "w", encoding="utf-8") as fh:
        fh.write('{"id": 7, "name": "giá"}')
    urls = spark.createDataFrame([("file://" + p,), ("file://" + scratch + "/x.json",)], "url string")
    rows = {r.url: r for r in web.fetch_json(urls, "id long, name string").collect()}
    ok = rows["file://" + p]
    assert ok.error is None and ok.data.id == 7 and ok.data.name == "giá"
    assert rows["file://" + scratch + "/x.json"].error is not None


def _telling_tasks():
    """A transport whose made-up answers tell which task fetched them."""
    return lambda url, connect, total: (200, '{"task": %d}' % TaskContext.get().partitionId(), None)


def test_files_without_a_host_are_fetched_by_all_tasks(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 16)
    urls = spark.range(400).selectExpr("concat('file:///pages/', id) AS url")
    assert web.fetch_json(urls, "task int", _telling_tasks()).select("data.task").distinct().count() == 16


def test_only_urls_with_a_host_are_kept_to_a_few_fetchers(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 16)
    tasks = {}
    for start in ("file:///pages/", "https://shop.example/"):
        urls = spark.range(400).selectExpr(f"concat('{start}', id) AS url")
        tasks[start] = web.fetch_pages(urls, _telling_tasks(), per_host=3).select("html").distinct().count()
    assert tasks["file:///pages/"] == 16 and 1 <= tasks["https://shop.example/"] <= 3


def test_a_slow_body_stops_at_the_time_limit():
    class Slow:  # sends one byte at a time for ever; each takes a second of the made-up clock
        now = 0.0

        def read1(self, size):
            self.now += 1
            return b"x"

    slow = Slow()
    assert web.read_within(slow, 30, clock=lambda: slow.now) is None and slow.now == 31
