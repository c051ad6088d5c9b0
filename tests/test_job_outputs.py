"""What jobs write beside the rows they return."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from orderlake.operators import changes
from orderlake.plans import tables, web


def _new_folder(spark, before, name):
    """The scratch folder of that name that a job made since ``before`` was listed."""
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    found = [x for x in os.listdir(root) if x not in before and x.startswith(f"orderlake-{name}-")]
    assert len(found) == 1
    return os.path.join(root, found[0])


def _listed(spark):
    return set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")))


def _feed(spark, folder):
    rows = [("one.csv", i + 1, x) for i, x in enumerate(["h", "1,a,b,5,completed", "2,a,b,5,cancelled"])]
    rows += [("two.csv", 1, "h")]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{folder}/feed_lines.parquet")


def test_line_counts_of_crawled_pages_are_reported(spark, scratch):
    pages = [(1, "http://a.example/1", 200, "<p>data</p>\n<p>other</p>"), (2, "http://a.example/2", 404, "data")]
    spark.createDataFrame(pages, "page_id long, url string, http_code int, html string").write.parquet(
        f"{scratch}/web_pages.parquet")
    before = _listed(spark)
    assert web.crawl_page_text(spark, scratch, "data").first().text == "data"
    counts = spark.read.parquet(_new_folder(spark, before, "crawl") + "/line_counts")
    assert [tuple(r) for r in counts.collect()] == [(1, "http://a.example/1", 2, 1)]


def test_deleting_a_customer_in_use_is_refused(spark):
    customers = spark.createDataFrame([("a",), ("b",), (None,)], "customer_id string")
    orders = spark.createDataFrame([(1, "a"), (2, None)], "order_id long, customer_id string")
    left = changes.delete_unreferenced(customers, "customer_id", F.col("customer_id") == "b", orders)
    assert {r.customer_id for r in left.collect()} == {"a", None}
    with pytest.raises(ValueError, match="customer_id a is still referenced"):
        changes.delete_unreferenced(customers, "customer_id", F.col("customer_id").isin("a", "b"), orders)


def test_change_batches_date_new_customers_with_the_run(spark, sf0001):
    started, before = dt.datetime.now(), _listed(spark)
    tables.apply_change_batches(spark, sf0001)
    written = spark.read.parquet(_new_folder(spark, before, "change-batches") + "/customers")
    new = written.join(spark.read.parquet(f"{sf0001}/customers.parquet"), "customer_id", "left_anti")
    newest = new.agg(F.max("created_at"), F.count(F.lit(1))).first()
    assert newest[1] > 0 and newest[0] >= started
