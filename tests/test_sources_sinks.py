"""Readers and writers on small files built by the tests, odd rows included."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from orderlake.plans import layout
from orderlake.sinks import files as sinks


def _write(path, text, mode="w", encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, encoding=None if "b" in mode else encoding) as fh:
        fh.write(text)
    return path


def test_four_formats_round_trip(spark, sf001, scratch):
    orders = spark.read.parquet(os.path.join(sf001, "shop_orders.parquet"))
    odd = spark.createDataFrame(
        [(10**9, "C1", None, "completed", None, "", None, None),
         (10**9 + 1, " Hà, \"Nội\" ", None, "pending", None, "thẻ", None, None)],
        orders.schema)
    data = orders.unionByName(odd)
    written = sinks.write_formats(data, scratch, "orders")
    for fmt, path in written.items():
        back = layout.read_back(spark, path, fmt, data.schema)
        if fmt == "csv":
            back = back.withColumn("payment_method", F.coalesce("payment_method", F.lit("")))
            expected = data.withColumn("payment_method", F.coalesce("payment_method", F.lit("")))
        else:
            expected = data
        assert back.exceptAll(expected).count() == 0, fmt
        assert expected.exceptAll(back).count() == 0, fmt
    with open([os.path.join(written["csv"], f) for f in os.listdir(written["csv"])
               if f.endswith(".csv")][0], "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"


def test_partitioned_write_keeps_null_and_slash(spark, scratch):
    df = spark.createDataFrame([(1, "a/b"), (2, None), (3, "a/b"), (4, "x")], "id long, k string")
    path = os.path.join(scratch, "parts")
    sinks.write_partitioned(df, path, "parquet", "k")
    back = spark.read.schema(df.schema).parquet(path)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == \
        sorted(map(tuple, df.collect()), key=lambda r: r[0])
    with pytest.raises(ValueError):
        sinks.write_partitioned(df, path, "parquet", "missing")
    sinks.write_partitioned(df, os.path.join(scratch, "pj"), "json", "k")
    for folder in os.listdir(os.path.join(scratch, "pj")):
        if folder.startswith("k="):
            for f in os.listdir(os.path.join(scratch, "pj", folder)):
                if f.startswith("part-"):
                    with open(os.path.join(scratch, "pj", folder, f), encoding="utf-8") as fh:
                        assert isinstance(json.loads(fh.read()), list)


def test_clustered_layout_lookups(spark, sf001, scratch):
    import datetime as dt
    orders = spark.read.parquet(os.path.join(sf001, "shop_orders.parquet"))
    out = layout.write_orders_layout(spark, orders, os.path.join(scratch, "o"),
                                     os.path.join(scratch, "c"))
    laid = layout.read_orders_layout(spark, out["orders"])
    a = layout.orders_in_range(laid, dt.date(2024, 1, 10), dt.date(2024, 2, 20))
    b = orders.where(F.col("order_date").between(dt.date(2024, 1, 10), dt.date(2024, 2, 20)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    plan = a._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_month" in plan
    s = layout.orders_by_status(laid, "refunded")
    assert s.count() == orders.where("status = 'refunded'").count()
    c = layout.orders_of_customer(laid, "C000000007")
    assert c.count() == orders.where("customer_id = 'C000000007'").count()
    completed = spark.read.parquet(out["completed"])
    assert completed.count() == orders.where("status = 'completed'").count()


def test_partitioned_json_files_are_arrays(spark, scratch):
    path = os.path.join(scratch, "by-status")
    df = spark.range(6000).selectExpr("id", "concat('s', id % 3) AS status").repartition(3)
    sinks.write_partitioned(df, path, "json", "status")
    ids = []
    for folder, _, names in os.walk(path):
        for name in names:
            if name.startswith("part-") and not folder.endswith("/_values"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    records = json.load(fh)
                assert {f"status=s{r['id'] % 3}" for r in records} == {os.path.basename(folder)}
                ids += [r["id"] for r in records]
    assert sorted(ids) == list(range(6000))


def test_a_large_partition_is_written_as_several_json_documents(spark, scratch):
    rows = 2 * sinks.DOCUMENT_RECORDS + 1
    path = sinks.write_json(spark.range(rows).coalesce(1), f"{scratch}/numbers")
    documents = [json.loads(r.value) for r in spark.read.text(path, wholetext=True).collect()]
    assert sorted(map(len, documents)) == [1, sinks.DOCUMENT_RECORDS, sinks.DOCUMENT_RECORDS]
    assert sorted(r["id"] for d in documents for r in d) == list(range(rows))


def test_texts_are_written_one_per_row_by_the_tasks(spark, scratch):
    rows = [("a/b", "ủ\r\nx"), ("c", None), ("d", "1"), ("d", "2"), (None, "n")]
    df = spark.createDataFrame(rows, "k string, value string")
    sinks.write_texts(df, f"{scratch}/texts", "k")
    sinks.write_texts(df.where("k <> 'c' OR k IS NULL"), f"{scratch}/texts", "k")
    found = spark.read.text(f"{scratch}/texts", wholetext=True)
    assert sorted((r.k or "", r.value) for r in found.collect()) == [
        ("", "n\n"), ("a/b", "ủ\r\nx\n"), ("d", "1\n"), ("d", "2\n")]
    assert sorted(os.listdir(f"{scratch}/texts/k=d")) == ["part-00000.txt", "part-00001.txt"]
