"""The nine-step feed cleaning on small hand-made feeds and on the feed table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from oracle_support import duck_rows, normalized
from orderlake.functions.amounts import parse_money
from orderlake.operators import cleaning, feed as feed_ops
from orderlake.plans import feed

COLS = "source_file string, row_no long, order_id string, customer_id string, product string, " \
       "amount string, status string, date string"


def _feed(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_dirty_feed_steps(spark):
    # Made-up records, one fault per step: no customer, a negative amount, an impossible
    # date, and an order delivered again with an unknown status.
    rows = [
        ("june.csv", 1, "A7", " K1", "Kettle", "250000", "completed", "2025-06-02"),
        ("june.csv", 2, "A8", None, "Fan", "310000", "pending", "2025-06-02"),
        ("june.csv", 3, "A9", "K2", "Rug", "-1", "pending", "2025-06-03"),
        ("june.csv", 4, "B1", "K3", "Desk", "9000000", "failed", "2025-06-31"),
        ("june.csv", 5, "B2", "K4", "Pen", "5000", "COMPLETED ", "2025-06-07"),
        ("july.csv", 1, "B3", "K4", "Ink", "7000", "pending", "2025-07-01"),
        ("july.csv", 2, "B4", "K5", "Ink", "7000", "pending", "2025-07-01"),
        ("june.csv", 6, "A7", "K1", "KETTLE", "20000000", "returned", "2025-06-02"),
    ]
    now = dt.datetime(2025, 8, 1, 12, 0, 0)
    out = cleaning.clean_orders(_feed(spark, rows), now=now).orderBy("order_id").collect()
    assert [r.order_id for r in out] == ["a7", "b2", "b3", "b4"]
    first = out[0]
    assert (first.customer_id, first.product, first.status, first.amount_tier,
            first.day_of_week, first.week_num, first.is_weekend) == \
        ("k1", "kettle", "unknown", "premium", "Monday", 23, False)
    assert first.amount == Decimal("20000000.00") and out[1].is_weekend
    assert first.date == dt.datetime(2025, 6, 2)
    assert first._processed_at == now.isoformat() and first._source == "orders_etl_v1"
    audit = cleaning.cleaning_audit(_feed(spark, rows)).orderBy("step_no").collect()
    assert [r.rows_out for r in audit] == [8, 8, 7, 6, 6, 5, 4, 4, 4]
    assert {r.drop_rate for r in audit} == {50.0}
    assert sum(r.dropped for r in audit) == 4


def test_empty_feed_audit_has_null_rate(spark):
    audit = cleaning.cleaning_audit(_feed(spark, [])).collect()
    assert len(audit) == 9 and all(r.drop_rate is None and r.rows_in == 0 for r in audit)


def test_amount_and_date_rules(spark):
    # Made-up amount and date texts covering each rule of steps 4 and 6.
    cases = [("1500000", "2024-01-15", True), ("1.5e+06", "2024-01-15 10:00:00", True),
             ("0", "2024-01-15t10:00:00", True), ("-0.001", "2024-01-15", False),
             ("1,500,000", "2024-01-15", False), ("1e30", "2024-01-15", False),
             ("nan", "2024-01-15", False), ("12.345", "2024-02-30", False),
             ("12.345", "2024-02-29", True), ("7", "2024-01-15 24:00:00", False),
             ("-0", "15/01/2024", False), ("-0.00", "2023-12-31", True)]
    rows = [("f", i, str(i), "c1", "p", a, "completed", d) for i, (a, d, _) in enumerate(cases)]
    kept = {r.order_id: r for r in cleaning.clean_orders(_feed(spark, rows)).collect()}
    assert set(kept) == {str(i) for i, c in enumerate(cases) if c[2]}
    assert kept["8"].amount == Decimal("12.35")
    assert kept["1"].date == dt.datetime(2024, 1, 15, 10, 0, 0)


def test_parse_money_errors(spark):
    texts = ["1,500,000", "3000000 VND", "-500", "abc", "", None, "NaN", "inf", "1e30",
             " 2,000 VND ", "-0.004", "12.345"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [tuple(r.p) for r in df.select(parse_money(F.col("v")).alias("p")).collect()]
    assert got[0] == (True, Decimal("1500000.00"), None)
    assert got[1] == (True, Decimal("3000000.00"), None)
    assert got[2] == (False, None, "negative")
    assert all(g == (False, None, "unparseable") for g in got[3:9])
    assert got[9] == (True, Decimal("2000.00"), None)
    assert got[10] == (False, None, "negative")
    assert got[11] == (True, Decimal("12.35"), None)


def test_clean_feed_matches_sql_except_run_time(spark, sf001):
    clean = feed.clean_feed(spark, sf001).drop("_processed_at", "_source")
    cols, expected = duck_rows(sf001, feed.CLEAN_FEED_CTE + " SELECT " + ", ".join(
        clean.columns) + " FROM clean")
    assert cols == clean.columns
    assert normalized(expected) == normalized(tuple(r) for r in clean.collect())


def test_keep_last_ignores_partitioning(spark, sf001):
    raw = feed.raw_feed(spark, sf001)
    a = cleaning.clean_orders(raw.repartition(1), now=dt.datetime(2024, 1, 1))
    b = cleaning.clean_orders(raw.repartition(7, "row_no"), now=dt.datetime(2024, 1, 1))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_status_totals_records_are_sorted(spark, sf001):
    clean = feed.clean_feed(spark, sf001)
    rows = feed_ops.status_totals(clean, with_records=True).collect()
    for r in rows:
        assert r.order_ids == sorted(r.order_ids) and len(r.order_ids) == r.n


def test_calendar_features_use_iso_weeks(spark):
    rows = [(dt.date(2024, 1, 6),), (dt.date(2024, 12, 30),), (dt.date(2021, 1, 3),), (None,)]
    df = spark.createDataFrame(rows, "date date")
    got = [(r.day_of_week, r.week_num, r.is_weekend)
           for r in cleaning.calendar_features(df).orderBy(F.col("date").asc_nulls_last()).collect()]
    assert got == [("Sunday", 53, True), ("Saturday", 1, True), ("Monday", 1, False),
                   (None, None, None)]
