"""Hand-worked cases for lines, pages, lookups, paging and validation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlake.operators import changes, reports, web
from orderlake.schemas import CUSTOMERS


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


# Made-up order lines: two equal amounts above ten million, one cancelled order, a product sold twice.
ORDER_LINES = [
    "order_id,customer_id,product,amount,status,date",
    "21,K9,Green tea,40000,completed,2025-03-01",
    "22,K2,Rice cooker,28000000,pending,2025-03-01",
    "23,K9,Green tea,60000,completed,2025-03-02",
    "24,K4,Bicycle,30000000,cancelled,2025-03-02",
    "25,K2,Lamp,900000,completed,2025-03-04",
    "26,K7,Bicycle,28000000,completed,2025-03-05",
]


def test_page_text_rules(spark):
    pages = spark.createDataFrame([
        (1, "https://A.example/x", 200, "<p>A &amp; B</p>\n\t  \n<b>giá</b>  tốt\n<script>x</script>"),
        (2, "https://a.example/y", 404, "<p>not found</p>"),
        (3, "https://b.example", 200, None),
    ], "page_id long, url string, http_code int, html string")
    text = [(r.page_id, r.line_no, r.line) for r in web.extract_page_text(pages).collect()]
    assert text == [(1, 1, "A & B"), (1, 2, "giá tốt")]
    assert web.filter_keyword(web.extract_page_text(pages), "GIA").count() == 0
    assert web.filter_keyword(web.extract_page_text(pages), "GIÁ").count() == 1
    report = {r.page_id: r for r in web.crawl_report(pages, "a &", dt.datetime(2025, 1, 1)).collect()}
    assert (report[1].lines_extracted, report[1].lines_kept, report[1].text) == (2, 1, "A & B")
    assert (report[3].lines_extracted, report[3].text) == (0, "")
    counts = {r.host: r for r in web.page_keyword_counts(pages, "a").collect()}
    assert counts["a.example"].pages == 1 and counts["b.example"].lines == 0


def _customers(spark):
    now = dt.datetime(2024, 1, 1)
    # Made-up customers: two spellings of a city, a percent sign in a name, one inactive.
    rows = [("C101", "Mai Linh", "linh@shop.example", None, "Huế", now, now, True),
            ("C102", "Đỗ Bảo", "do@shop.example", "0900000102", "hcm", now, now, True),
            ("C103", "Kim", "kim@shop.example", None, "HUẾ", now, now, False),
            ("C104", "Giảm 50% Sơn", "son@shop.example", None, None, now, now, True)]
    return spark.createDataFrame(rows, CUSTOMERS.schema)


def test_validation_errors(spark):
    # Made-up sign-up candidates with one fault each.
    req = spark.createDataFrame([
        (1, "C001", "An", "an@example.com", "0901234567", None),
        (2, "c12", "B", "bad at example.com", "+84 9 123 4567", None),
        (3, "C1234", "Nam", "nam@example.com\n", None, None),
        (4, None, None, None, None, None),
    ], "request_id long, customer_id string, full_name string, email string, phone string, city string")
    errs = {r.request_id: r.errors for r in changes.validate_customers(req).collect()}
    assert errs == {1: [], 2: ["customer_id", "full_name", "email", "phone"], 3: ["email"],
                    4: ["customer_id", "full_name", "email"]}
    orders = spark.createDataFrame([(1, None, None, Decimal("0.00"), None),
                                    (2, "C1", dt.date(2024, 1, 2), Decimal("5.00"), "cash")],
                                   "order_id long, customer_id string, order_date date, "
                                   "total_amount decimal(15,2), payment_method string")
    v = {r.order_id: r for r in changes.validate_new_orders(orders, dt.date(2026, 1, 1)).collect()}
    assert v[1].errors == ["customer_id", "total_amount"] and v[1].order_date == dt.date(2026, 1, 1)
    assert v[2].errors == []


def test_shop_report_ties_and_gaps(spark):
    rows = [(1, "C1", dt.date(2024, 1, 5), "completed", Decimal("10.00")),
            (2, "C2", dt.date(2024, 1, 6), "completed", Decimal("10.00")),
            (3, "C3", dt.date(2024, 3, 1), "completed", Decimal("5.00")),
            (4, "C1", dt.date(2024, 2, 1), "completed", Decimal("1.00")),
            (5, "C9", dt.date(2024, 2, 2), "cancelled", Decimal("99.00"))]
    orders = spark.createDataFrame(rows, "order_id long, customer_id string, order_date date, "
                                         "status string, total_amount decimal(15,2)")
    customers = spark.createDataFrame([("C1", "A", "X"), ("C2", "B", "Y"), ("C3", "C", None)],
                                      "customer_id string, full_name string, city string")
    rank = {r.customer_id: (r.revenue_rank, r.running_total, r.pct_of_total)
            for r in reports.customer_revenue_rank(orders, customers).collect()}
    assert rank == {"C1": (1, Decimal("11.00"), Decimal("42.31")),
                    "C2": (2, Decimal("21.00"), Decimal("38.46")),
                    "C3": (3, Decimal("26.00"), Decimal("19.23"))}
    change = {r.month: r.mom_change for r in reports.monthly_revenue_change(orders).collect()}
    assert change[dt.date(2024, 1, 1)] is None and change[dt.date(2024, 3, 1)] == Decimal("4.00")
    streaks = reports.purchase_streaks(orders, customers).collect()
    assert [(r.customer_id, r.consecutive_months) for r in streaks] == [("C1", 2)]
    with pytest.raises(ValueError):
        reports.top_customers(orders, customers, 51)
