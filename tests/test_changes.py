"""Table changes against one-at-a-time models and declared laws."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
from pyspark.sql import functions as F

from orderlake.operators import batches, changes, constraints
from orderlake.plans import tables
from orderlake.schemas import FOREIGN_KEYS, SHOP_STATUSES, SHOP_TABLES
from orderlake.sources.tables import read_table

NOW = dt.datetime(2026, 1, 1)
CUSTOMER_ID = re.compile(r"C[0-9]{3,}")
EMAIL = re.compile(r"[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}", re.IGNORECASE | re.ASCII)
PHONE = re.compile(r"0[0-9]{9}")


def _valid(r) -> bool:
    return (r.customer_id is not None and CUSTOMER_ID.fullmatch(r.customer_id) is not None
            and r.full_name is not None and 2 <= len(r.full_name) <= 200
            and r.email is not None and EMAIL.fullmatch(r.email) is not None
            and (r.phone is None or PHONE.fullmatch(r.phone) is not None))


def _one_by_one(customers: pd.DataFrame, requests: pd.DataFrame, validate: bool):
    ids, emails = set(customers.customer_id), set(customers.email)
    out = {}
    for r in requests.sort_values(["received_at", "request_id"]).itertuples():
        if validate and not _valid(r):
            out[r.request_id] = "invalid"
            continue
        if r.customer_id is None or r.email is None:
            out[r.request_id] = "skipped"
            continue
        if r.customer_id in ids or r.email in emails:
            out[r.request_id] = "conflict"
            continue
        ids.add(r.customer_id)
        emails.add(r.email)
        out[r.request_id] = "created"
    return out


def _pandas(df):
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns) \
        .astype(object).where(lambda d: d.notna(), None)


def test_register_customers_one_by_one(spark, sf001):
    customers = read_table(spark, sf001, "customers")
    requests = read_table(spark, sf001, "customer_requests")
    outcomes, nxt = changes.register_customers(customers, requests, NOW)
    got = {r.request_id: r.outcome for r in outcomes.collect()}
    expected = _one_by_one(_pandas(customers), _pandas(requests), validate=True)
    assert got == expected
    assert nxt.count() == customers.count() + sum(1 for v in expected.values() if v == "created")
    assert nxt.groupBy("customer_id").count().where("count > 1").count() == 0


def test_insert_ignore_one_by_one_and_idempotent(spark, sf001):
    customers = read_table(spark, sf001, "customers")
    requests = read_table(spark, sf001, "customer_requests")
    nxt = changes.insert_ignore(customers, requests, NOW)
    expected = _one_by_one(_pandas(customers), _pandas(requests), validate=False)
    created = sum(1 for v in expected.values() if v == "created")
    assert nxt.count() == customers.count() + created
    again = changes.insert_ignore(nxt, requests, NOW)
    assert again.count() == nxt.count()


def _batches_one_by_one(customers: pd.DataFrame, orders: pd.DataFrame, requests: pd.DataFrame,
                        updates: pd.DataFrame):
    ids, emails = set(customers.customer_id), set(customers.email)
    status = dict(zip(orders.order_id, orders.status))
    report = {}
    all_batches = sorted(set(requests.batch_no) | set(updates.batch_no))
    for b in all_batches:
        reqs = requests[requests.batch_no == b].sort_values(["received_at", "request_id"])
        ups = updates[updates.batch_no == b].sort_values(["updated_at", "update_id"])
        bad = 0
        seen_ids, seen_emails = set(), set()
        for r in reqs.itertuples():
            rules = []
            if r.customer_id is None:
                rules.append("nn")
            elif len(r.customer_id) > 20:
                rules.append("len")
            if r.customer_id is not None and not CUSTOMER_ID.fullmatch(r.customer_id):
                rules.append("pat")
            if r.full_name is None:
                rules.append("nn")
            elif len(r.full_name) > 200:
                rules.append("len")
            if r.email is None:
                rules.append("nn")
            else:
                if len(r.email) > 200:
                    rules.append("len")
                if not EMAIL.fullmatch(r.email):
                    rules.append("pat")
            if r.phone is not None and len(r.phone) > 20:
                rules.append("len")
            if r.city is not None and len(r.city) > 100:
                rules.append("len")
            if r.customer_id is not None and (r.customer_id in ids or r.customer_id in seen_ids):
                rules.append("uid")
            if r.email is not None and (r.email in emails or r.email in seen_emails):
                rules.append("uem")
            if r.customer_id is not None:
                seen_ids.add(r.customer_id)
            if r.email is not None:
                seen_emails.add(r.email)
            bad += len(rules)
        bad += sum(1 for u in ups.itertuples() if u.status not in SHOP_STATUSES)
        committed = bad == 0
        if committed:
            ids |= seen_ids
            emails |= seen_emails
            for u in ups.itertuples():
                if u.order_id in status:
                    status[u.order_id] = u.status
        report[b] = (len(reqs), len(ups), bad, committed)
    return report, status


def test_change_batches_one_by_one(spark, sf001):
    customers = read_table(spark, sf001, "customers")
    orders = read_table(spark, sf001, "shop_orders")
    requests = read_table(spark, sf001, "customer_requests")
    updates = read_table(spark, sf001, "order_updates")
    result = batches.apply_change_batches(customers, orders, requests, updates, NOW)
    got = {r.batch_no: (r.inserts, r.updates, r.violations, r.committed)
           for r in result["report"].collect()}
    expected, final_status = _batches_one_by_one(_pandas(customers), _pandas(orders),
                                                 _pandas(requests), _pandas(updates))
    assert got == expected
    assert {r.order_id: r.status for r in result["orders"].collect()} == final_status


def test_load_shop_tables_laws(spark, odd_dir):
    t = tables.shop_tables(spark, odd_dir)
    loaded, rejected = constraints.load_shop_tables(t)
    rej = rejected.groupBy("table_name").count().collect()
    n_rej = {r.table_name: r["count"] for r in rej}
    for name, df in t.items():
        assert loaded[name].count() + n_rej.get(name, 0) == df.count()
    rules = constraints.check_row_rules(t).select("table_name", "row_key").distinct()
    assert rules.join(rejected, ["table_name", "row_key"], "left_anti").count() == 0
    kept_items = loaded["order_items"]
    assert kept_items.join(loaded["shop_orders"], "order_id", "left_anti").count() == 0
    assert kept_items.join(loaded["products"], "product_id", "left_anti").count() == 0
    assert loaded["customers"].groupBy("email").count().where("count > 1").count() == 0


def test_load_shop_tables_keeps_one_of_identical_rows(spark, odd_dir):
    t = tables.shop_tables(spark, odd_dir)
    # In-memory copies are no file scan, so rows get generated, frozen ids.
    single = {name: spark.createDataFrame(df.limit(60).collect(), df.schema)
              for name, df in t.items()}
    doubled = dict(single, customers=single["customers"].unionByName(single["customers"]))
    once, _ = constraints.load_shop_tables(single)
    twice, rejected = constraints.load_shop_tables(doubled)
    n_rej = rejected.where(F.col("table_name") == "customers").count()
    assert twice["customers"].count() + n_rej == 2 * single["customers"].count()
    assert twice["customers"].groupBy("customer_id").count().where("count > 1").count() == 0
    assert sorted(twice["customers"].collect()) == sorted(once["customers"].collect())


def _load_one_by_one(judged: dict) -> list:
    """Keys and references resolved row by row over collected rows.

    ``judged`` maps a table name to rows of (row, rule failures, file position).
    """
    reasons = {name: [set(r) for _, r, _ in rows] for name, rows in judged.items()}
    for name, rows in judged.items():
        spec = SHOP_TABLES[name]
        for cols in spec.unique:
            held = set()
            order = sorted(range(len(rows)), key=lambda i: (
                tuple(rows[i][0][c] for c in spec.primary_key), rows[i][2]))
            for i in order:
                key = tuple(rows[i][0][c] for c in cols)
                if reasons[name][i] or any(v is None for v in key):
                    continue
                if key in held:
                    reasons[name][i].add("unique:" + ",".join(cols))
                held.add(key)
    for child, col, parent, pcol in FOREIGN_KEYS:
        ok = {judged[parent][i][0][pcol] for i in range(len(judged[parent]))
              if not reasons[parent][i]}
        for i, (row, _, _) in enumerate(judged[child]):
            if row[col] is not None and row[col] not in ok:
                reasons[child][i].add("foreign_key:" + col)
    out = []
    for name, rows in judged.items():
        pk = SHOP_TABLES[name].primary_key
        for i, (row, _, _) in enumerate(rows):
            if reasons[name][i]:
                key = ",".join(str(row[c]) for c in pk if row[c] is not None)
                out.append((name, key, tuple(sorted(reasons[name][i]))))
    return sorted(out)


def test_load_shop_tables_equals_row_by_row(spark, odd_dir):
    t = tables.shop_tables(spark, odd_dir)
    judged = {}
    for name, df in t.items():
        spec = SHOP_TABLES[name]
        rows = (constraints.conform(df, spec)
                .select("*", constraints.rule_failures(spec).alias("_rules"),
                        F.col("_metadata.row_index").alias("_pos")).collect())
        judged[name] = [(r.asDict(), r["_rules"], r["_pos"]) for r in rows]
    _, rejected = constraints.load_shop_tables(t)
    got = sorted((r.table_name, r.row_key, tuple(r.reasons)) for r in rejected.collect())
    assert got == _load_one_by_one(judged)
    kinds = {reason.split(":")[0] for _, _, rs in got for reason in rs}
    assert {"unique", "foreign_key"} <= kinds


def test_merge_is_idempotent_and_order_free(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    events = read_table(spark, sf001, "order_updates")
    once, quarantine = changes.order_status_merge(orders, events)
    twice, _ = changes.order_status_merge(once, events)
    shuffled, _ = changes.order_status_merge(orders, events.orderBy(F.rand(5)).repartition(3))
    assert once.exceptAll(twice).count() == 0
    assert once.exceptAll(shuffled).count() == 0
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {
        "bad_status", "unknown_order"}


def test_price_history_laws(spark, sf001):
    hist = tables.product_price_history(spark, sf001)
    rows = sorted(hist.collect(), key=lambda r: (r.product_id, r.valid_from))
    prev = None
    for r in rows:
        if prev is not None and prev.product_id == r.product_id:
            assert prev.valid_to == r.valid_from and prev.price != r.price
            assert not prev.is_current
        prev = r
    per_product = hist.groupBy("product_id").agg(F.sum(F.col("is_current").cast("int")).alias("c"))
    assert per_product.where("c != 1").count() == 0


def test_delete_cascade_and_blockers(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    items = read_table(spark, sf001, "order_items")
    cond = F.col("status") == "cancelled"
    nxt_orders, nxt_items = changes.delete_cascade(orders, items, cond)
    removed = items.count() - nxt_items.count()
    deleted = orders.where(cond).select("order_id")
    assert removed == items.join(deleted, "order_id", "left_semi").count()
    assert nxt_items.join(deleted, "order_id", "left_semi").count() == 0
    blockers = changes.delete_blockers(read_table(spark, sf001, "products").select("product_id"),
                                       items, "product_id")
    assert blockers.count() > 0


def test_update_order_status_rejects_unknown_status(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    try:
        changes.update_order_status(orders, [1], "shipped")
    except ValueError:
        pass
    else:
        raise AssertionError("expected a ValueError")
    out = changes.update_order_status(orders, [r.order_id for r in orders.limit(3).collect()],
                                      "refunded")
    assert out.count() == orders.count()
    assert out.exceptAll(orders).count() <= 3


def test_order_status_history_by_hand(spark):
    orders = spark.createDataFrame([(1,), (2,)], "order_id long")
    t = dt.datetime
    events = spark.createDataFrame([
        (10, 1, "pending", t(2024, 1, 1)),
        (11, 1, "pending", t(2024, 1, 2)),       # same status: no new version
        (12, 1, "completed", t(2024, 1, 3)),
        (12, 1, "completed", t(2024, 1, 3)),     # delivered twice
        (14, 1, "refunded", t(2024, 1, 5)),
        (13, 1, "cancelled", t(2024, 1, 5)),     # same time, smaller id: comes first
        (20, 2, "shipped", t(2024, 1, 1)),       # not a shop status
        (21, 2, None, t(2024, 1, 2)),
        (22, 2, "processing", t(2024, 1, 3)),
        (30, 3, "pending", t(2024, 1, 1)),       # unknown order
    ], "update_id long, order_id long, status string, updated_at timestamp")
    got = sorted(tuple(r) for r in changes.order_status_history(orders, events).collect())
    assert got == sorted([
        (1, "pending", t(2024, 1, 1), t(2024, 1, 3), False, 10),
        (1, "completed", t(2024, 1, 3), t(2024, 1, 5), False, 12),
        (1, "cancelled", t(2024, 1, 5), t(2024, 1, 5), False, 13),
        (1, "refunded", t(2024, 1, 5), None, True, 14),
        (2, "processing", t(2024, 1, 3), None, True, 22),
    ])
