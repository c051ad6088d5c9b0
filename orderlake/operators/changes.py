"""Table changes as pure functions: each returns the table's next state.

Parquet tables cannot be updated in place, so inserts, updates, deletes and
merges compute the next version of a table and the caller writes it to a new
location.  Batches are validated as a whole before anything is applied.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.common import with_scalars
from orderlake.operators.constraints import conform, rule_failures
from orderlake.operators.ordering import first_claims, global_row_number, value_versions
from orderlake.schemas import (CUSTOMER_ID_PATTERN, CUSTOMERS, EMAIL_PATTERN, PHONE_PATTERN,
                               SHOP_STATUSES, TableSpec)

CANDIDATE_COLUMNS = ["customer_id", "full_name", "email", "phone", "city"]


# --- defaults and validation -------------------------------------------------------

def _default(value, dtype, now: _dt.datetime):
    if value == "now":
        return F.lit(now).cast("timestamp")
    if value == "today":
        return F.lit(now.date())
    return F.lit(value).cast(dtype)


def conform_table(df: DataFrame, spec: TableSpec, now: _dt.datetime) -> DataFrame:
    """Cast to the table's schema and fill *omitted* columns with their defaults
    (now, today, true, 0, 'pending'); explicit nulls stay null."""
    cols = []
    for f in spec.schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in spec.defaults:
            cols.append(_default(spec.defaults[f.name], f.dataType, now).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def customer_errors() -> Column:
    """Failing fields of a customer candidate, in the order id, name, email, phone."""
    checks = [
        F.when(F.col("customer_id").isNull()
               | ~F.col("customer_id").rlike(CUSTOMER_ID_PATTERN), F.lit("customer_id")),
        F.when(F.col("full_name").isNull() | (F.length("full_name") < 2)
               | (F.length("full_name") > 200), F.lit("full_name")),
        F.when(F.col("email").isNull() | ~F.col("email").rlike(EMAIL_PATTERN), F.lit("email")),
        F.when(F.col("phone").isNotNull() & ~F.col("phone").rlike(PHONE_PATTERN),
               F.lit("phone")),
    ]
    return F.array_compact(F.array(*checks))


def validate_customers(df: DataFrame, keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """Candidates with ``errors``: the fields failing the customer API's rules."""
    return df.select(*keep, *CANDIDATE_COLUMNS, customer_errors().alias("errors"))


def validate_new_orders(df: DataFrame, today: _dt.date, keep: Sequence[str] = ("order_id",)) -> DataFrame:
    """Order candidates with ``errors``; a missing order date becomes ``today``."""
    errors = F.array_compact(F.array(
        F.when(F.col("customer_id").isNull(), F.lit("customer_id")),
        F.when(F.col("total_amount").isNull() | (F.col("total_amount") <= 0),
               F.lit("total_amount"))))
    return df.select(*keep, "customer_id",
                     F.coalesce(F.col("order_date"), F.lit(today)).alias("order_date"),
                     "total_amount", "payment_method", errors.alias("errors"))


# --- inserts -----------------------------------------------------------------------------

def append_with_ids(table: DataFrame, new: DataFrame, id_col: str, order_by: Sequence[str]) -> DataFrame:
    """Append ``new`` rows with consecutive ids after the current largest, in
    ``order_by`` order; existing rows are untouched."""
    current = table.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_max_id"))
    numbered = global_row_number(new, list(order_by), name="_k")
    with_ids = with_scalars(numbered, current).withColumn(
        id_col, (F.col("_max_id") + F.col("_k")).cast(table.schema[id_col].dataType))
    return table.unionByName(with_ids.select(*table.columns))


def _claims(candidates: DataFrame, item: str, order_by: Sequence[str]) -> DataFrame:
    """(item, order..., key) rows: one per unique key a candidate would take."""
    keys = F.array_compact(F.array(
        F.when(F.col("customer_id").isNotNull(), F.concat(F.lit("id:"), F.col("customer_id"))),
        F.when(F.col("email").isNotNull(), F.concat(F.lit("email:"), F.col("email")))))
    return candidates.select(item, *order_by, F.explode(keys).alias("_key"))


def _clashing_existing(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidates whose id or email equals that of an existing row (two equi joins)."""
    ids = existing.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    emails = existing.select("email").where(F.col("email").isNotNull()).distinct()
    by_id = candidates.join(ids, "customer_id", "left_semi")
    by_email = candidates.join(emails, "email", "left_semi")
    return by_id.unionByName(by_email)


def accept_in_order(candidates: DataFrame, existing: DataFrame, item: str,
                    order_by: Sequence[str]) -> DataFrame:
    """Ids of candidates accepted when taken one by one in ``order_by`` order: a
    candidate is accepted unless its customer_id or email equals that of an
    existing row or of a candidate accepted before it.  Rejected candidates
    block nobody."""
    blocked = _clashing_existing(candidates, existing).select(item)
    open_ = candidates.join(blocked, item, "left_anti")
    return first_claims(_claims(open_, item, order_by), item, list(order_by), "_key")


def _new_customer_rows(candidates: DataFrame, now: _dt.datetime) -> DataFrame:
    return conform_table(candidates.select(*CANDIDATE_COLUMNS), CUSTOMERS, now)


def insert_ignore(customers: DataFrame, candidates: DataFrame, now: _dt.datetime,
                  item: str = "request_id", order_by: Sequence[str] = ("received_at", "request_id")) -> DataFrame:
    """Next customers table: old rows plus candidates clashing with no existing or
    earlier inserted row on customer_id or email.  Candidates missing either
    value are skipped.  Applying the same candidates again inserts nothing."""
    usable = candidates.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
    accepted = accept_in_order(usable, customers, item, order_by)
    inserted = usable.join(accepted, item, "left_semi")
    return customers.select(*CUSTOMERS.columns).unionByName(_new_customer_rows(inserted, now))


def register_customers(customers: DataFrame, requests: DataFrame, now: _dt.datetime,
                       item: str = "request_id",
                       order_by: Sequence[str] = ("received_at", "request_id")) -> tuple:
    """Label each request 'invalid', 'conflict' or 'created' as if handled one at a
    time; return ``(outcomes, next_customers)``."""
    checked = requests.withColumn("_errors", customer_errors())
    valid = checked.where(F.size("_errors") == 0)
    accepted = accept_in_order(valid, customers, item, order_by).withColumn("_created", F.lit(True))
    outcomes = (checked.join(accepted, item, "left")
                .select(item, "customer_id",
                        F.when(F.size("_errors") > 0, F.lit("invalid"))
                        .when(F.col("_created"), F.lit("created"))
                        .otherwise(F.lit("conflict")).alias("outcome")))
    created = requests.join(accepted, item, "left_semi")
    next_customers = customers.select(*CUSTOMERS.columns).unionByName(
        _new_customer_rows(created, now))
    return outcomes, next_customers


# --- updates and deletes ----------------------------------------------------------------

def update_where(table: DataFrame, condition: Column, assignments: dict) -> DataFrame:
    """Set columns on rows matching ``condition``; other columns (updated_at too)
    change only if assigned."""
    cond = F.coalesce(condition, F.lit(False))
    return table.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


def _id_set(ids, col: str) -> DataFrame | None:
    return ids.select(F.col(ids.columns[0]).alias(col)).distinct() \
        if isinstance(ids, DataFrame) else None


def update_order_status(orders: DataFrame, ids, status: str) -> DataFrame:
    """Set ``status`` on the given orders (a list of ids or a one-column DataFrame)."""
    if status not in SHOP_STATUSES:
        raise ValueError(f"status must be one of {SHOP_STATUSES}")
    id_frame = _id_set(ids, "order_id")
    if id_frame is None:
        return update_where(orders, F.col("order_id").isin(list(ids)), {"status": F.lit(status)})
    marked = orders.join(id_frame.withColumn("_hit", F.lit(True)), "order_id", "left")
    return update_where(marked, F.col("_hit"), {"status": F.lit(status)}).select(*orders.columns)


def delete_cascade(orders: DataFrame, items: DataFrame, condition: Column) -> tuple:
    """Delete orders matching ``condition`` and their items; ``(next_orders, next_items)``.

    Items naming no existing order are kept as they were.
    """
    deleted = orders.where(F.coalesce(condition, F.lit(False))).select("order_id")
    next_orders = orders.where(~F.coalesce(condition, F.lit(False)))
    next_items = items.join(deleted, "order_id", "left_anti").select(*items.columns)
    return next_orders, next_items


def delete_blockers(parent_ids: DataFrame, child: DataFrame, child_col: str) -> DataFrame:
    """Child rows that still reference parents chosen for deletion; a non-empty
    result means the delete is refused (restricting foreign key)."""
    keys = parent_ids.select(F.col(parent_ids.columns[0]).alias(child_col)).distinct()
    return child.join(keys, child_col, "left_semi")


def delete_unreferenced(parents: DataFrame, key: str, condition: Column, *children: DataFrame) -> DataFrame:
    """``parents`` without the rows matching ``condition``.

    The whole delete is refused with a ValueError when a row of ``children`` still
    names one of them in its column ``key``.
    """
    chosen = F.coalesce(condition, F.lit(False))
    doomed = parents.where(chosen).select(key)
    for child in children:
        blocker = delete_blockers(doomed, child, key).first()
        if blocker is not None:
            raise ValueError(f"delete refused: {key} {blocker[key]} is still referenced")
    return parents.where(~chosen)


# --- merges and history ---------------------------------------------------------------------

def classify_status_events(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Events with ``_problem``: null when valid, else 'bad_status' or 'unknown_order'."""
    known = orders.select("order_id").withColumn("_known", F.lit(True))
    joined = events.join(known, "order_id", "left")
    problem = (F.when(~F.coalesce(F.col("status").isin(SHOP_STATUSES), F.lit(False)),
                      F.lit("bad_status"))
               .when(F.col("_known").isNull(), F.lit("unknown_order")))
    return joined.withColumn("_problem", problem).drop("_known")


def latest_valid_events(classified: DataFrame) -> DataFrame:
    """Per order, the valid event with the latest updated_at (ties: largest update_id).

    A max over a struct aggregates partially on each task, so an order with
    many events is reduced before the shuffle.
    """
    valid = classified.where(F.col("_problem").isNull())
    return valid.groupBy("order_id").agg(F.max(F.struct(
        F.col("updated_at").alias("ev_at"), F.col("update_id").alias("ev_id"),
        F.col("status").alias("ev_status"), F.col("payment_method").alias("ev_payment")))
        .alias("_ev")).select("order_id", "_ev.*")


def apply_latest_events(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Orders take their latest event's status (and payment method when given)
    when it is newer than the order's updated_at."""
    joined = orders.join(latest, "order_id", "left")
    newer = F.coalesce(F.col("ev_at") > F.col("updated_at"), F.lit(False))
    return joined.select(
        *[F.when(newer, F.col("ev_status")).otherwise(F.col("status")).alias(c) if c == "status"
          else F.when(newer & F.col("ev_payment").isNotNull(), F.col("ev_payment"))
          .otherwise(F.col("payment_method")).alias(c) if c == "payment_method"
          else F.when(newer, F.col("ev_at")).otherwise(F.col("updated_at")).alias(c)
          if c == "updated_at" else F.col(c)
          for c in orders.columns])


def order_status_merge(orders: DataFrame, events: DataFrame) -> tuple:
    """Merge status events into orders; ``(merged_orders, quarantine)``.

    Repeated events and arrival order do not matter, and merging the same events
    again changes nothing.
    """
    classified = classify_status_events(orders, events)
    merged = apply_latest_events(orders, latest_valid_events(classified))
    quarantine = classified.where(F.col("_problem").isNotNull()).withColumnRenamed(
        "_problem", "reason")
    return merged, quarantine


def product_price_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Type 2 price history: a version per price change, with half-open validity.

    The catalog price is the first version, from created_at, unless a change is
    dated exactly then.  Changes with a null price, dated before the product's
    created_at, for unknown products, or repeated identically are ignored; at one
    changed_at only the largest change_id counts; a change opens a version only
    when the price differs.
    """
    catalog = products.select("product_id", F.col("created_at").alias("valid_from"),
                              F.lit(None).cast("long").alias("change_id"), "price")
    dated = (changes.where(F.col("new_price").isNotNull())
             .join(products.select("product_id", "created_at"), "product_id")
             .where(F.col("changed_at") >= F.col("created_at"))
             .select("product_id", F.col("changed_at").alias("valid_from"), "change_id",
                     F.col("new_price").alias("price")))
    events = catalog.unionByName(dated).groupBy("product_id", "valid_from").agg(
        F.max(F.struct("change_id", "price")).alias("_c")).select(  # the catalog's null id is the smallest
            "product_id", "valid_from", "_c.price")
    history = value_versions(events, ["product_id"], ["valid_from"], "price", "valid_from")
    return history.select(
        "product_id", F.col("price").cast("decimal(15,2)").alias("price"), "valid_from",
        "valid_to", F.col("valid_to").isNull().alias("is_current"))


def order_status_history(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Status versions of every order, from its valid status events.

    Events with a status outside the shop statuses or naming an unknown order
    are left out, and identical repeated events count once.  Per order, events
    are taken in (updated_at, update_id) order; an event opens a version when
    its status differs from the previous event's.  A version lasts until the
    next one opens (valid_to null and is_current true for the last), and
    ``opened_by`` is the update that opened it.  An order with many events is
    split by week, not held by one task.
    """
    valid = (classify_status_events(orders, events).where(F.col("_problem").isNull())
             .select("order_id", "update_id", "status", "updated_at").distinct())
    history = value_versions(valid, ["order_id"], ["updated_at", "update_id"], "status",
                             "updated_at")
    return history.select("order_id", "status", F.col("updated_at").alias("valid_from"),
                          "valid_to", F.col("valid_to").isNull().alias("is_current"),
                          F.col("update_id").alias("opened_by"))


__all__ = ["conform_table", "validate_customers", "validate_new_orders", "append_with_ids",
           "insert_ignore", "register_customers", "update_where", "update_order_status",
           "delete_cascade", "delete_blockers", "delete_unreferenced", "order_status_merge", "order_status_history",
           "product_price_history",
           "conform", "rule_failures"]
