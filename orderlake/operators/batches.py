"""Weekly change batches applied all-or-nothing, in batch order.

A batch holds customer inserts and order status updates.  Whether a batch
commits depends on earlier committed batches only through the customer ids and
emails they inserted, so batches are resolved like claims on keys: batches
without a violation of their own claim their insert keys in batch order, and a
batch commits when no earlier committed batch holds one of its keys.  This needs
as many rounds as the longest chain of clashing batches, not one job per batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.changes import CANDIDATE_COLUMNS, conform_table
from orderlake.operators.constraints import rule_failures
from orderlake.operators.ordering import first_claims, flag_first
from orderlake.schemas import CUSTOMERS, SHOP_STATUSES

VIOLATION_COLUMNS = ["batch_no", "change", "change_id", "rule"]


def _insert_rows(requests: DataFrame, now: _dt.datetime) -> DataFrame:
    """Requests as the customer rows they would insert, with the rules they break.

    The check runs on the row as it would be stored: defaults filled in.
    """
    rows = requests.select("request_id", "batch_no", "received_at", *CANDIDATE_COLUMNS)
    stored = rows.withColumns({"created_at": F.lit(now).cast("timestamp"),
                               "updated_at": F.lit(now).cast("timestamp"),
                               "is_active": F.lit(True)})
    return stored.withColumn("_rules", rule_failures(CUSTOMERS))


def _explode_rules(df: DataFrame, change: str, id_col: str, rules_col: str) -> DataFrame:
    return df.select("batch_no", F.lit(change).alias("change"),
                     F.col(id_col).cast("long").alias("change_id"),
                     F.explode(rules_col).alias("rule"))


def apply_change_batches(customers: DataFrame, orders: DataFrame, requests: DataFrame,
                         updates: DataFrame, now: _dt.datetime) -> dict:
    """Apply batches in ``batch_no`` order, each all-or-nothing.

    Returns ``report`` (batch_no, inserts, updates, violations, committed),
    ``violations`` (batch_no, change, change_id, rule), and the final
    ``customers`` and ``orders`` tables.
    """
    ins = _insert_rows(requests, now)

    # Repeats of an earlier insert of the same batch, key by key.
    in_batch = ins
    for key in ("customer_id", "email"):
        ranked = flag_first(in_batch, ["batch_no", key], ["received_at", "request_id"], "_first")
        dup = F.col(key).isNotNull() & ~F.col("_first")
        in_batch = ranked.withColumn("_rules", F.when(
            dup, F.array_union("_rules", F.array(F.lit(f"unique:{key}")))).otherwise(
            F.col("_rules"))).drop("_first")

    # Clashes with customers present before any batch.
    for key in ("customer_id", "email"):
        held = customers.select(key).where(F.col(key).isNotNull()).distinct() \
            .withColumn(f"_held_{key}", F.lit(True))
        in_batch = in_batch.join(held, key, "left").withColumn("_rules", F.when(
            F.col(f"_held_{key}"), F.array_union("_rules", F.array(F.lit(f"unique:{key}"))))
            .otherwise(F.col("_rules"))).drop(f"_held_{key}")
    in_batch = in_batch.persist()

    upd_rule = (F.when(F.col("status").isNull(), F.array(F.lit("not_null:status")))
                .when(~F.col("status").isin(SHOP_STATUSES), F.array(F.lit("status_allowed")))
                .otherwise(F.array().cast("array<string>")))
    upd = updates.withColumn("_rules", upd_rule)

    own = (_explode_rules(in_batch, "insert", "request_id", "_rules")
           .unionByName(_explode_rules(upd, "update", "update_id", "_rules")))
    batches = (requests.select("batch_no").unionByName(updates.select("batch_no")).distinct())
    spoiled = own.select("batch_no").distinct()
    candidates = batches.join(spoiled, "batch_no", "left_anti")

    keys = F.array_compact(F.array(
        F.when(F.col("customer_id").isNotNull(), F.concat(F.lit("id:"), F.col("customer_id"))),
        F.when(F.col("email").isNotNull(), F.concat(F.lit("email:"), F.col("email")))))
    insert_keys = in_batch.select("batch_no", "request_id", F.explode(keys).alias("_key"))
    claims = (insert_keys.join(candidates, "batch_no", "left_semi")
              .select("batch_no", "_key").distinct())
    winners = first_claims(claims, "batch_no", ["batch_no"], "_key")
    keyless = candidates.join(claims.select("batch_no").distinct(), "batch_no", "left_anti")
    committed = winners.unionByName(keyless).distinct().persist()

    # Inserts clashing with a key taken by an earlier committed batch.
    owners = (claims.join(committed, "batch_no", "left_semi")
              .select("_key", F.col("batch_no").alias("_owner")))
    late = (insert_keys.join(owners, "_key", "inner")
            .where(F.col("_owner") < F.col("batch_no"))
            .select("batch_no", F.lit("insert").alias("change"),
                    F.col("request_id").cast("long").alias("change_id"),
                    F.concat(F.lit("unique:"), F.when(F.col("_key").startswith("id:"),
                                                      F.lit("customer_id"))
                             .otherwise(F.lit("email"))).alias("rule")))
    # A rule already reported for the insert is not reported twice.
    late = late.join(own.where(F.col("change") == "insert"), VIOLATION_COLUMNS, "left_anti")
    violations = own.unionByName(late)

    counts = (requests.groupBy("batch_no").agg(F.count(F.lit(1)).alias("inserts"))
              .join(updates.groupBy("batch_no").agg(F.count(F.lit(1)).alias("updates")),
                    "batch_no", "full")
              .join(violations.groupBy("batch_no").agg(F.count(F.lit(1)).alias("violations")),
                    "batch_no", "left")
              .join(committed.withColumn("committed", F.lit(True)), "batch_no", "left"))
    report = counts.select(F.col("batch_no").cast("int").alias("batch_no"),
                           F.coalesce("inserts", F.lit(0)).cast("long").alias("inserts"),
                           F.coalesce("updates", F.lit(0)).cast("long").alias("updates"),
                           F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
                           F.coalesce("committed", F.lit(False)).alias("committed"))

    new_customers = conform_table(
        requests.join(committed, "batch_no", "left_semi").select(*CANDIDATE_COLUMNS),
        CUSTOMERS, now)
    final_customers = customers.select(*CUSTOMERS.columns).unionByName(new_customers)

    applied = updates.join(committed, "batch_no", "left_semi")
    last = applied.groupBy("order_id").agg(
        F.max(F.struct("batch_no", "updated_at", "update_id", "status")).alias("_u"))
    final_orders = (orders.join(last, "order_id", "left")
                    .withColumn("status", F.coalesce(F.col("_u.status"), F.col("status")))
                    .select(*orders.columns))
    return {"report": report, "violations": violations, "customers": final_customers,
            "orders": final_orders}
