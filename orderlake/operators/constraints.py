"""Declared constraints of the shop tables, checked as DataFrame operations.

Row rules are one pass per table (an array of failed rule names per row);
unique keys are aggregates; foreign keys are anti joins against distinct
parent keys.  ``load_shop_tables`` combines them the way a constrained load
would: a row stays only if it breaks no rule, wins its key groups and its
parent rows stayed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.config import frozen
from orderlake.operators.ordering import flag_first
from orderlake.schemas import (CUSTOMER_ID_PATTERN, EMAIL_PATTERN, FOREIGN_KEYS,
                               SHOP_STATUSES, SHOP_TABLES, TableSpec)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the table's columns to the declared types, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def _rule(cond: Column, name: str) -> Column:
    """The rule's name when ``cond`` (the failure test) is true; null otherwise."""
    return F.when(cond, F.lit(name))


def rule_checks(spec: TableSpec) -> list:
    """Failure tests of every row rule of a table (a null value fails only not_null)."""
    checks = []
    for f in spec.schema.fields:
        if f.name not in spec.nullable:
            checks.append(_rule(F.col(f.name).isNull(), f"not_null:{f.name}"))
    for col, limit in spec.max_length.items():
        checks.append(_rule(F.length(F.col(col)) > limit, f"max_length:{col}"))
    if spec.name == "customers":
        checks.append(_rule(~F.col("customer_id").rlike(CUSTOMER_ID_PATTERN),
                            "customer_id_pattern"))
        checks.append(_rule(~F.col("email").rlike(EMAIL_PATTERN), "email_pattern"))
    elif spec.name == "products":
        checks.append(_rule(F.col("price") < 0, "price_non_negative"))
        checks.append(_rule(F.col("stock_qty") < 0, "stock_non_negative"))
    elif spec.name == "shop_orders":
        checks.append(_rule(~F.col("status").isin(SHOP_STATUSES), "status_allowed"))
        checks.append(_rule(F.col("total_amount") < 0, "total_non_negative"))
    elif spec.name == "order_items":
        checks.append(_rule(F.col("quantity") <= 0, "quantity_positive"))
        checks.append(_rule(F.col("unit_price") < 0, "unit_price_non_negative"))
        checks.append(_rule(~F.col("discount_pct").between(0, 100), "discount_range"))
    return checks


def rule_failures(spec: TableSpec) -> Column:
    """array<string> of the row rules a row breaks (empty when none)."""
    return F.array_compact(F.array(*rule_checks(spec)))


def row_key(spec: TableSpec) -> Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in spec.primary_key])


def check_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``table_name, row_key, rule``: one row per rule a row breaks."""
    return (df.select(row_key(spec).alias("row_key"), F.explode(rule_failures(spec)).alias("rule"))
            .select(F.lit(spec.name).alias("table_name"), "row_key", "rule"))


def check_row_rules(tables: dict) -> DataFrame:
    """Row rule violations of all given shop tables."""
    parts = [check_rows(conform(df, SHOP_TABLES[name]), SHOP_TABLES[name])
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_name(table: str, cols) -> str:
    return f"{table}.{','.join(cols)}"


def check_unique(df: DataFrame, table: str, cols) -> DataFrame:
    """Values of a unique key held by two or more rows (nulls never clash)."""
    cols = list(cols)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    rows = df.where(present)
    return (rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .select(F.lit(key_name(table, cols)).alias("key_name"),
                    F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
                    F.col("n").cast("long")))


def check_unique_keys(tables: dict) -> DataFrame:
    """Repeated values of every unique key of the given shop tables."""
    parts = []
    for name, df in tables.items():
        for cols in SHOP_TABLES[name].unique:
            parts.append(check_unique(df, name, cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(child: DataFrame, parent: DataFrame, child_table: str, child_col: str,
                       parent_col: str) -> DataFrame:
    """Child rows whose non-null value has no parent row.

    Parent keys grow with the data, so the join is left to adaptive execution,
    which broadcasts them only when the shuffled keys turn out small.
    """
    spec = SHOP_TABLES[child_table]
    keys = parent.select(F.col(parent_col).alias(child_col)).distinct()
    orphans = child.where(F.col(child_col).isNotNull()).join(keys, child_col, "left_anti")
    return orphans.select(F.lit(f"{child_table}.{child_col}").alias("relationship"),
                          row_key(spec).alias("child_key"),
                          F.col(child_col).cast("string").alias("missing_value"))


def find_orphan_rows(tables: dict) -> DataFrame:
    """Orphans of the three shop relationships."""
    parts = [check_foreign_keys(tables[ct], tables[pt], ct, cc, pc)
             for ct, cc, pt, pc in FOREIGN_KEYS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add ``_row_id``, the same for a row however often it is recomputed.

    For a Parquet scan it is the row's file and position, which costs nothing.
    Otherwise generated ids are frozen by a checkpoint, so a retried task sees
    the same ids.
    """
    try:
        return df.withColumn("_row_id", F.struct(F.col("_metadata.file_path").alias("f"),
                                                 F.col("_metadata.row_index").alias("i")))
    except AnalysisException:
        return frozen(df.withColumn("_row_id", F.struct(
            F.lit("").alias("f"), F.monotonically_increasing_id().alias("i"))))


def _with_rule_and_key_reasons(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``_reasons``: broken row rules plus 'unique:<cols>' for rows that lose a key group.

    Within a key group, among rows breaking no row rule, the smallest primary
    key stays; identical rows are told apart by a stable row id.  The winner of
    each group comes from a partial min aggregate joined back on key, primary
    key and row id, so no task holds a whole key group, however often a value
    repeats.
    """
    out = _with_row_id(df.withColumn("_reasons", rule_failures(spec)))
    clean = F.size(F.col("_reasons")) == 0
    for cols in spec.unique:
        has_key = F.lit(True)
        for c in cols:
            has_key = has_key & F.col(c).isNotNull()
        flagged = flag_first(out.withColumn("_cmp", clean & has_key), [*cols, "_cmp"],
                             [*spec.primary_key, "_row_id"], "_first")
        loses = F.col("_cmp") & ~F.col("_first")
        out = flagged.withColumn("_reasons", F.when(
            loses, F.array_union(F.col("_reasons"), F.array(F.lit(f"unique:{','.join(cols)}"))))
            .otherwise(F.col("_reasons"))).drop("_cmp", "_first")
    return out.drop("_row_id")


def _with_fk_reason(child: DataFrame, accepted_parent: DataFrame, child_col: str,
                    parent_col: str) -> DataFrame:
    keys = accepted_parent.select(F.col(parent_col).alias(child_col)).distinct() \
        .withColumn("_parent_ok", F.lit(True))
    joined = child.join(keys, child_col, "left")
    missing = F.col(child_col).isNotNull() & F.col("_parent_ok").isNull()
    return joined.withColumn("_reasons", F.when(
        missing, F.array_union(F.col("_reasons"), F.array(F.lit(f"foreign_key:{child_col}"))))
        .otherwise(F.col("_reasons"))).drop("_parent_ok")


def load_shop_tables(tables: dict) -> tuple:
    """Constrained load of customers, products, shop_orders and order_items.

    Returns ``(loaded, rejected)``: a dict of the four accepted tables in their
    declared schemas, and ``table_name, row_key, reasons`` for every rejected
    row.  Parents are resolved before children, so rejections cascade.
    """
    judged = {}
    for name in ("customers", "products", "shop_orders", "order_items"):
        spec = SHOP_TABLES[name]
        judged[name] = _with_rule_and_key_reasons(conform(tables[name], spec), spec)

    def accepted(name):
        return judged[name].where(F.size("_reasons") == 0)

    judged["customers"] = judged["customers"].persist()
    judged["products"] = judged["products"].persist()
    judged["shop_orders"] = _with_fk_reason(judged["shop_orders"], accepted("customers"),
                                            "customer_id", "customer_id").persist()
    items = _with_fk_reason(judged["order_items"], accepted("shop_orders"), "order_id", "order_id")
    judged["order_items"] = _with_fk_reason(items, accepted("products"), "product_id",
                                            "product_id").persist()

    loaded = {name: accepted(name).select(*SHOP_TABLES[name].columns) for name in judged}
    rejected = None
    for name, df in judged.items():
        part = df.where(F.size("_reasons") > 0).select(
            F.lit(name).alias("table_name"), row_key(SHOP_TABLES[name]).alias("row_key"),
            F.array_sort(F.array_distinct("_reasons")).alias("reasons"))
        rejected = part if rejected is None else rejected.unionByName(part)
    return loaded, rejected
