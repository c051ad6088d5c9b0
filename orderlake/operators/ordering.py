"""Order-dependent computations that never funnel a whole table into one task.

A global window (``Window.orderBy`` without ``partitionBy``) sends every row to
a single task.  The helpers here instead range-partition the rows on the
ordering key, freeze that assignment with a reliable checkpoint (so a retried
stage sees the same partitions), compute per-partition totals (one row per
partition and group, so tiny), turn those into offsets, and finish with a
window *within* each partition.  Ranks, running totals and serial numbers are
all built on :func:`ordered_prefix`; quantiles and pages are selected instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.config import frozen, shuffle_partitions


#: Values of a bracket that one task may sort when quantiles are selected, and the accuracy of the
#: approximate quantiles that narrow it.
MOST_SORTED, QUANTILE_ACCURACY = 1_000_000, 10_000


def _as_cols(cols: Sequence) -> list:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ordered_prefix(df: DataFrame, order_by: Sequence, measures: dict,
                   group_by: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add ``<name>_before`` for each measure: its sum over the rows of the same
    group that come strictly before the row in ``order_by`` order.

    ``order_by`` must identify rows uniquely within a group (add a tie-break
    column otherwise).  Measures are column expressions summed as given.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    order_cols = _as_cols(order_by)
    group_cols = list(group_by)
    names = list(measures)
    tmp = {f"_m_{i}": measures[name] for i, name in enumerate(names)}

    ranged = frozen(df.withColumns(tmp)
                    .repartitionByRange(n, *[F.col(g) for g in group_cols], *order_cols)
                    .withColumn("_pid", F.spark_partition_id()))

    totals = ranged.groupBy(*group_cols, "_pid").agg(
        *[F.sum(c).alias(f"_t{c}") for c in tmp])
    before_parts = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_pid",
        *[F.coalesce(F.sum(f"_t{c}").over(before_parts), F.lit(0)).alias(f"_o{c}")
          for c in tmp])
    # Without groups the offsets hold one row per partition: a proven bound.
    # With groups they hold one row per (group, partition); adaptive execution
    # broadcasts them when they turn out small.
    if not group_cols:
        offsets = F.broadcast(offsets)
    joined = ranged.join(offsets, [*group_cols, "_pid"], "left")

    within = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    out = joined.withColumns({
        f"{name}_before": F.coalesce(F.col(f"_o{c}"), F.lit(0))
        + F.coalesce(F.sum(c).over(within), F.lit(0))
        for name, c in zip(names, tmp)
    })
    return out.drop("_pid", *tmp, *[f"_o{c}" for c in tmp])


def global_row_number(df: DataFrame, order_by: Sequence, group_by: Sequence[str] = (),
                      name: str = "row_number") -> DataFrame:
    """1-based row number in ``order_by`` order (within each group), computed
    without a single-task window."""
    out = ordered_prefix(df, order_by, {"_rn": F.lit(1)}, group_by)
    return out.withColumn(name, F.col("_rn_before") + 1).drop("_rn_before")


def number_by_position(df: DataFrame, position: str, group_by: Sequence[str] = (),
                       name: str = "row_number", bucket_width: int = 65536) -> DataFrame:
    """1-based rank of each row by an integer ``position`` within its group
    (positions unique within a group, gaps allowed), without a checkpoint.

    Positions fall into fixed-width buckets, a deterministic split of every
    group.  Rows per bucket (one small row per bucket) give each bucket's
    offset through a window over the group's buckets, and the final
    ``row_number`` runs within one bucket, so no task holds a whole group.
    """
    group_cols = list(group_by)
    bucket = F.floor(F.col(position) / F.lit(bucket_width)).cast("long")
    rows = df.withColumn("_bucket", bucket)
    counts = rows.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_bucket",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(position)
    return (rows.join(offsets, [*group_cols, "_bucket"], "inner")
            .withColumn(name, F.col("_offset") + F.row_number().over(within))
            .drop("_bucket", "_offset"))


def value_versions(df: DataFrame, group_by: Sequence[str], order_by: Sequence, value: str,
                   start: str, end: str = "valid_to", span: Column | None = None) -> DataFrame:
    """Rows that open a new version of ``value`` within their group, in
    ``order_by`` order, each with ``end``: the ``start`` of the group's next
    version (null for the last).  A row opens a version when it is its
    group's first row or its ``value`` differs from the previous row's (nulls
    compare equal).  Consecutive rows of equal value are folded into one.

    Every group is split by ``span``, a value that never falls as the order
    goes on (by default the week of ``start``), so no task sorts a whole hot
    group.  The previous-value and the next-version windows run within a span,
    and the last row and the first version of each span, one small row each,
    carry values across.  ``order_by`` must identify rows within a group.
    """
    groups, order_cols = list(group_by), _as_cols(order_by)
    keys = [*groups, "_span"]
    rows = df.withColumn("_span", F.date_trunc("week", start) if span is None else span)
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    across = Window.partitionBy(*groups).orderBy("_span")
    order_struct = F.struct(*order_cols).alias("o")

    last = rows.groupBy(*keys).agg(F.max(F.struct(order_struct, F.col(value).alias("v"))).alias("_last"))
    before = last.select(*keys, F.struct(F.lag(F.col("_last.v")).over(across).alias("v"),
                                         F.lag(F.lit(True)).over(across).alias("any")).alias("_before"))
    inside = F.struct(F.lag(value).over(within).alias("v"), F.lag(F.lit(True)).over(within).alias("any"))
    stepped = _join_spans(rows.withColumn("_inside", inside), before, keys)
    previous = F.when(F.col("_inside.any"), F.col("_inside")).otherwise(F.col("_before"))
    opened = stepped.withColumn("_previous", previous).where(
        F.col("_previous.any").isNull() | ~F.col(value).eqNullSafe(F.col("_previous.v"))).drop(
        "_inside", "_before", "_previous")

    first = opened.groupBy(*keys).agg(F.min(F.struct(order_struct, F.col(start).alias("s"))).alias("_first"))
    after = first.select(*keys, F.lead(F.col("_first.s")).over(across).alias("_after"))
    closed = _join_spans(opened.withColumn("_next", F.lead(start).over(within)), after, keys)
    return closed.withColumn(end, F.coalesce("_next", "_after")).drop("_span", "_next", "_after")


def _join_spans(rows: DataFrame, spans: DataFrame, keys: list) -> DataFrame:
    """Join one row per span to its rows; null keys match."""
    renamed = spans.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                           *[c for c in spans.columns if c not in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    return rows.join(renamed, same, "left").drop(*[f"_k{i}" for i in range(len(keys))])


def value_in_force(points: DataFrame, versions: DataFrame, key: str, at: str, start: str, value: str,
                   name: str) -> DataFrame:
    """Add ``name`` to ``points``: the ``value`` of the version of the same ``key`` in force at the time
    ``at``, the last that starts then or before; null when none does.

    Versions and points of a key are merged in time order week by week, so no point meets every
    version and no task holds a whole hot key.  The last value of each week, one small row,
    carries over to the weeks after it.  A key has one version per ``start``.
    """
    points = frozen(points)  # read for the values and for the weeks that need one
    week = F.date_trunc("week", "_at").alias("_week")
    times = points.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct("*").alias("_point"),
                          F.lit(None).cast(f"struct<v:{dict(versions.dtypes)[value]}>").alias("_value"))
    starts = versions.select(F.col(key).alias("_key"), F.col(start).alias("_at"),
                             F.lit(None).cast(times.schema["_point"].dataType).alias("_point"),
                             F.struct(F.col(value).alias("v")).alias("_value"))
    rows = times.unionByName(starts).select("*", week)

    earlier = Window.partitionBy("_key").orderBy("_week").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("_value").isNotNull(), F.struct("_at", "_value")))
    carried = rows.groupBy("_key", "_week").agg(last.alias("_last")).select(
        "_key", "_week", F.last("_last._value", ignorenulls=True).over(earlier).alias("_carried"))
    within = Window.partitionBy("_key", "_week").orderBy("_at", F.col("_value").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_found", F.last("_value", ignorenulls=True).over(within)).where("_point IS NOT NULL")
    return found.join(carried, ["_key", "_week"], "left").select(
        "_point.*", F.coalesce("_found", "_carried")["v"].alias(name))


def flag_first(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str],
               name: str = "is_first") -> DataFrame:
    """Add boolean ``name``: true on the first row of each group in ascending
    ``order_by`` order, false on the others.

    The first ordering values of each group come from a ``min`` over a struct,
    which Spark aggregates partially in every task before the shuffle, so a hot
    group reaches the exchange as one row per task.  The result joins back on
    the group and ordering columns together (nulls match nulls), so the join
    spreads a hot group over many tasks instead of one window.  ``order_by``
    must identify a row within its group; rows tied with the first are all
    flagged.
    """
    groups, order = list(group_by), list(order_by)
    firsts = df.groupBy(*groups).agg(F.min(F.struct(*order)).alias("_first"))
    right = firsts.select(*[F.col(g).alias(f"_fg{i}") for i, g in enumerate(groups)],
                          *[F.col(f"_first.{o}").alias(f"_fo{j}") for j, o in enumerate(order)],
                          F.lit(True).alias("_hit"))
    cond = None
    for left, other in ([(g, f"_fg{i}") for i, g in enumerate(groups)]
                        + [(o, f"_fo{j}") for j, o in enumerate(order)]):
        term = F.col(left).eqNullSafe(F.col(other))
        cond = term if cond is None else cond & term
    joined = df.join(right, cond, "left")
    return joined.withColumn(name, F.coalesce(F.col("_hit"), F.lit(False))).drop(
        *[f"_fg{i}" for i in range(len(groups))], *[f"_fo{j}" for j in range(len(order))], "_hit")


def rank_with_running_total(df: DataFrame, value: str, rank_col: str = "rank",
                            running_col: str = "running_total") -> DataFrame:
    """Rank rows by ``value`` descending (ties share a rank and leave gaps) and
    add the sum of ``value`` over all rows whose value is at least the row's.

    Rows are first reduced to distinct values, which are then ordered; the
    result joins back on the value, so tied rows get identical figures.
    Adaptive execution broadcasts the per-value figures when they are small
    and otherwise splits a value shared by many rows over several tasks.
    """
    distinct = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"),
                                     F.sum(value).alias("_s"))
    prefix = ordered_prefix(distinct, [F.col(value).desc()],
                            {"_n": F.col("_n"), "_s": F.col("_s")})
    ranks = prefix.select(
        value,
        (F.col("_n_before") + 1).cast("int").alias(rank_col),
        (F.col("_s_before") + F.col("_s")).alias(running_col))
    return df.join(ranks, value, "inner")


class _Bracket(NamedTuple):
    """Where a quantile lies: between two values of a column, with so many values below and inside."""

    column: int
    p: float
    position: float  # 0-based, among all values in order
    low: float | None
    high: float | None
    below: int
    inside: int

    def holds(self) -> Column:
        value = F.col(f"v{self.column}")
        return value.isNotNull() if self.low is None else (value >= self.low) & (value <= self.high)


def _narrowed(values: DataFrame, brackets: list[_Bracket]) -> list[_Bracket]:
    """Each bracket cut to the approximate surroundings of its quantile, where these hold it."""
    margin, edges = 4 / QUANTILE_ACCURACY, []
    for b in brackets:
        at = (b.position - b.below) / b.inside
        edges.append(F.percentile_approx(F.when(b.holds(), F.col(f"v{b.column}")),
                                         [max(0.0, at - margin), min(1.0, at + margin)], QUANTILE_ACCURACY))
    cut = [b._replace(low=low, high=high) for b, (low, high) in zip(brackets, values.agg(*edges).first())]
    below = values.agg(*[F.count_if(F.col(f"v{b.column}") < b.low) for b in cut]).first()
    inside = values.agg(*[F.count_if(b.holds()) for b in cut]).first()
    cut = [b._replace(below=m, inside=n) for b, m, n in zip(cut, below, inside)]
    return [new if new.below <= math.floor(new.position) and math.ceil(new.position) < new.below + new.inside else old
            for new, old in zip(cut, brackets)]


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For fraction p and n non-null values the quantile sits at 0-based position
    (n - 1) * p of the sorted values.  It is selected, not sorted for: approximate
    quantiles bracket it, the values below the bracket are counted, and brackets are
    narrowed until few values are left inside.  Only those are put in order.
    Returns ``column_name, p, q`` (q double) for every column that has a value.
    """
    values = df.select(*[F.col(f"`{c}`").cast("double").alias(f"v{i}") for i, c in enumerate(columns)]).persist()
    try:
        counts = values.agg(*[F.count(c) for c in values.columns]).first()
        brackets = [_Bracket(i, float(p), (n - 1) * p, None, None, 0, n) for i, n in enumerate(counts) if n for p in probs]
        while any(b.inside > MOST_SORTED for b in brackets) and (closer := _narrowed(values, brackets)) != brackets:
            brackets = closer
        found = _sorted_quantiles(values, brackets) if brackets else {}
    finally:
        values.unpersist()
    return df.sparkSession.createDataFrame([(columns[b.column], b.p, found[i]) for i, b in enumerate(brackets)],
                                           "column_name string, p double, q double")


def _sorted_quantiles(values: DataFrame, brackets: list[_Bracket]) -> dict[int, float]:
    """The quantile of each bracket, by its number, from the values inside in order."""
    inside = [F.when(b.holds(), F.struct(F.lit(i).alias("bracket"), F.col(f"v{b.column}").alias("v")))
              for i, b in enumerate(brackets)]
    counts = (values.select(F.explode(F.array_compact(F.array(*inside))).alias("x"))
              .groupBy("x.bracket", "x.v").agg(F.count(F.lit(1)).alias("n")))
    up_to = F.sum("n").over(Window.partitionBy("bracket").orderBy("v"))
    places = values.sparkSession.createDataFrame(
        [(i, math.floor(b.position) - b.below, math.ceil(b.position) - b.below) for i, b in enumerate(brackets)],
        "bracket int, first long, second long")
    # Order statistics are the first values that the running count goes beyond.
    ordered = counts.withColumn("up_to", up_to).join(F.broadcast(places), "bracket")  # one row per bracket
    rows = ordered.groupBy("bracket").agg(F.min(F.when(F.col("up_to") > F.col("first"), F.col("v"))),
                                          F.min(F.when(F.col("up_to") > F.col("second"), F.col("v")))).collect()
    return {i: first + (second - first) * (brackets[i].position % 1) if second != first else first
            for i, first, second in rows}


def first_claims(claims: DataFrame, item: str, order_by: Sequence[str], key: str) -> DataFrame:
    """Items accepted when items are taken in ``order_by`` order and an item is
    accepted only if none of its keys is held by an item accepted before it.

    ``claims`` has one row per (item, key) with the item's ordering columns.
    Items that are rejected hold nothing.  Each round accepts every item that
    is first on all of its remaining keys (the earliest remaining item always
    is), then drops items sharing a key with those; rounds repeat until no
    claim remains.  Keys are resolved with partial aggregation, so a hot key
    does not gather its claims in one task.  Returns the accepted item ids.
    """
    order_struct = F.struct(*[F.col(c) for c in order_by], F.col(item))
    remaining = frozen(claims.select(item, key, order_struct.alias("_ord")))
    accepted = []
    while not remaining.isEmpty():
        flagged = flag_first(remaining, [key], ["_ord"], "_is_first")
        winners = frozen(flagged.groupBy(item).agg(F.bool_and("_is_first").alias("_all"))
                         .where("_all").select(item))
        taken_keys = remaining.join(winners, item, "left_semi").select(key).distinct()
        losers = remaining.join(taken_keys, key, "left_semi").select(item)
        settled = winners.unionByName(losers).distinct()
        remaining = frozen(remaining.join(settled, item, "left_anti"))
        accepted.append(winners)
    if not accepted:
        return claims.select(item).where(F.lit(False))
    out = accepted[0]
    for more in accepted[1:]:
        out = out.unionByName(more)
    return out
