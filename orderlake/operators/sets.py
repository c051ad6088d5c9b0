"""Id set operations for planning a sync between a source and a target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _present(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.select(*keys).where(cond)


def distinct_ids(df: DataFrame, keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Distinct values of ``keys``."""
    return df.select(*keys).distinct()


def missing_in_target(source: DataFrame, target: DataFrame,
                      keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Distinct source ids absent from the target: the ids to insert."""
    return _present(source, keys).subtract(target.select(*keys))


def extra_in_target(source: DataFrame, target: DataFrame,
                    keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Distinct target ids absent from the source: the ids a full sync deletes."""
    return _present(target, keys).subtract(_present(source, keys))


def common_ids(source: DataFrame, target: DataFrame,
               keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Distinct ids present on both sides: the ids to update."""
    return _present(source, keys).intersect(target.select(*keys))


def sync_plan(source: DataFrame, target: DataFrame, key: str = "customer_id") -> DataFrame:
    """``key, action``: insert (source only), delete (target only), update (both).

    One full outer join of the two distinct id sets.
    """
    s = _present(source, [key]).distinct().withColumn("_s", F.lit(True))
    t = _present(target, [key]).distinct().withColumn("_t", F.lit(True))
    both = s.join(t, key, "full")
    return both.select(key, F.when(F.col("_s") & F.col("_t"), F.lit("update"))
                       .when(F.col("_s"), F.lit("insert")).otherwise(F.lit("delete"))
                       .alias("action"))
