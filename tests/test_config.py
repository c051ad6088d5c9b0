"""Session helpers: lineage cutting keeps rows and leaves the caller's cache alone."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import functions as F

from orderlake.config import frozen


def test_frozen_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(0, 1000, numPartitions=4).withColumn("v", F.col("id") % 7)
    out = frozen(df.repartition(3, "v"))
    assert sorted(out.collect()) == sorted(df.collect())
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Range" not in plan
    assert out.rdd.getNumPartitions() == 3


def test_frozen_leaves_a_cached_input_cached(spark):
    df = spark.range(0, 100).withColumn("w", F.col("id") * 2).persist()
    try:
        df.count()
        frozen(df).count()
        assert df.storageLevel != StorageLevel.NONE
    finally:
        df.unpersist()
