"""Session helpers: recommended settings and the shared scratch folder.

Jobs that must cut lineage (iterative rounds, ordered numbering) or write
intermediate tables use the folder named by ``spark.checkpoint.dir``.  On a
cluster that folder is shared storage set by the cluster; a job never invents a
machine-local folder there.  Only a local-mode session without the setting gets
a fresh temporary folder, which is what tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "orderlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the operators assume (UTC, ANSI, AQE)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF,
                       "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage for this cluster")
        configured = tempfile.mkdtemp(prefix="orderlake-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def frozen(df: DataFrame) -> DataFrame:
    """``df`` behind a reliable checkpoint in the session's checkpoint folder.

    A reliable checkpoint writes its rows in a second job that recomputes them
    unless they are cached, so the rows are persisted (memory, then disk) for
    the two jobs and released once the files are written; rows the caller
    already cached stay cached.  The rows stay in the partitions ``df`` put
    them in and survive lost executors (with adaptive execution the plan no
    longer knows the partitioning, so a later operator may shuffle again).
    """
    checkpoint_root(df.sparkSession)
    if df.storageLevel != StorageLevel.NONE:
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for a job's own output."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/orderlake-{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Partition count to use for explicit range partitioning."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        n = int(value)
    except ValueError:
        n = 200
    return max(1, n)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def table_path(folder: str, name: str) -> str:
    """Location of one Parquet table in a folder of tables."""
    return os.path.join(folder, f"{name}.parquet")
