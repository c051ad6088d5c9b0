"""Streaming upsert of order status events into the orders table.

The stream keeps, as its state table, the latest valid event of every order
seen so far.  Each micro-batch classifies its events against the orders (bad
status, unknown order), appends the invalid ones to a quarantine, folds the
valid ones into the state (a max per order, so arrival order and repeats do
not matter) and writes the orders table again from the base orders and the
state.  State and orders are written as version folders named by the batch
id, so a batch replayed after a restart rewrites the same versions; the
result after the last batch equals a batch merge of all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.changes import (apply_latest_events, classify_status_events,
                                         latest_valid_events)
from orderlake.sources.files import fs_and_path

EVENT_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()), T.StructField("batch_no", T.IntegerType()),
    T.StructField("order_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()), T.StructField("updated_at", T.TimestampType()),
    T.StructField("source", T.StringType())])


def _versions(spark: SparkSession, root: str) -> list:
    fs, hpath = fs_and_path(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def _latest_version(spark: SparkSession, root: str, before: int | None = None):
    versions = [v for v in _versions(spark, root) if before is None or v < before]
    return versions[-1] if versions else None


def current_state(spark: SparkSession, state_root: str, before: int | None = None):
    """The newest complete state version (below ``before``), or None."""
    v = _latest_version(spark, state_root, before)
    return None if v is None else spark.read.parquet(f"{state_root}/v={v}")


def current_orders(spark: SparkSession, base: DataFrame, table_root: str,
                   before: int | None = None) -> DataFrame:
    """The newest complete orders version (below ``before``), or the base table."""
    v = _latest_version(spark, f"{table_root}/orders", before)
    if v is None:
        return base
    return spark.read.schema(base.schema).parquet(f"{table_root}/orders/v={v}")


def merge_batch(spark: SparkSession, base: DataFrame, events: DataFrame, batch_id: int,
                table_root: str, quarantine_dir: str) -> None:
    """Fold one micro-batch of events into the state and write the orders again."""
    classified = classify_status_events(base, events).persist()
    (classified.where(F.col("_problem").isNotNull())
     .withColumnRenamed("_problem", "reason").withColumn("stream_batch", F.lit(batch_id))
     .write.mode("overwrite").parquet(f"{quarantine_dir}/stream_batch={batch_id}"))
    fresh = latest_valid_events(classified)
    previous = current_state(spark, f"{table_root}/state", before=batch_id)
    combined = fresh if previous is None else fresh.unionByName(previous)
    state = combined.groupBy("order_id").agg(
        F.max(F.struct("ev_at", "ev_id", "ev_status", "ev_payment")).alias("_e")
    ).select("order_id", "_e.*")
    state.write.mode("overwrite").parquet(f"{table_root}/state/v={batch_id}")
    saved = spark.read.parquet(f"{table_root}/state/v={batch_id}")
    apply_latest_events(base, saved).write.mode("overwrite").parquet(
        f"{table_root}/orders/v={batch_id}")
    classified.unpersist()


def run_status_stream(spark: SparkSession, base_orders: DataFrame, events_dir: str,
                      table_root: str, quarantine_dir: str, checkpoint: str,
                      files_per_batch: int = 8, schema: T.StructType = EVENT_SCHEMA) -> int:
    """Consume every event file present (bounded files per batch); return batches run."""
    base = base_orders

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, base, batch, batch_id, table_root, quarantine_dir)

    query = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
             .parquet(events_dir).writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return len(query.recentProgress)
