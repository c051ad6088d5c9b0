"""Incremental order cleaning with a file-source stream.

Steps 1 to 6 of the cleaning are row-wise, so each micro-batch applies them and
appends the surviving rows, with their input positions, to a Parquet sink.  The
file sink and the stream checkpoint together give exactly-once appends: after
a stop, the restarted query resumes from the checkpoint and neither loses nor
repeats a file.  Keep-last needs every row of an order, wherever it arrived, so
it is resolved over the whole sink when the clean table is read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake.operators import cleaning
from orderlake.schemas import RAW_FEED_SCHEMA
from orderlake.sources.files import grouped_listing
from orderlake.sources.streams import files_in_batch

FEED_POSITION = ("source_file", "row_no")

RAW_FEED_RECORD_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("row_no", T.LongType())]
    + list(RAW_FEED_SCHEMA.fields))


def start_incremental_clean(spark: SparkSession, in_dir: str, sink_dir: str, checkpoint: str,
                            schema: T.StructType = RAW_FEED_RECORD_SCHEMA,
                            files_per_batch: int | None = None, fmt: str = "parquet",
                            order_by: Sequence[str] = FEED_POSITION):
    """Start the stream; it stops by itself once every file present has been consumed.  A batch has
    at most ``files_per_batch`` files, by default as many as :func:`files_in_batch` finds fit."""
    stream = (spark.readStream.schema(schema).format(fmt)
              .option("maxFilesPerTrigger", files_per_batch or files_in_batch(spark, in_dir)).load(in_dir))
    valid = cleaning.clean_before_dedupe(stream, list(order_by))
    return (valid.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start(sink_dir))


def run_incremental_clean(spark: SparkSession, in_dir: str, sink_dir: str, checkpoint: str,
                          schema: T.StructType = RAW_FEED_RECORD_SCHEMA,
                          files_per_batch: int | None = None, fmt: str = "parquet") -> int:
    """Consume all files present, then return the number of micro-batches run."""
    with grouped_listing(spark):
        query = start_incremental_clean(spark, in_dir, sink_dir, checkpoint, schema,
                                        files_per_batch, fmt)
        query.awaitTermination()
    return len(query.recentProgress)


def clean_table(spark: SparkSession, sink_dir: str, now: datetime | None = None,
                order_by: Sequence[str] = FEED_POSITION) -> DataFrame:
    """The clean order table: keep-last over every appended row, then enrichment."""
    valid = spark.read.parquet(sink_dir)
    return cleaning.finish_clean(valid, now, list(order_by))
