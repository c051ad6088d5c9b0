"""CSV files read as they arrive."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import FEED_COLUMNS
from orderlake.sources.files import extension, fs_and_path, grouped_listing, read_csv

log = logging.getLogger(__name__)

BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"

#: What a batch holds when its number of files isn't given: about so many bytes, and at most so many files.
BATCH_BYTES, BATCH_FILES = 128 << 20, 10_000


def files_in_batch(spark: SparkSession, folder: str) -> int:
    """How many files of ``folder`` make a batch, by their mean size.  A batch takes seconds however little
    it holds, so a few small files each would make the time grow with their number."""
    fs, path = fs_and_path(spark, folder)
    found = [fs.getContentSummary(status.getPath()) for status in fs.globStatus(path) or []]
    count, size = sum(s.getFileCount() for s in found), sum(s.getLength() for s in found)
    return max(1, min(BATCH_FILES, count * BATCH_BYTES // max(1, size)))


def read_csv_incremental(spark: SparkSession, folder: str, table: str, checkpoint: str,
                         columns: Sequence[str] = FEED_COLUMNS, files_per_batch: int | None = None) -> int:
    """Append the records of all CSV files in ``folder`` that earlier runs haven't read to ``table``, in
    batches of at most ``files_per_batch`` files (by default :func:`files_in_batch`); returns the
    number of batches.

    The stream carries file names only.  Each batch reads its files with :func:`read_csv`, which knows
    every file's own header and line numbers, and writes them to a folder of its own.  A batch
    that was cut short is repeated from the checkpoint into the same folder, so no record is
    lost or doubled.  A file without the ending ``.csv`` stops the run.
    """
    done = []

    def append(batch: DataFrame, number: int) -> None:
        paths = [row["path"] for row in batch.select("path").collect()]  # at most files_per_batch
        if wrong := [path for path in paths if extension(path) != "csv"]:
            raise ValueError(f"not a CSV file: {wrong[0]}")
        records = read_csv(spark, paths, columns)
        absent = {c: F.lit(None).cast("string") for c in columns if c not in records.columns}
        records = records.withColumns(absent).select("file_name", "line_no", *columns)
        target = f"{table}/batch={number}"
        records.write.mode("overwrite").parquet(target)
        log.info("batch %d: %d files, %d records", number, len(paths), spark.read.parquet(target).count())
        done.append(number)

    stream = spark.readStream.format("binaryFile").schema(BINARY_FILES).option(
        "maxFilesPerTrigger", files_per_batch or files_in_batch(spark, folder)).load(folder).select("path")
    with grouped_listing(spark):
        query = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(
            availableNow=True).start()
        query.awaitTermination()
    return len(done)


def incremental_records(spark: SparkSession, table: str, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """All records that :func:`read_csv_incremental` has written to ``table``."""
    schema = ", ".join(["file_name string", "line_no long", *(f"`{c}` string" for c in columns)])
    return spark.read.schema(schema).parquet(f"{table}/batch=*")
