"""File writers.  Each returns the folder it wrote."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.config import local_path, shuffle_partitions
from orderlake.sources.files import fs_and_path

FORMATS = ("csv", "json", "jsonl", "parquet")
BOM = "﻿"
# ISO-8601 with microseconds and offset, so text formats keep full precision.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TEXT_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd",
                "ignoreNullFields": "false"}


#: Bytes of text that may name a folder as they are, and Spark's folder of nulls.
LONGEST_FOLDER, NULL_FOLDER = 60, "__HIVE_DEFAULT_PARTITION__"

#: Most records of one JSON document.
DOCUMENT_RECORDS = 50_000


def _target(output_dir: str, name: str) -> str:
    return f"{output_dir.rstrip('/')}/{name}"


def write_csv(df: DataFrame, path: str, bom: bool = True) -> str:
    """Header CSV in UTF-8; with ``bom`` every part file starts with U+FEFF."""
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))
    return path


def _json_arrays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn a partition of JSON records into arrays of at most ``DOCUMENT_RECORDS``, one record per line."""
    held, n = None, 0
    for batch in batches:
        lines = []
        for record in batch["j"]:
            first = n % DOCUMENT_RECORDS == 0
            if held is not None:
                lines.append(held + "]" if first else held)
            held, n = ("[" if first else ",") + record, n + 1
        yield pd.DataFrame({"value": lines}, dtype="object")
    if held is not None:
        yield pd.DataFrame({"value": [held + "]"]})


def write_json(df: DataFrame, path: str) -> str:
    """Each file is one JSON array of records; non-ASCII text is kept.

    A JSON document is read whole by one task, so large partitions are written as several
    files.  Records are serialised in the JVM; Python only frames them, batch by batch.
    """
    records = df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                                  TEXT_OPTIONS).alias("j"))
    framed = records.mapInPandas(_json_arrays, "value string")
    framed.write.mode("overwrite").option("maxRecordsPerFile", DOCUMENT_RECORDS).text(path)
    return path


def write_jsonl(df: DataFrame, path: str) -> str:
    """One record per line with every key present, nulls included."""
    df.write.mode("overwrite").options(**TEXT_OPTIONS).json(path)
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    """Snappy-compressed Parquet."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return path


WRITERS = {"csv": write_csv, "json": write_json, "jsonl": write_jsonl,
           "parquet": write_parquet}


def write_format(df: DataFrame, output_dir: str, name: str, fmt: str = "parquet") -> str:
    """Write ``df`` to ``<output_dir>/<name>`` in one of the four formats."""
    fmt = (fmt or "parquet").lower()
    if fmt not in WRITERS:
        raise ValueError(f"unsupported format: {fmt}; use one of {FORMATS}")
    return WRITERS[fmt](df, _target(output_dir, name))


def _json_arrays_by_value(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Frame records sorted by their first column as one JSON array per value."""
    current, line = None, 0
    for batch in batches:
        rows = []
        for key, record in zip(batch.iloc[:, 0], batch["j"]):
            key = None if pd.isna(key) else key
            if line and key != current:
                rows.append((current, line, "]"))
            rows.append((key, line + 1, ("," if line and key == current else "[") + record))
            current, line = key, line + 2
        yield pd.DataFrame(rows, columns=[batch.columns[0], "_line", "value"])
    if line:
        yield pd.DataFrame([(current, line + 1, "]")], columns=[batch.columns[0], "_line", "value"])


def _folder_value(column: str) -> Column:
    """The value that names a row's partition folder: text that is empty, long or reserved goes by its digest."""
    value = F.col(f"`{column}`")
    plain = (value != "") & (F.octet_length(value) <= LONGEST_FOLDER) & ~value.startswith("~") & (value != NULL_FOLDER)
    return F.when(value.isNull() | plain, value).otherwise(F.concat(F.lit("~"), F.substring(F.sha2(value, 256), 1, 40)))


def write_partitioned(df: DataFrame, path: str, fmt: str, partition_by: str) -> str:
    """One sub-folder per value of ``partition_by`` (Hive style, values escaped,
    null in its own folder); the column leaves the payload.

    Any text will do: values that can't name a folder, such as empty or very long ones, get a short
    name, which the small table ``_values`` beside the folders maps to the value.
    :func:`orderlake.sources.files.read_partitioned` reads everything back.
    """
    if partition_by not in df.columns:
        raise ValueError(f"cannot partition by unknown column: {partition_by}")
    fmt = fmt.lower()
    if fmt not in WRITERS:
        raise ValueError(f"unsupported format: {fmt}")
    if df.schema[partition_by].dataType.typeName() != "string":
        return _write_folders(df, path, fmt, partition_by)
    stored = df.persist()  # read for the rows and for the values
    try:
        _write_folders(stored.withColumn(partition_by, _folder_value(partition_by)), path, fmt, partition_by)
        names = stored.select(_folder_value(partition_by).alias("folder"), F.col(f"`{partition_by}`").alias("value"))
        write_parquet(names.where("folder <> value").distinct(), f"{path}/_values")
    finally:
        stored.unpersist()
    return path


def _write_folders(df: DataFrame, path: str, fmt: str, partition_by: str) -> str:
    writer = df.write.mode("overwrite").partitionBy(partition_by)
    if fmt == "parquet":
        writer.option("compression", "snappy").parquet(path)
    elif fmt == "csv":
        (writer.option("header", True).option("escape", '"')
         .option("timestampFormat", TIMESTAMP_FORMAT)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(path))
    elif fmt == "jsonl":
        writer.options(**TEXT_OPTIONS).json(path)
    else:
        # Every task writes an array per value.  Its lines are numbered and sorted last, so they
        # reach the file in order even when a sort spills.
        records = df.select(
            F.col(f"`{partition_by}`").cast("string").alias(partition_by),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns if c != partition_by]),
                      TEXT_OPTIONS).alias("j")).sortWithinPartitions(partition_by)
        (records.mapInPandas(_json_arrays_by_value, f"`{partition_by}` string, _line long, value string")
         .sortWithinPartitions(partition_by, "_line").drop("_line")
         .write.mode("overwrite").partitionBy(partition_by).text(path))
    return path


def _text_files(folder: str, key: str):
    """Write rows sorted by ``key`` to a file each; a repeated task writes the same files again."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, number = None, 0
        for batch in batches:
            for value, text in zip(batch[key], batch["value"]):
                number = number + 1 if value == last else 0
                last, target = value, f"{folder}/{key}={quote(value, safe='')}"
                os.makedirs(target, exist_ok=True)
                with open(f"{target}/part-{number:05d}.txt", "wb") as out:
                    out.write(text + b"\n")
            yield pd.DataFrame({"files": [len(batch)]})
    return run


def write_texts(df: DataFrame, path: str, key: str) -> str:
    """Each row's ``value`` as a text file of its own, in a folder per value of ``key`` (Hive style).

    On a mounted file system tasks write the files themselves: Spark's writer starts a process per
    file there to set its permissions, and the driver then moves every folder.
    """
    if fs_and_path(df.sparkSession, path)[0].getScheme() != "file":
        df.write.mode("overwrite").partitionBy(key).text(path)
        return path
    df.select("value").limit(0).write.mode("overwrite").text(path)  # replaces earlier output
    name = F.coalesce(F.col(key).cast("string"), F.lit(NULL_FOLDER)).alias(key)
    texts = df.select(name, F.coalesce("value", F.lit("")).cast("binary").alias("value"))
    (texts.repartition(shuffle_partitions(df.sparkSession), key).sortWithinPartitions(key, "value")
     .mapInPandas(_text_files(local_path(path), key), "files long").agg(F.sum("files")).collect())
    return path


def write_report(report: DataFrame, output_dir: str, name: str) -> str:
    """Write a one-row report as the single JSON document ``<output_dir>/<name>_report.json``;
    returns its path.  Nulls are written and non-ASCII text is kept."""
    path = _target(output_dir, f"{name}_report.json")
    document = report.select(F.to_json(F.struct(*report.columns), TEXT_OPTIONS)).first()[0]
    fs, target = fs_and_path(report.sparkSession, path)
    out = fs.create(target, True)
    try:
        out.write(bytearray(document.encode("utf-8")))
    finally:
        out.close()
    return path


def write_formats(df: DataFrame, output_dir: str, name: str,
                  formats: Sequence[str] = FORMATS) -> dict:
    """Write one result in several formats, each to ``<output_dir>/<fmt>/<name>``.

    The input is persisted while the writes run so it is computed once.
    """
    stored = df.persist()
    try:
        return {fmt: write_format(stored, f"{output_dir.rstrip('/')}/{fmt}", name, fmt)
                for fmt in formats}
    finally:
        stored.unpersist()


def write_clustered(df: DataFrame, path: str, partition_by: Sequence[str] = ("status",),
                    sort_by: Sequence[str] = ("customer_id", "order_date"),
                    where=None, spark=None, table_name: str | None = None) -> str:
    """A lookup-friendly layout: partition folders per ``partition_by`` value,
    rows range-clustered and sorted by ``sort_by`` inside each, so Parquet
    row-group statistics skip unrelated customers and dates.  ``where`` keeps a
    subset (for a completed-only copy).  With ``table_name`` the folder is
    registered as a table and its statistics are computed."""
    data = df if where is None else df.where(where)
    parts = list(partition_by)
    keys = list(sort_by)
    laid_out = (data.repartitionByRange(*[F.col(c) for c in parts + keys])
                .sortWithinPartitions(*parts, *keys))
    laid_out.write.mode("overwrite").partitionBy(*parts).option("compression", "snappy") \
        .parquet(path)
    if table_name and spark is not None:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        spark.catalog.createTable(table_name, path=path, source="parquet")
        if parts:
            spark.sql(f"ALTER TABLE {table_name} RECOVER PARTITIONS")
        spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return path
