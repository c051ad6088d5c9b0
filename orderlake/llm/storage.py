"""Intermediate tables in the session's shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from orderlake.config import scratch_path


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """While this is open, jobs hand rows to Python in batches of about ``size``, so that long
    texts don't fill the memory of tasks."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, size)
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared scratch folder and read back.

    Later jobs read the files instead of computing ``df`` again, also after
    executors are lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as keep it apart from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_groups(batch: pd.DataFrame, column: str = "text",
                characters: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """The rows of a batch in consecutive groups of about so many characters, so that what
    is derived from a group stays small however long the texts are."""
    sizes = batch[column].str.len().fillna(0).astype("int64")
    for _, rows in batch.groupby((sizes.cumsum() - sizes) // characters, sort=False):
        yield rows


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows with equal keys together, from batches sorted by the keys."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        edges = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist()]
        for start, end in zip(edges, edges[1:]):
            yield batch.iloc[start:end]
        rest = batch.iloc[edges[-1]:]
    if rest is not None and len(rest):
        yield rest
