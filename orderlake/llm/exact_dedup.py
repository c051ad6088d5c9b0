"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A batch of documents
is reduced to its distinct digests, those the index lacks are found with a
sort-merge anti-join that reads the index without a shuffle, and they are appended.
Only digests and ids move between tasks, never texts.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space.  Null and empty texts are equal to each other.  Rows that
repeat both id and text are the same document and get the same verdict.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import scratch_path
from orderlake.llm.storage import stored
from orderlake.sources.tables import read_table


def text_digest(text: str) -> Column:
    """SHA-256 of the text with runs of ASCII white space as one space, as binary."""
    folded = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(folded, 256))


def open_index(spark: SparkSession, folder: str, buckets: int = 64) -> str:
    """Register the digest index kept in ``folder`` (created when missing); returns its table name.

    ``buckets`` belongs to the index for life: pass the same number every time.
    About one bucket per gigabyte of index (25 million digests) keeps tasks even.
    """
    name = "digest_index_" + hashlib.md5(folder.encode()).hexdigest()[:16]
    location = folder.replace("'", "\\'")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT)
                  USING parquet CLUSTERED BY (digest) SORTED BY (digest)
                  INTO {int(buckets)} BUCKETS LOCATION '{location}'""")
    return name


def add_documents(docs: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """Deduplicate ``docs`` (doc_id, text) within the batch and against ``index``, and
    append what is new to the index.

    Returns one row per input row: doc_id, keep_id (the document that stays: the one
    already indexed, else the smallest id of the batch), group_size (rows of the batch
    with that text), kept, text_sha256.  Adding a batch a second time changes nothing
    and returns the same rows.  An empty batch returns no rows.
    """
    spark = docs.sparkSession
    hashed = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                text_digest("text").alias("digest")), "text-digests")
    groups = hashed.groupBy("digest").agg(F.min("doc_id").alias("keep_id"),
                                          F.count(F.lit(1)).alias("group_size"))
    known = spark.table(index)
    unseen = groups.select("digest", "keep_id").join(
        known.select("digest").hint("merge"), "digest", "left_anti")
    unseen.repartition(buckets, "digest").write.insertInto(index)

    spark.catalog.refreshTable(index)
    verdicts = groups.select("digest", "group_size").join(
        spark.table(index).hint("merge"), "digest")
    return hashed.join(verdicts, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` with the row that stays for its text, from a new index."""
    index = open_index(spark, scratch_path(spark, "digest-index"))
    return add_documents(read_table(spark, folder, "documents"), index)


#: States the result of ``deduplicate_documents``.
DEDUPLICATE_DOCUMENTS_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM hashed WINDOW w AS (PARTITION BY text_sha256)
"""
