"""Preparation of a training corpus from raw documents, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with all their
columns; the last returns places in packed token sequences instead.  ``run`` writes every stage's
result as Parquet and hands what it reads back to the next, so a stage that fails is
repeated alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import scratch_path
from orderlake.llm import exact_dedup, language_id, near_dedup, packing, secret_scan
from orderlake.llm.storage import spare_name, stored
from orderlake.operators.ordering import global_row_number
from orderlake.sources.tables import read_table


def _document(digest: Column) -> Column:
    """Names a document by id and text: ids may be missing, or repeat with another text."""
    return F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), digest)


def _named(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with the name of each document, and the column that holds it."""
    name = spare_name(docs, "_document")
    return docs.withColumn(name, _document(F.hex(exact_dedup.text_digest("text")))), name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """One row of each document with its place by id, and the column that holds it; missing ids come last."""
    (named, name), place = _named(docs), spare_name(docs, "_row")
    order = [F.col("doc_id").asc_nulls_last(), name]
    places = global_row_number(named.select("doc_id", name).distinct(), order, name=place)
    return named.join(places.select(name, place), name).dropDuplicates([name]).drop(name), place


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; texts that are null, have no letter or fit no
    learned language go."""
    return language_id.identified(docs, language_id.train(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each text, one with the smallest id."""
    index = exact_dedup.open_index(spark, scratch_path(spark, "digest-index"))
    named, name = _named(docs)
    kept = exact_dedup.add_documents(docs, index).where("kept").select(
        _document(F.upper("text_sha256")).alias(name)).distinct()
    return named.join(kept, name, "left_semi").dropDuplicates([name]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates, one with the smallest id.

    Where ids are missing or repeat, documents are grouped by their place in the order of ids."""
    ids = docs.groupBy("doc_id").count()
    if ids.where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.join(near_dedup.near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(
            docs.columns)
    numbered, place = _numbered(docs)
    numbered = stored(numbered, "numbered-documents")
    kept = near_dedup.near_duplicates(numbered.select(F.col(place).alias("doc_id"), "text")).where("kept")
    return numbered.join(kept.select(F.col("doc_id").alias(place)), place, "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by ``[SECRET]`` and their
    length counted anew."""
    masked = secret_scan.mask_secrets(docs, scratch_path(spark, "secret-ledger"))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every token piece of every document in a training sequence.

    Token ids stay out of the shuffles; ``packing.token_pieces`` gives them again.
    """
    pieces = packing.token_pieces(docs, packing.default_tokenizer(), forget=True).drop("ids")
    return packing.pack(stored(pieces, "token-pieces"))


STAGES = [
    ("language", keep_identified),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
