"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is its set of five-word shingles.  Its signature has 64 symbols of 16 bits,
one per hash function, and two signatures differ in as many symbols as the sets'
dissimilarity suggests.  The signatures are split into 16 chunks of four symbols.  Two
signatures that differ in at most 31 symbols differ in at most one symbol of some chunk
(pigeonhole), so indexing each chunk once for every symbol that may be wrong finds all
such pairs.  Every pair found is then checked on the full shingle sets.

Documents with equal sets are one class from the start, and members of a bucket are
first compared with one of them, so a large group of copies costs as many comparisons
as it has members.  Only what that leaves unconnected is compared further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.shingles import run_hashes, word_hashes
from orderlake.llm.storage import sorted_groups, stored, text_groups
from orderlake.sources.tables import read_table

SYMBOLS, CHUNK = 64, 4
#: The most differing symbols for which a shared chunk is certain.
MAX_DISTANCE = 2 * SYMBOLS // CHUNK - 1

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_FACTORS = np.random.default_rng(64).integers(0, 1 << 31, (2, SYMBOLS, 1), np.uint32) * np.uint32(2) + np.uint32(1)

#: Members of a large bucket are compared in blocks of about so many.
BLOCK = 2048

SIGNATURE_SCHEMA = "doc_id long, text_key long, n_shingles long, set_key binary, signature binary"


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle."""
    hashes = word_hashes((text or "").encode().translate(_LOWER))
    return np.unique(run_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 64 symbols of a set that isn't empty."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SYMBOLS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 4096):
        np.minimum(least, (values[at:at + 4096] * _FACTORS[0] + _FACTORS[1]).min(axis=1), out=least)
    return ((least ^ (least >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(16)


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """Index keys of rows of symbols: each chunk without each of its symbols, with the place
    (four times the chunk, plus the symbol left out) in the top bits."""
    chunks = symbols.astype(np.int64).reshape(len(symbols), -1, CHUNK)
    keys = np.empty(chunks.shape, np.int64)
    for wrong in range(CHUNK):
        a, b, c = np.moveaxis(np.delete(chunks, wrong, axis=2), 2, 0)
        keys[:, :, wrong] = (np.arange(chunks.shape[1]) * CHUNK + wrong) << 48 | a << 32 | b << 16 | c
    return keys.reshape(len(symbols), -1)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in SIGNATURE_SCHEMA.split(", ")]
    for batch in batches:
        rows = []
        for doc_id, text_key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
            shingles = shingle_set(text)
            key = xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
            symbols = signature(shingles).astype(np.uint16).tobytes() if len(shingles) else None
            rows.append((doc_id, text_key, len(shingles), key, symbols))
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def _symbols(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, SYMBOLS)


def _index(classes: DataFrame) -> DataFrame:
    """The index entries of every class: key, id."""

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys = chunk_keys(_symbols(batch["signature"]))
                yield pd.DataFrame({"key": keys.reshape(-1), "id": batch["id"].to_numpy().repeat(keys.shape[1])})

    return classes.select("id", "signature").mapInPandas(entries, "key long, id long")


def similar(one: np.ndarray, other: np.ndarray, percent: int = 75) -> bool:
    """Whether the Jaccard similarity of two sorted sets is at least ``percent``."""
    if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
        return False
    at = np.searchsorted(other, one)
    at[at == len(other)] = 0
    common = int((other[at] == one).sum())
    return 100 * common >= percent * (len(one) + len(other) - common)


def _sets(docs: DataFrame, classes: DataFrame, ids: DataFrame) -> DataFrame:
    """Shingle sets of the classes in ``ids``: id, shingles (sorted 64-bit hashes)."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in text_groups(batch):
                yield pd.DataFrame({"id": rows["id"], "shingles": [shingle_set(x).tobytes() for x in rows["text"]]})

    wanted = classes.join(ids.distinct(), "id", "left_semi").select("id", "text_key")
    texts = docs.join(wanted, (docs["doc_id"] == wanted["id"]) & (docs["text_key"] == wanted["text_key"]))
    return stored(texts.select("id", "text").mapInPandas(build, "id long, shingles binary"),
                  "shingle-sets").dropDuplicates(["id"])


def _star_links(docs: DataFrame, classes: DataFrame, entries: DataFrame, buckets: DataFrame) -> DataFrame:
    """Links (a, b) between the first class of a bucket and its other members."""

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                differ = (_symbols(batch["one"]) != _symbols(batch["other"])).sum(axis=1)
                yield batch.loc[differ <= MAX_DISTANCE, ["a", "b"]]

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[[similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))
                             for x, y in zip(batch["one"], batch["other"])], ["a", "b"]]

    pairs = entries.join(buckets, "key").where("id <> first").select(
        F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    near = stored(
        pairs.join(classes.select(F.col("id").alias("a"), F.col("signature").alias("one")), "a")
        .join(classes.select(F.col("id").alias("b"), F.col("signature").alias("other")), "b")
        .mapInPandas(close, "a long, b long"), "near-pairs")
    sets = _sets(docs, classes, near.select(F.explode(F.array("a", "b")).alias("id")))
    return (near.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b")
            .mapInPandas(confirm, "a long, b long"))


def _near_unlinked(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs to compare in a group: near, in different components, across
    its two blocks, and with no bucket in common that comes before this one."""
    symbols, label = _symbols(group["signature"]), group["component"].to_numpy()
    block, place = group["block"].to_numpy(), int(group["key"].iloc[0]) >> 48
    left = np.flatnonzero(block == group["low"].iloc[0])
    right = np.flatnonzero(block == group["high"].iloc[0])
    within = group["low"].iloc[0] == group["high"].iloc[0]
    found = [(left[:0], right[:0])]
    step = 1 + 60_000 // (len(right) + 1)  # bounds the comparison to a few megabytes
    for at in range(0, len(left), step):
        rows = left[at:at + step]
        same = symbols[rows][:, None, :] == symbols[right][None, :, :]
        near = (same.sum(axis=2) >= SYMBOLS - MAX_DISTANCE) & (label[rows][:, None] != label[right][None, :])
        a, b = np.nonzero(near & (rows[:, None] < right[None, :]) if within else near)
        if len(a):
            chunks = same[a, b].reshape(len(a), -1, CHUNK)
            chunk = (chunks.sum(axis=2) >= CHUNK - 1).argmax(axis=1)
            first = chunk * CHUNK + chunks[np.arange(len(a)), chunk].argmin(axis=1)
            found.append((rows[a[first == place]], right[b[first == place]]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _remaining_links(docs: DataFrame, classes: DataFrame, entries: DataFrame, buckets: DataFrame,
                     components: DataFrame) -> DataFrame:
    """Links (a, b) between classes that share a bucket but no component yet.

    Rows are classes in blocks of a bucket, never pairs: one pass finds which classes have a
    near one in another component, and a second compares the sets of those.
    """
    members = entries.join(buckets, "key").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"), "members")
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = (members.join(mixed.select("key"), "key", "left_semi")
             .select("key", "id", "component", block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .select("key", "id", "component", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"))
             .join(classes.select("id", "signature"), "id"))
    place = ["key", "low", "high"]

    def involved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, place):
            rows = np.unique(np.concatenate(_near_unlinked(group)))
            if len(rows):
                yield group.iloc[rows]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, place):
            sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
            ids = group["id"].to_numpy()
            links = [(ids[a], ids[b]) for a, b in zip(*_near_unlinked(group)) if similar(sets[a], sets[b])]
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    near = stored(dealt.repartition(*place).sortWithinPartitions(*place).mapInPandas(involved, dealt.schema), "near-classes")
    return (near.join(_sets(docs, classes, near.select("id")), "id").repartition(*place)
            .sortWithinPartitions(*place).mapInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (doc_id, text) by links of Jaccard similarity 0.75 or more.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest id
    reachable over links), kept (whether that is its own).  Letters A-Z count as lower-case.
    Null texts and texts without words have no shingles and link with nothing, and rows
    without an id take no part.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.xxhash64("text").alias("text_key"))
    signed = stored(docs.select("doc_id", "text_key", "text").mapInPandas(_sign, SIGNATURE_SCHEMA), "signatures")
    first = F.min(F.struct("doc_id", "text_key", "signature"))
    classes = stored(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(first.alias("first"))
                     .select("set_key", F.col("first.doc_id").alias("id"), "first.text_key", "first.signature"), "classes")
    entries = _index(classes)
    buckets = stored(entries.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("members"))
                     .where("members > 1"), "buckets")
    links = stored(_star_links(docs, classes, entries, buckets), "links")
    components = connected_components(links)
    more = stored(_remaining_links(docs, classes, entries, buckets, components), "links")
    components = connected_components(links.union(more))
    named = classes.select("set_key", "id").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
