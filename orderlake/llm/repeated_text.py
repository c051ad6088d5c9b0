"""Removal of passages that occur more than once in a corpus.

A word goes when some window of 35 consecutive words that covers it also starts anywhere
else.  Most windows occur once, so they are sorted out before windows are shuffled.  The
least of the 16-word runs in a window stands for it (equal windows have equal ones).
The runs are dealt by hash into slices, and their number grows with the corpus.  Every
partition counts its runs in a count-min sketch for each slice; the task of a slice merges
these sketches and tells which runs may be repeated.  A sketch can overestimate but never
underestimate, so a second pass that groups exactly the windows estimated as repeated
loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.shingles import mix, run_hashes, word_hashes
from orderlake.llm.storage import stored, text_groups
from orderlake.sources.tables import read_table

RUN = 16
#: The sketch of a slice has two rows of 2**22 cells.  A slice for every 6 characters a cell leaves nine
#: in ten cells empty, so about one unique window in a hundred passes for repeated.
CELL_BITS, CHARACTERS_PER_CELL = 22, 6
_ROWS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)
_OTHER = np.uint64(0xA0761D6478BD642F)
_WINDOW_COLUMNS = ["window", "more", "doc_key", "starts", "found"]


def _sliding(values: np.ndarray, width: int, least) -> np.ndarray:
    """The least (or greatest) of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = least(values[:-step], values[step:])
        done += step
    return values


def _stand_ins(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window the hash of its least run, and the hashes of all runs that are least
    in some window, one for each place."""
    runs = run_hashes(words, RUN)
    width = window - RUN + 1
    if len(runs) < width:
        return runs[:0], runs[:0]
    least = _sliding(runs, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    around = _sliding(np.concatenate([edge, least, edge]), width, np.maximum)
    return mix(least), mix(runs[around == runs])  # mixed, since least hashes are small ones


def _cells(hashes: np.ndarray, cell_bits: int) -> np.ndarray:
    """The cell of each hash in both rows of its slice's sketch, numbered through."""
    cells = (hashes * _ROWS) >> np.uint64(64 - cell_bits)
    cells[1] += np.uint64(1 << cell_bits)
    return cells.astype(np.int32)


def _by_slice(hashes: np.ndarray, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """The slices of sorted hashes, and where each starts."""
    return np.unique(((hashes >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32), return_index=True)


def _sketches(hashes: np.ndarray, slices: int, cell_bits: int) -> pd.DataFrame:
    """A count-min sketch of the hashes for each slice: its cells in order, two of a cell at most."""
    hashes, pack = np.sort(hashes), zstandard.ZstdCompressor(level=1).compress
    numbers, starts = _by_slice(hashes, slices)
    packed = []
    for part in np.split(hashes, starts[1:]):
        cells = np.sort(_cells(part, cell_bits).reshape(-1))
        cells = cells[np.concatenate([[True, True], cells[2:] != cells[:-2]])]
        packed.append(pack(np.diff(cells, prepend=np.int32(0)).tobytes()))
    return pd.DataFrame({"slice": numbers.astype(np.int64), "asks": False, "runs": packed, "keys": None})


def _questions(hashes: np.ndarray, keys: np.ndarray, slices: int) -> pd.DataFrame:
    """The runs of some documents by slice.  Those found twice are repeated for sure and go to
    slices below 0, dealt by document, so a very common run doesn't fill one slice."""
    order = np.argsort(hashes)
    hashes, keys = hashes[order], keys[order]
    same = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
    sure = same[1:] | same[:-1]
    numbers, starts = _by_slice(hashes[~sure], slices)
    rows = [(int(n), h.tobytes(), k.tobytes()) for n, h, k in zip(
        numbers, np.split(hashes[~sure], starts[1:]), np.split(keys[~sure], starts[1:]))]
    if sure.any():
        rows.append((-1 - int(keys[0] % slices), hashes[sure].tobytes(), keys[sure].tobytes()))
    return pd.DataFrame(rows, columns=["slice", "runs", "keys"]).assign(asks=True)[["slice", "asks", "runs", "keys"]]


def maybe_repeated(docs: DataFrame, window: int = 35, cell_bits: int = CELL_BITS) -> DataFrame:
    """``doc_key, run``: the runs of each document (doc_key, text) that stand for windows and may occur
    more than once in the corpus."""
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = characters // (CHARACTERS_PER_CELL << cell_bits) + 1

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            for rows in text_groups(batch):
                found = [_stand_ins(word_hashes((text or "").encode()), window)[1] for text in rows["text"]]
                keys = np.repeat(rows["doc_key"].to_numpy(), [len(f) for f in found])
                if len(keys):
                    held.append(np.concatenate(found))
                    n += len(keys)
                    yield _questions(held[-1], keys, slices)
                if n > 4_000_000:
                    yield _sketches(np.concatenate(held), slices, cell_bits)
                    held, n = [], 0
        if n:
            yield _sketches(np.concatenate(held), slices, cell_bits)

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, counts, unpack = None, None, zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for number, asks, runs, keys in zip(batch["slice"], batch["asks"], batch["runs"], batch["keys"]):
                if number != current and number >= 0:
                    current, counts = number, np.zeros(2 << cell_bits, np.uint8)
                if not asks:
                    cells = np.cumsum(np.frombuffer(unpack(runs), np.int32))
                    twice = cells[1:][cells[1:] == cells[:-1]]
                    counts[cells] = np.minimum(counts[cells] + 1, 2)
                    counts[twice] = 2
                    continue
                hashes, keys = np.frombuffer(runs, np.uint64), np.frombuffer(keys, np.int64)
                if number >= 0:
                    often = (counts[_cells(hashes, cell_bits)] > 1).all(axis=0)
                    hashes, keys = hashes[often], keys[often]
                if len(keys):
                    yield pd.DataFrame({"doc_key": keys, "run": hashes.view(np.int64)})

    # the sketches of a slice come before the runs looked up in them
    return (docs.select("doc_key", "text").mapInPandas(deal, "slice long, asks boolean, runs binary, keys binary")
            .repartition("slice").sortWithinPartitions("slice", "asks")
            .mapInPandas(answer, "doc_key long, run long"))


def _windows(rows: pd.DataFrame, window: int) -> pd.DataFrame | None:
    """The windows of some documents (doc_key, text, runs) that one of the ``runs`` stands for.

    A window found once here gives its hash (96 bits), its place and ``found`` 1.  Windows found more often
    are repeated for sure: each gives its hash once with ``found`` 2, and their places are told as
    ranges of starts with ``found`` 0, under a hash that spreads them.  ``starts`` holds the first
    start in its upper half and the last in its lower one.
    """
    parts = []
    for key, text, runs in zip(rows["doc_key"], rows["text"], rows["runs"]):
        words = word_hashes((text or "").encode())
        at = np.flatnonzero(np.isin(_stand_ins(words, window)[0].view(np.int64), runs))
        parts.append((run_hashes(words, window)[at].view(np.int64),
                      (run_hashes(mix(words ^ _OTHER), window)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                      np.full(len(at), key), at))
    if not parts:
        return None
    found = pd.DataFrame(dict(zip(_WINDOW_COLUMNS[:4], map(np.concatenate, zip(*parts)))))
    again = found.duplicated(["window", "more"], keep=False).to_numpy()
    once, sure = found[~again], found[again]
    hashes = sure[["window", "more"]].drop_duplicates()
    keys, starts = sure["doc_key"].to_numpy(), sure["starts"].to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1)])[:len(keys)])
    lasts = starts[np.append(edges[1:], len(keys)) - 1] if len(keys) else starts
    ranges = pd.DataFrame({"window": keys[edges], "more": starts[edges].astype(np.int32), "doc_key": keys[edges],
                           "starts": starts[edges] << 32 | lasts, "found": 0})
    once = once.assign(starts=once["starts"] * ((1 << 32) + 1), found=1)
    return pd.concat([once, hashes.assign(doc_key=0, starts=-1, found=2), ranges])[_WINDOW_COLUMNS]


def remove_repeats(docs: DataFrame, window: int = 35, cell_bits: int = CELL_BITS) -> DataFrame:
    """Remove every word that a repeated window of ``window`` words covers.

    Words are separated by ASCII white space and compared as they are.  Returns one row per
    input row: doc_id, n_words, n_removed, text (the kept words joined by one space).  Null
    texts have no words.  Rows that repeat an id and its text repeat each other's windows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.xxhash64("doc_id", "text").alias("doc_key"))
    runs = stored(maybe_repeated(docs, window, cell_bits).groupBy("doc_key").agg(F.collect_set("run").alias("runs")),
                  "repeated-runs")

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in text_groups(batch):
                found = _windows(rows, window)
                if found is not None:
                    yield found

    # Nothing is stored from here on: all joins on doc_key then share one shuffle of the texts.
    windows = docs.join(runs, "doc_key").mapInPandas(
        candidates, "window long, more int, doc_key long, starts long, found int")
    repeated = (windows.where("found > 0").groupBy("window", "more").agg(F.sum("found").alias("n")).where("n > 1")
                .select("window", "more", F.lit(True).alias("again")))
    covered = (windows.where("starts >= 0").join(repeated, ["window", "more"], "left").where("again OR found = 0")
               .groupBy("doc_key").agg(F.collect_set("starts").alias("starts")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts in zip(batch["doc_id"], batch["text"], batch["starts"]):
                words = (text or "").encode().split()
                total = len(words)
                if starts is not None:
                    change = np.zeros(total + 1, np.int32)
                    np.add.at(change, starts >> 32, 1)
                    np.add.at(change, (starts & 0xFFFFFFFF) + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                rows.append((doc_id, total, total - len(words), b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text"]).astype({"doc_id": "Int64"})

    return docs.join(covered, "doc_key", "left").select("doc_id", "text", "starts").mapInPandas(
        remove, "doc_id long, n_words long, n_removed long, text string")


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated passages: word counts and the digest of what is kept."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
