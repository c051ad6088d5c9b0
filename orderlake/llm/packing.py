"""Packing of tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces and a rest; nothing else is
cut.  Which lengths share a sequence is a cutting-stock problem over the histogram of
piece lengths: a linear program over patterns (how many pieces of each length class
fill one sequence), whose columns are priced by a knapsack recursion.  The histogram
has at most a few hundred classes however large the corpus is, so only it reaches the
driver.  The rounded patterns are then dealt to the ranked pieces by arithmetic.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.bpe_lexicon import default_tokenizer, forget_encoders, worker_encoder
from orderlake.llm.storage import stored, text_groups
from orderlake.sources.tables import read_table

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "ids binary")


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096,
                 end_id: int = 2, forget: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, start, length, ids_crc32, doc_tokens,
    ids (little-endian unsigned 32-bit).  Each document ends with ``end_id``, so a null or
    empty text has one token.

    Workers remember the words they have met for their next tasks.  With ``forget`` they
    drop them after each task, for jobs that go on to other work in the same memory."""
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer_path)
        for batch in batches:
            for rows in text_groups(batch):
                pieces = []
                for doc_id, ids in zip(rows["doc_id"], encoder.encode(rows["text"].fillna("").tolist())):
                    ids += end
                    tokens = len(ids) // 4
                    for start in range(0, tokens, capacity):
                        piece = ids[4 * start:4 * (start + capacity)]
                        pieces.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), tokens, piece))
                frame = pd.DataFrame(pieces, columns=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])
                yield frame.astype({"doc_id": "Int64"})
        if forget:
            forget_encoders()

    return docs.select("doc_id", "text").mapInPandas(cut, PIECE_SCHEMA)


def best_patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns with the number of bins that use each, covering ``demand`` (pieces by size).

    Column generation: the linear program over the patterns known so far gives every size
    a price, and the knapsack that fills one bin at the highest total price is the next
    pattern, until none is worth more than a bin.  Fractions are rounded down and the few
    pieces left over are packed first-fit, largest first.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0), np.int64)
    if not len(sizes):
        return []
    wanted = np.array([demand[int(s)] for s in sizes], float)
    patterns = np.diag(capacity // sizes).astype(float)  # columns of the basis
    inverse = np.diag(1.0 / np.diag(patterns))
    uses = inverse @ wanted
    while True:
        prices = inverse.sum(axis=0)
        value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(1, capacity + 1):
            fits = np.searchsorted(sizes, room, "right")
            value[room] = value[room - 1]
            if fits:
                worth = prices[:fits] + value[room - sizes[:fits]]
                best = int(worth.argmax())
                if worth[best] > value[room] + 1e-12:
                    value[room], choice[room] = worth[best], best
        if value[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                column[choice[room]] += 1
                room -= int(sizes[choice[room]])
        change = inverse @ column
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        uses -= step * change
        uses[leaves] = step
        patterns[:, leaves] = column
        pivot = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, pivot)
        inverse[leaves] = pivot

    whole = np.floor(np.maximum(uses, 0) + 1e-6).astype(np.int64)
    result = [({int(s): int(n) for s, n in zip(sizes, patterns[:, k]) if n}, int(whole[k]))
              for k in np.flatnonzero(whole)]
    left = np.maximum(wanted - patterns @ whole, 0).astype(np.int64)
    bins: list[list] = []  # room, pieces by size
    for size, n in zip(sizes[::-1].tolist(), left[::-1].tolist()):
        for _ in range(n):
            bin_ = next((b for b in bins if b[0] >= size), None)
            if bin_ is None:
                bins.append(bin_ := [capacity, {}])
            bin_[0] -= size
            bin_[1][size] = bin_[1].get(size, 0) + 1
    return result + [(b[1], 1) for b in bins]


def pack(pieces: DataFrame, capacity: int = 4096, step: int = 16) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, start, length and any others).

    Lengths count in classes of ``step`` tokens, rounded up, so a sequence wastes less than
    ``step`` tokens per piece.  Every piece gets exactly one place; places in a sequence
    follow each other without a gap.
    """
    spark = pieces.sparkSession
    classed = pieces.withColumns({
        "_class": F.ceil(F.col("length") / step).cast("int"),
        "_bucket": F.pmod(F.xxhash64("doc_id", "start"), F.lit(1024)).cast("int")})
    counts = classed.groupBy("_class", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    demand = {r["_class"]: r["n"] for r in counts.groupBy("_class").agg(F.sum("_n").alias("n")).collect()}

    dealt, used, first = [], dict.fromkeys(demand, 0), 0
    for pattern, times in best_patterns(demand, capacity // step):
        for size, each in pattern.items():
            dealt.append((size, used[size], used[size] + each * times, each, first))
            used[size] += each * times
        first += times
    # at most (number of classes) patterns of (capacity / step) pieces, whatever the corpus
    places = F.broadcast(spark.createDataFrame(
        dealt, "_class int, _from long, _to long, _each long, _first long"))

    before = Window.partitionBy("_class").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_class", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_class", "_bucket").orderBy("doc_id", "start")
    ranked = classed.join(offsets, ["_class", "_bucket"]).withColumn(
        "_rank", F.col("_before") + F.row_number().over(within) - 1)
    placed = ranked.join(places, "_class").where("_rank >= _from AND _rank < _to").withColumn(
        "sequence_id", F.expr("_first + (_rank - _from) div _each"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("_class"), "_rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "sequence_id",
                         F.coalesce(F.sum("length").over(order), F.lit(0)).alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, length, ids (pieces one after the other)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of at most 4096 tokens."""
    pieces = token_pieces(read_table(spark, folder, "documents"), default_tokenizer())
    return pack(stored(pieces.drop("ids"), "token-pieces"))
