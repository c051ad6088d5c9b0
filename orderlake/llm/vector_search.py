"""Nearest vectors by cosine with an inverted multi-index.

Vectors are scaled to length one and cut into two halves, each with its own centroids,
so a few centroids give many cells.  A query visits cells in order of the summed distance
of their two centroids, taken from a heap, until they hold the wanted share of all
entries, and the entries visited are ranked by their exact cosine.

Cells and the queries that visit them meet in blocks of bounded size, so neither a
crowded cell nor a large query set ends up in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import sorted_groups, stored
from orderlake.sources.tables import read_table

#: Entries or queries of a cell that meet in one comparison.
BLOCK = 4096


def usable_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and embedding as doubles, without null or zero vectors, vectors that hold a
    null or a number that isn't finite, and rows without an id."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _centroids(points: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """k-means from evenly spread starting points."""
    centers = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(points, centers).argmin(axis=1)
        for k in np.unique(nearest):
            centers[k] = points[nearest == k].mean(axis=0)
    return centers


def _distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances."""
    return (points * points).sum(axis=1)[:, None] - 2 * points @ centers.T + (centers * centers).sum(axis=1)


def visited_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: float) -> list[int]:
    """Cells (first half's centroid times the number of second ones, plus the second's) by
    summed distance until they hold ``wanted`` entries."""
    one, two = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap, found, cells = [(first[one[0]] + second[two[0]], 0, 0)], 0, []
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(one[i]) * len(two) + int(two[j])
        if counts[cell]:
            cells.append(cell)
            found += counts[cell]
        if j + 1 < len(two):
            heapq.heappush(heap, (first[one[i]] + second[two[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (first[one[i + 1]] + second[two[0]], i + 1, 0))
    return cells


def _best(queries: pd.DataFrame, entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best entries of one block for each query of another."""
    ids, own = entries["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    e = np.frombuffer(b"".join(entries["vector"]), np.float64).reshape(len(ids), -1)
    q = np.frombuffer(b"".join(queries["vector"]), np.float64).reshape(len(own), -1)
    rough = _scaled(q) @ _scaled(e).T
    rough[own[:, None] == ids[None, :]] = -np.inf
    last = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -2.0)
    at, to = np.nonzero(rough >= np.maximum(last, -2)[:, None] - 1e-9)
    lengths = np.sqrt((q * q).sum(axis=1)), np.sqrt((e * e).sum(axis=1))
    score = (q[at] * e[to]).sum(axis=1) / (lengths[0][at] * lengths[1][to])
    order = np.lexsort((ids[to], -score, at))
    at, to, score = at[order], to[order], score[order]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    at, to, score = at[rank < k], to[rank < k], score[rank < k]
    return pd.DataFrame({"query_id": own[at], "vec_id": ids[to], "score": score})


def nearest(rows: DataFrame, is_query, k: int = 5, centroids: int | None = None, share: float = 0.75,
            sample_rows: int = 10_000) -> DataFrame:
    """The ``k`` nearest of ``rows`` (vec_id, embedding) to each row that ``is_query`` selects.

    Returns query_id, rank (from 1), vec_id, score (cosine); ties go to the smaller vec_id.
    A query never finds its own id.  ``share`` of all entries is visited for each query:
    more finds more of the true neighbours.  Each half has ``centroids`` of them, by default the
    fourth root of the number of vectors (16 at least), so cells grow both in number and in
    size.  They are fitted on at most ``sample_rows`` vectors; every vector is indexed.  Vectors of another length than
    most take no part.
    """
    spark = rows.sparkSession
    vectors = usable_vectors(rows)
    usual = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], result)
    vectors = vectors.where(F.size("embedding") == usual["n"])
    centroids = centroids or max(16, round(usual["count"] ** 0.25))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toPandas()
    points, half = _scaled(np.stack(sample["embedding"])), usual["n"] // 2
    books = _centroids(points[:, :half], centroids), _centroids(points[:, half:], centroids)

    def halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unit = _scaled(vectors)
        return _distances(unit[:, :half], books[0]), _distances(unit[:, half:], books[1])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix = np.stack(batch["embedding"])
                one, two = halves(matrix)
                yield pd.DataFrame({"cell": one.argmin(axis=1) * len(books[1]) + two.argmin(axis=1),
                                    "vec_id": batch["vec_id"], "vector": [v.tobytes() for v in matrix]})

    index = stored(vectors.mapInPandas(place, "cell int, vec_id long, vector binary"), "vector-index")
    counts = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for row in index.groupBy("cell").count().collect():  # one row per cell
        counts[row["cell"]] = row["count"]

    wanted = max(share * counts.sum(), k + 1)  # the query itself is one of them

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                one, two = halves(np.frombuffer(b"".join(batch["vector"]), np.float64).reshape(len(batch), -1))
                cells = [visited_cells(a, b, counts, wanted) for a, b in zip(one, two)]
                yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": batch["vector"], "cells": cells})

    queries = index.where(is_query)
    query_blocks = -(-queries.count() // BLOCK) or 1
    sizes = F.broadcast(spark.createDataFrame(  # one row per cell
        [(cell, -(-int(n) // BLOCK)) for cell, n in enumerate(counts) if n], "cell int, blocks int"))
    asked = (queries.select("vec_id", "vector").mapInPandas(visit, "vec_id long, vector binary, cells array<int>")
             .select("vec_id", "vector", F.explode("cells").alias("cell")).join(sizes, "cell")
             .select("cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("entry_block"),
                     F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("query_block"),
                     F.lit(True).alias("asks"), "vec_id", "vector"))
    entries = index.join(sizes, "cell").select(
        "cell", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("entry_block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
        F.lit(False).alias("asks"), "vec_id", "vector")
    meeting = ["cell", "entry_block", "query_block"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, meeting):
            asks = group["asks"].to_numpy()
            if asks.any() and not asks.all():
                yield _best(group[asks], group[~asks], k)

    found = asked.union(entries).repartition(*meeting).sortWithinPartitions(*meeting).mapInPandas(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every vector whose id is divisible by 50."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
