"""Exact k-means over integer vectors, sharded by dimension.

Vectors are cut into slices of a few components, and the slices of many vectors at a time form
the blocks that tasks work on.  In every round a task adds up the squared distances of its block
to its slice of the centroids.  The distances of all slices are summed by key, which gives the
nearest centroid of every vector, and each slice's sums over its clusters update that slice of the
centroids.  Only distances and assignments move between tasks, the vectors stay where they are,
and no task needs a whole vector or a whole centroid, so vectors may be very wide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from operator import add

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.config import shuffle_partitions
from orderlake.llm.storage import stored
from orderlake.sources.tables import read_table

#: Vectors of a block, and components of a slice.
ROWS, WIDTH = 4096, 16
#: Components of at most this size keep every squared distance within a long.
LARGEST = 2 ** 27


def scaled_vectors(rows: DataFrame, scale: int, length: int) -> DataFrame:
    """vec_id and vector (components times ``scale``, rounded down) of the rows with an id and exactly
    ``length`` components, none null or non-finite.  Rows with a component beyond 2^27 after scaling are
    left out too, since their squared distances may not fit a long."""
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") == length) & fits).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest digests, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([row["vector"] for row in vectors.orderBy(digest, "vector").limit(clusters).collect()], np.int64)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of vectors, each cut into slices."""
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            rows = batch.iloc[start:start + ROWS]
            matrix = np.stack(rows["vector"]).astype(np.int64)
            slices = [np.ascontiguousarray(matrix[:, i:i + WIDTH]).tobytes() for i in range(0, matrix.shape[1], WIDTH)]
            yield pd.DataFrame({"block": [number], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "slices": [slices]})
            number += 1


def slice_distances(part: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of one slice of vectors to that slice of the centroids, a column for each."""
    return np.stack([((part - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def slice_sums(part: np.ndarray, nearest: np.ndarray, clusters: int) -> np.ndarray:
    """Sums of one slice of vectors over each cluster, with the number of vectors as last column."""
    sums = np.zeros((clusters, part.shape[1] + 1), np.int64)
    np.add.at(sums, nearest, np.column_stack([part, np.ones(len(part), np.int64)]))
    return sums


def moved(centroids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """A slice of the centroids at the mean of their vectors, rounded down; empty clusters stay."""
    return np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)


def _assigned(slices: RDD, centroids: dict[int, np.ndarray], partitions: int) -> RDD:
    """For each block its vectors' squared distances to all centroids."""
    return slices.map(lambda item: (item[0][0], slice_distances(item[1], centroids[item[0][1]]))).reduceByKey(
        add, partitions)


def k_means(rows: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, length: int = 64,
            seed: int = 3) -> DataFrame:
    """Clusters ``rows`` (vec_id, embedding) in so many rounds and assigns them once more.

    Returns for each usable row vec_id, cluster, distance (squared, to its centroid), cluster_inertia and inertia
    (distance summed over its cluster and over all) and centroid_sha256.  Ties go to the smaller
    cluster.  Rows that repeat an id or a vector all count.  With fewer rows than clusters every row
    starts one; without usable rows there is no result.
    """
    spark = rows.sparkSession
    vectors = scaled_vectors(rows, scale, length)
    start = first_centroids(vectors, clusters, seed)
    if not len(start):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centroids = {i: start[:, i * WIDTH:(i + 1) * WIDTH] for i in range(-(-length // WIDTH))}
    blocks = stored(vectors.mapInPandas(_blocks, "block long, ids binary, slices array<binary>"), "vector-blocks")
    partitions = shuffle_partitions(spark)
    slices = blocks.select("block", "slices").rdd.flatMap(lambda row: [
        ((row[0], i), np.frombuffer(part, np.int64).reshape(len(part) // 8 // centroids[i].shape[1], -1))
        for i, part in enumerate(row[1])]).partitionBy(partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(rounds):
            nearest = _assigned(slices, centroids, partitions).flatMap(lambda item, count=len(centroids): [
                ((item[0], i), item[1].argmin(axis=1)) for i in range(count)]).partitionBy(partitions)
            # Both sides are dealt alike, so the slices don't move.
            sums = slices.join(nearest, partitions).map(
                lambda item: (item[0][1], slice_sums(*item[1], len(start)))).reduceByKey(add)
            centroids = sums.map(lambda item, old=centroids: (item[0], moved(old[item[0]], item[1]))).collectAsMap()
        final = stored(spark.createDataFrame(
            _assigned(slices, centroids, partitions).map(lambda item: (
                item[0], item[1].argmin(axis=1).tobytes(), item[1].min(axis=1).tobytes())),
            "block long, clusters binary, distances binary"), "vector-clusters")
    finally:
        slices.unpersist()

    def rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for columns in zip(*(batch[c] for c in ("ids", "clusters", "distances"))):
                yield pd.DataFrame(dict(zip(("vec_id", "cluster", "distance"),
                                            (np.frombuffer(c, np.int64) for c in columns))))

    assigned = stored(blocks.select("block", "ids").join(final, "block").select("ids", "clusters", "distances")
                      .mapInPandas(rows_of, "vec_id long, cluster int, distance long"), "clustered-vectors")
    whole = np.hstack([centroids[i] for i in range(len(centroids))])
    digests = spark.createDataFrame([(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
                                     for k, c in enumerate(whole.tolist())], "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return assigned.join(F.broadcast(inertia.join(digests, "cluster")), "cluster").select(  # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector of 64 components with one of eight clusters."""
    return k_means(read_table(spark, folder, "embeddings"))
