"""Exact search for the largest inner products with M-trees.

An M-tree keeps entries in pages.  Every page has a routing vector, a covering radius, which
no entry below it exceeds, and its distance to the parent's routing vector.  A search opens
pages in order of the least distance that their entries can have, taken from a heap, and ends when
that exceeds the distance of the last result.  By the triangle inequality the stored distances
rule out most of what is left before any distance to it is computed.

The largest inner products are the nearest neighbours once every vector gets one more
component that brings all of them to the same length, while a query gets a zero there.

Vectors are dealt to regions around a bounded number of centres, and each region to trees of
bounded size.  A query first searches one tree near it, which gives a distance that its results
can't exceed, and then only the trees of regions within that distance.  Queries meet trees in
blocks of bounded size, so neither a crowded region nor a large query set ends up in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import stored
from orderlake.sources.tables import read_table

#: Entries of a tree (about), entries of a page, pages below a page, queries of a block.
TREE, PAGE, FANOUT, QUERIES = 16_384, 256, 16, 1024
#: Components of at most this size keep every inner product within a long.
LARGEST = 2 ** 28

PAGES = ("region int, tree int, page int, parent int, router binary, radius double, to_parent double, "
         "ids binary, vectors binary, to_router binary")


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id and vector (each component times ``scale``, rounded down) of the rows with an id and a
    vector without nulls and non-finite numbers.  Vectors with a component beyond 2^28 after
    scaling are left out too, since their products may not fit a long."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fits)
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"))


def levelled(vectors: np.ndarray, norm2: float) -> np.ndarray:
    """Vectors as doubles with the component that brings them to the squared length ``norm2``."""
    wide = vectors.astype(np.float64)
    rest = np.sqrt(np.maximum(norm2 - (wide * wide).sum(axis=1), 0))
    return np.hstack([wide, rest[:, None]])


def distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    gap = points - center
    return np.sqrt((gap * gap).sum(axis=-1))


def _centers(points: np.ndarray, count: int) -> np.ndarray:
    """Points far from each other: each next one is the farthest from those before it."""
    chosen, gap = [0], distances(points, points[0])
    while len(chosen) < count and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(points, points[chosen[-1]]))
    return points[chosen]


def _nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.stack([distances(points, c) for c in centers]).argmin(axis=0)


def build_tree(ids: np.ndarray, vectors: np.ndarray, norm2: float) -> list[dict]:
    """Pages of a tree over at least one vector, the root first.  A page holds either entries, sorted by
    their distance to its routing vector, or other pages."""
    points, pages = levelled(vectors, norm2), []

    def add(members: np.ndarray, parent: int, above: np.ndarray | None) -> None:
        own = points[members]
        router = own[distances(own, own.mean(axis=0)).argmin()]
        gaps = distances(own, router)
        page = {"page": len(pages), "parent": parent, "router": router.tobytes(), "radius": float(gaps.max()),
                "to_parent": 0.0 if above is None else float(distances(router, above)),
                "ids": b"", "vectors": b"", "to_router": b""}
        pages.append(page)
        if len(members) <= PAGE:
            order = gaps.argsort(kind="stable")
            page |= {"ids": ids[members[order]].tobytes(), "vectors": vectors[members[order]].tobytes(),
                     "to_router": gaps[order].tobytes()}
            return
        child = _nearest_center(own, _centers(own, FANOUT))
        if child.max() == 0:  # copies of one vector
            child = np.arange(len(members)) * FANOUT // len(members)
        for c in np.unique(child):
            add(members[child == c], page["page"], router)

    add(np.arange(len(ids)), -1, None)
    return pages


class Page(NamedTuple):
    router: np.ndarray
    radius: float
    children: list[int]
    routers: np.ndarray
    radii: np.ndarray
    to_parent: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    to_router: np.ndarray


def open_tree(pages: pd.DataFrame, length: int) -> list[Page]:
    """The pages of one tree as arrays, by page number."""
    rows = pages.sort_values("page").to_dict("records")
    below = {row["page"]: [] for row in rows}
    for row in rows[1:]:
        below[row["parent"]].append(row["page"])
    routers = np.frombuffer(b"".join(row["router"] for row in rows)).reshape(len(rows), length + 1)
    radii, gaps = (np.array([row[c] for row in rows]) for c in ("radius", "to_parent"))
    return [Page(routers[i], radii[i], below[i], routers[below[i]], radii[below[i]], gaps[below[i]],
                 np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.int64).reshape(-1, length),
                 np.frombuffer(row["to_router"])) for i, row in enumerate(rows)]


def search_tree(tree: list[Page], own: int, query: np.ndarray, norm2: float, k: int,
                least: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``k`` best entries for a query, best first, without its ``own`` id
    and without products below ``least``."""
    point = np.append(query.astype(np.float64), 0.0)
    reach = norm2 + float(point @ point)  # squared distance = reach - 2 * inner product
    slack = 1e-6 * (1 + np.sqrt(reach))  # covers rounding of distances, so no tie is lost
    limit = np.sqrt(max(reach - 2 * least, 0)) + slack
    best, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    start = float(distances(tree[0].router, point))
    heap = [(start - tree[0].radius, 0, start)]
    while heap and heap[0][0] <= limit:
        _, number, gap = heapq.heappop(heap)
        page = tree[number]
        if page.children:
            near = np.flatnonzero(np.abs(gap - page.to_parent) - page.radii <= limit)
            gaps = distances(page.routers[near], point)
            for i, child_gap in zip(near.tolist(), gaps.tolist()):
                if child_gap - page.radii[i] <= limit:
                    heapq.heappush(heap, (child_gap - page.radii[i], page.children[i], child_gap))
            continue
        first, last = np.searchsorted(page.to_router, [gap - limit, gap + limit])
        ids, products = page.ids[first:last], page.vectors[first:last] @ query
        good = (ids != own) & (products >= (scores[-1] if len(best) == k else least))
        if good.any():
            best, scores = np.append(best, ids[good]), np.append(scores, products[good])
            order = np.lexsort((best, -scores))[:k]
            best, scores = best[order], scores[order]
            if len(best) == k:
                limit = np.sqrt(max(reach - 2 * float(scores[-1]), 0)) + slack
    return best, scores


def largest_products(rows: DataFrame, is_query, k: int = 5, scale: int = 256, regions: int = 256,
                     sample_rows: int = 10_000) -> DataFrame:
    """The ``k`` largest inner products of each row that ``is_query`` selects with the other ``rows``
    (vec_id, embedding), over components times ``scale``, rounded down.

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.  The result is exact;
    ``regions`` and the ``sample_rows`` on which their centres are chosen only set the work.
    A vector shorter than others counts as if it ended in zeros.  Identical rows count once;
    an id that repeats with another vector is a candidate with each, and as a query gets the best
    of all.  Without usable rows there is no result.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, scale)
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    count, length, norm2 = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(squares)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector"))
    vectors = vectors.withColumn("vector", F.concat("vector", zeros))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()
    centers = _centers(levelled(np.stack(sample["vector"]), norm2), min(regions, -(-count // TREE)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix = np.stack(batch["vector"])
                points = levelled(matrix, norm2)
                region = _nearest_center(points, centers)
                yield pd.DataFrame({"region": region, "gap": distances(points, centers[region]),
                                    "vec_id": batch["vec_id"], "vector": [v.tobytes() for v in matrix]})

    placed = stored(vectors.mapInPandas(place, "region int, gap double, vec_id long, vector binary"), "metric-entries")
    found = placed.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.max("gap").alias("radius")).collect()
    areas = [(r["region"], -(-r["n"] // TREE), r["radius"]) for r in found]  # at most ``regions`` rows

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["vec_id", "vector"])
        matrix = np.frombuffer(b"".join(rows["vector"]), np.int64).reshape(len(rows), length)
        return pd.DataFrame(build_tree(rows["vec_id"].to_numpy(), matrix, norm2)).assign(region=key[0], tree=key[1])

    dealt = F.broadcast(spark.createDataFrame(areas, "region int, trees long, radius double"))
    pages = stored(placed.join(dealt, "region")
                   .withColumn("tree", F.pmod(F.xxhash64("vec_id"), "trees").cast("int"))
                   .select("region", "tree", "vec_id", "vector")
                   .groupBy("region", "tree").applyInPandas(build, PAGES), "metric-pages")

    queries = stored(placed.where(is_query).select("vec_id", "vector").distinct(), "metric-queries")
    blocks = -(-queries.count() // QUERIES) or 1

    def visit(near: bool, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The trees each query searches: one near it, or all that can hold a result."""
        for batch in batches:
            visits = []
            for own, vector, least in zip(batch["vec_id"], batch["vector"], batch["least"]):
                point = np.append(np.frombuffer(vector, np.int64).astype(np.float64), 0.0)
                gaps, reach = distances(centers, point), norm2 + float(point @ point)
                limit = np.sqrt(max(reach - 2 * least, 0)) + 1e-6 * (1 + np.sqrt(reach))
                if near:
                    region, trees, _ = min(areas, key=lambda area: gaps[area[0]])
                    visits.append((own, vector, least, region, own % trees))
                else:
                    visits += [(own, vector, least, region, tree) for region, trees, radius in areas
                               if gaps[region] - radius <= limit for tree in range(trees)]
            yield pd.DataFrame(visits, columns=["vec_id", "vector", "least", "region", "tree"])

    def search(pages: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        results = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(pages) and len(asks):
            tree = open_tree(pages, length)
            for own, vector, least in zip(asks["vec_id"], asks["vector"], asks["least"]):
                ids, scores = search_tree(tree, own, np.frombuffer(vector, np.int64), norm2, k, least)
                results.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(results)

    def searched(asks: DataFrame, near: bool) -> DataFrame:
        keys = ["region", "tree", "block"]
        asks = asks.mapInPandas(partial(visit, near), "vec_id long, vector binary, least double, region int, tree int"
                                ).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        copies = pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return copies.groupBy(*keys).cogroup(asks.groupBy(*keys)).applyInPandas(
            search, "query_id long, vec_id long, score long")

    first = searched(queries.withColumn("least", F.lit(float("-inf"))), near=True)
    bounds = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(
        F.count(F.lit(1)) == k, F.min("score").cast("double")).alias("least"))
    asks = queries.join(bounds, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return searched(asks, near=False).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every vector whose id is divisible by 50."""
    return largest_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
