"""Merkle manifest of a document table, with proofs made a partition of leaves at a time.

Every document is a leaf of its source's tree, in the order of ids, and the roots of the
sources, in the order of sources, are the leaves of a last tree, whose root stands for the whole
table.  Three consecutive nodes have one parent: the SHA-256 of their digests as lowercase hex.

A document is proved by the siblings on its way to the root.  Fetching them for each
document would read the upper nodes again and again.  Instead each partition of leaves works out
the least set of nodes it can't derive from its own leaves, fetches that set once, derives the
nodes in between and expands the proof of each of its documents from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import sorted_groups, stored
from orderlake.operators.ordering import global_row_number

FANOUT = 3
#: Levels that one task raises at once; the leaves below such a node form a partition.
LEVELS = 7
#: Number of the tree over the sources; the sources' own trees count from 0.
TOP = -1

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree long, size long, level int, position long, digest string"


def leaf_digest(text: Column | None = None) -> Column:
    """Digest of a document's fields, each as ``-`` when null and else as its length in
    bytes, a colon and its value; ``text`` takes the place of the column of that name."""
    parts = []
    for name in FIELDS:
        value = text if name == "text" and text is not None else F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def parent_digest(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def place_leaves(leaves: DataFrame) -> DataFrame:
    """Adds ``tree`` (number of the source, from 0), ``position`` in it, ``size`` (its leaves)
    and ``trees`` (number of sources) to leaves (source, doc_id, leaf, ...).

    Nulls come first in both orders; rows that repeat an id follow their digests."""
    others = [c for c in leaves.columns if c not in ("source", "doc_id")]
    numbered = stored(global_row_number(leaves, [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(),
                                                 *others], name="_number"), "manifest-leaves")
    sources = numbered.groupBy(F.col("source").alias("_source")).agg(
        F.min("_number").alias("_first"), F.count(F.lit(1)).alias("size"))
    sources = stored(global_row_number(sources, ["_first"], name="_place"), "manifest-sources")
    placed = numbered.join(sources, F.col("source").eqNullSafe(F.col("_source")))
    return placed.select(*leaves.columns, (F.col("_place") - 1).alias("tree"), "size",
                         (F.col("_number") - F.col("_first")).alias("position"), F.lit(sources.count()).alias("trees"))


def _raise(levels: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The next ``levels`` over each part of a level, up to the root at most."""
    for nodes in sorted_groups(batches, ["tree", "part"]):
        tree, size, level = (int(nodes[c].iloc[0]) for c in ("tree", "size", "level"))
        first, digests = int(nodes["position"].iloc[0]), nodes["digest"].tolist()
        for level in range(level + 1, level + levels + 1):
            if size == 1:
                break
            digests = [parent_digest(digests[i:i + FANOUT]) for i in range(0, len(digests), FANOUT)]
            first, size = first // FANOUT, -(-size // FANOUT)
            yield pd.DataFrame({"tree": tree, "size": size, "level": level, "digest": digests,
                                "position": range(first, first + len(digests))})


def _part(levels: int) -> Column:
    return F.floor(F.col("position") / FANOUT ** levels)


def grow(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, size, position, digest), leaves included:
    tree, size (nodes at that level), level (0 for leaves), position, digest.

    A shuffle raises every tree by ``levels``: with seven, a billion leaves take three."""
    level, nodes = 0, leaves.select("tree", "size", F.lit(0).alias("level"), "position", "digest")
    found = [nodes]
    while True:
        lower = nodes.where((F.col("level") == level) & (F.col("size") > 1)).withColumn("part", _part(levels))
        if lower.isEmpty():
            return reduce(DataFrame.unionByName, found)
        nodes = stored(lower.repartition("tree", "part").sortWithinPartitions("tree", "part", "position")
                       .mapInPandas(partial(_raise, levels), NODE), "manifest-nodes")
        found.append(nodes)
        level += levels


def climb(known: np.ndarray, tree: int, size: int, trees: int) -> Iterator[tuple]:
    """The levels with siblings between the leaves at the sorted positions ``known`` of a source's
    tree and the root: tree, level, positions known there, the place of each one's parent among
    those known a level higher, and the positions of all children of these parents."""
    for place, start, count in ((tree, 0, size), (TOP, tree, trees)):
        known, level = known + start, 0
        while count > 1:
            parents, up = np.unique(known // FANOUT, return_inverse=True)
            children = (parents[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            yield place, level, known, up, children[children < count]
            known, count, level = parents, -(-count // FANOUT), level + 1


def missing_nodes(known: np.ndarray, tree: int, size: int, trees: int) -> list[tuple[int, int, int]]:
    """The least nodes (tree, level, position) that give the root together with the leaves
    at ``known``."""
    return [(place, level, int(position)) for place, level, own, _, children in climb(known, tree, size, trees)
            for position in np.setdiff1d(children, own)]


def expand_proofs(leaves: pd.DataFrame, fetched: dict[tuple[int, int, int], str]) -> pd.DataFrame:
    """Proof and check of each leaf of one partition, sorted by position, from its missing nodes."""
    tree, size, trees = (int(leaves[c].iloc[0]) for c in ("tree", "size", "trees"))
    digests, subroot, levels = leaves["leaf"].tolist(), None, []
    for place, level, known, up, children in climb(leaves["position"].to_numpy(), tree, size, trees):
        if place == TOP and subroot is None:
            subroot = digests[0]
        own = dict(zip(known.tolist(), digests))
        nodes = {int(c): own.get(int(c)) or fetched[place, level, int(c)] for c in children}
        runs = [[c for c in range(k, k + FANOUT) if c in nodes] for k in np.unique(known // FANOUT) * FANOUT]
        digests = [parent_digest([nodes[c] for c in run]) for run in runs]
        levels.append((known.tolist(), up.tolist(), runs, nodes))

    above = [""]
    for known, up, runs, nodes in reversed(levels):
        above = ["".join(nodes[c] for c in runs[u] if c != k) + above[u] for k, u in zip(known, up)]

    def folded(place: int, digest: str) -> str:
        for known, up, runs, nodes in levels:
            own, place = known[place], up[place]
            digest = parent_digest([digest if c == own else nodes[c] for c in runs[place]])
        return digest

    result = leaves[["doc_id", "leaf"]].assign(
        subroot=subroot or digests[0], root=digests[0], proof_sha256=[parent_digest([a]) for a in above],
        folded_root=[folded(i, digest) for i, digest in enumerate(leaves["presented"])])
    return result.assign(verified=result["folded_root"] == result["root"])


def prove(leaves: DataFrame, nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Proves each of ``leaves`` (placed, with the digest ``presented`` for it) against the nodes of
    the manifest; any choice of a manifest's leaves will do.

    Returns doc_id, leaf, subroot, root, proof_sha256 (of the siblings' digests on the way to the
    root), folded_root (from the presented digest and these siblings) and verified.
    """
    parts = ["tree", "part"]
    placed = leaves.withColumn("part", _part(levels)).repartition(*parts).sortWithinPartitions(*parts, "position")

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, parts):
            tree, part, size, trees = (int(group[c].iloc[0]) for c in (*parts, "size", "trees"))
            wanted = missing_nodes(group["position"].to_numpy(), tree, size, trees)
            yield pd.DataFrame(wanted, columns=["at", "level", "position"], dtype="int64").assign(tree=tree, part=part)

    wanted = stored(placed.select(*parts, "size", "trees", "position").mapInPandas(
        ask, "at long, level int, position long, tree long, part long"), "manifest-wanted")
    lowest = wanted.where(F.col("at") != TOP).agg(F.min("level")).first()[0]
    asked = (F.col("tree") == TOP) | (F.col("level") >= F.lit(lowest))  # whole parts need no node below their own
    fetched = wanted.join(nodes.where(asked).select(
        F.col("tree").alias("at"), "level", "position", "digest"), ["at", "level", "position"])

    def expand(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty:
            return pd.DataFrame()
        keys = others[["at", "level", "position"]].itertuples(index=False, name=None)
        return expand_proofs(own.sort_values("position"), dict(zip(keys, others["digest"])))

    named = placed.withColumn("doc_id", F.col("doc_id").cast("string"))  # pandas would round ids beside a null
    return named.groupBy(*parts).cogroup(fetched.groupBy(*parts)).applyInPandas(
        expand, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, "
                "folded_root string, verified boolean").withColumn("doc_id", F.col("doc_id").cast("long"))


def build_manifest(leaves: DataFrame, levels: int = LEVELS) -> tuple[DataFrame, DataFrame]:
    """Places ``leaves`` (source, doc_id, leaf, ...) and grows all trees over them: the placed leaves,
    and the nodes of the sources' trees and of the tree ``TOP`` over their roots."""
    placed = stored(place_leaves(leaves), "manifest-placed")
    nodes = grow(placed.withColumnRenamed("leaf", "digest"), levels)
    roots = stored(nodes.where("size = 1").select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("position"),
                                                  "digest"), "manifest-roots")
    return placed, nodes.unionByName(grow(roots.withColumn("size", F.lit(roots.count())), levels))


def verify_documents(docs: DataFrame, received: str = "received", levels: int = LEVELS) -> DataFrame:
    """Builds the manifest of ``docs`` and checks against it each document with its text as
    received, which the column ``received`` holds.

    One row per document, as ``prove`` returns them; no document, no row.  Null fields differ from
    empty ones.  Rows that repeat an id are leaves of their own.
    """
    leaves = docs.select("source", F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("leaf"),
                         leaf_digest(F.col(received)).alias("presented"))
    return prove(*build_manifest(leaves, levels), levels)
