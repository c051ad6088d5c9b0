"""The largest inner products against a comparison of all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import metric_search

SCHEMA = "vec_id long, embedding array<float>, region int, vector string"


def _best(rows, k=5):
    """Query, rank, id and score by comparing every query with every row."""
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, *_ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for q in (i for i in whole if i % 50 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)
        yield from ((q, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1))


def _clustered(count, width=12, seed=3):
    """Vectors around a few centres, of different lengths, with copies and ties."""
    draw = np.random.default_rng(seed)
    centers = draw.normal(size=(6, width)) * 3
    points = centers[draw.integers(0, 6, count)] + draw.normal(size=(count, width)) * draw.choice([0.05, 0.5], (count, 1))
    points[::7] = points[0]
    return [(i, [float(x) for x in p], 1, "kept") for i, p in enumerate(points)]


@pytest.fixture()
def small_trees(monkeypatch):
    """Several trees to search, each with several levels of pages."""
    monkeypatch.setattr(metric_search, "TREE", 300)


def test_search_equals_a_comparison_of_all_pairs(spark, small_trees):
    rows = _clustered(900)
    rows += [(1000, None, 1, ""), (1001, [1.0, None], 1, ""), (1050, [float("nan")] * 12, 1, ""),
             (1051, [float("inf")] * 12, 1, ""), (1100, [], 1, ""), (1101, [9.0, 9.0], 1, ""), (None, [1.0] * 12, 1, ""),
             (1150, [0.0] * 12, 1, ""), rows[0], rows[7]]
    found = metric_search.largest_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(_best(rows))


def test_few_and_no_rows(spark):
    search = lambda rows: sorted(map(tuple, metric_search.largest_products(
        spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()))
    three = _clustered(3)
    assert search(three) == sorted(_best(three)) != []
    assert search([]) == search([(0, None, 1, "")]) == search(three[:1]) == []


def test_bounds_save_comparisons():
    """In well separated groups a search opens few pages and still finds the best."""
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(40, 1, 8)) * 4000 + draw.normal(size=(40, 100, 8)) * 20).reshape(-1, 8).astype(np.int64)
    norm2 = float((vectors * vectors).sum(axis=1).max())
    pages = metric_search.build_tree(np.arange(len(vectors)), vectors, norm2)
    tree = metric_search.open_tree(metric_search.pd.DataFrame(pages), 8)
    read = []

    class Counted(list):
        def __getitem__(self, number):
            read.append(number)
            return super().__getitem__(number)

    for q in range(0, len(vectors), 400):
        ids, scores = metric_search.search_tree(Counted(tree), q, vectors[q], norm2, 5)
        products = vectors @ vectors[q]
        products[q] = products.min() - 1
        assert scores.tolist() == sorted(products.tolist(), reverse=True)[:5]
    assert len(set(read)) < len(tree) and len(read) < 0.5 * len(tree) * 10
