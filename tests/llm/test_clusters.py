"""Clusters against a plain k-means in Python integers, on made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from orderlake.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster int, block string"


def _expected(rows, count, rounds, length):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
            if i is not None and v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centers = [v for _, v in sorted(kept, key=lambda row: (digest(f"3:{row[0]}"), row[1]))[:count]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min(range(len(centers)), key=lambda c: (far(v, centers[c]), c)) for _, v in kept]
    for _ in range(rounds):
        own = assign()
        for c in range(len(centers)):
            if members := [v for (_, v), at in zip(kept, own) if at == c]:
                centers[c] = [sum(xs) // len(members) for xs in zip(*members)]
    own = assign()
    gaps = [far(v, centers[c]) for (_, v), c in zip(kept, own)]
    return sorted((i, c, gap, sum(g for g, o in zip(gaps, own) if o == c), sum(gaps),
                   digest(",".join(map(str, centers[c])))) for (i, _), c, gap in zip(kept, own, gaps))


def _rows(count, length, seed=5):
    pick = random.Random(seed)
    return [(i, [pick.choice([-1.0, 0.0, 2.0]) + pick.gauss(0, 0.5) for _ in range(length)], 1, "kept") for i in range(count)]


def test_clusters_equal_plain_k_means(spark):
    rows = _rows(300, 35)
    rows += [(400, None, 1, ""), (401, [1.0] * 34, 1, ""), (402, [None] * 35, 1, ""), (403, [float("nan")] * 35, 1, ""),
             (404, [float("-inf")] * 35, 1, ""), (None, [1.0] * 35, 1, ""), rows[0], rows[0], (405, rows[3][1], 1, "")]
    found = clusters.k_means(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters=6, rounds=4, length=35)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 6, 4, 35)


def test_few_copied_and_no_rows(spark):
    run = lambda rows: sorted(map(tuple, clusters.k_means(
        spark.createDataFrame(rows, SCHEMA), clusters=3, rounds=2, length=4).collect()))
    two = _rows(2, 4)
    copies = [(i, [0.5] * 4, 1, "") for i in range(9)]  # all but one cluster stay empty
    assert run(two) == _expected(two, 3, 2, 4)
    assert run(copies) == _expected(copies, 3, 2, 4)
    assert run([]) == run([(1, None, 1, "")]) == []
