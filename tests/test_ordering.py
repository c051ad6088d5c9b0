"""Distributed ordering helpers against brute-force results on small inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.operators import ordering
from orderlake.operators.ordering import (exact_quantiles, first_claims, flag_first,
                                          global_row_number,
                                          rank_with_running_total, value_versions)


def test_global_row_number_per_group(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), i * 3 + rng.randint(0, 2)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k long").repartition(5)
    got = {(r.g, r.k): r.row_number for r in global_row_number(df, ["k"], ["g"]).collect()}
    for g in "abc":
        keys = sorted(k for gg, k in rows if gg == g)
        assert [got[(g, k)] for k in keys] == list(range(1, len(keys) + 1))


def test_rank_and_running_total_with_ties(spark):
    values = [5, 3, 5, 1, 3, 3, 9, 0, 0, 5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    out = {r.id: (r.rank, r.running_total) for r in rank_with_running_total(df, "v").collect()}
    for i, v in enumerate(values):
        rank = 1 + sum(1 for w in values if w > v)
        running = sum(w for w in values if w >= v)
        assert out[i] == (rank, running)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 50, 301).tolist()
    b = [float(x) for x in rng.normal(size=10)]
    rows = [(x, b[i] if i < len(b) else None) for i, x in enumerate(a)]
    df = spark.createDataFrame(rows, "a long, b double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r.column_name, r.p): r.q for r in exact_quantiles(df, ["a", "b"], probs).collect()}
    for p in probs:
        assert abs(got[("a", p)] - float(np.quantile(a, p))) < 1e-9
        assert abs(got[("b", p)] - float(np.quantile(b, p))) < 1e-9


def _sequential_claims(items):
    """items: list of (item, order, keys) -> accepted ids, taken one by one."""
    held, accepted = set(), []
    for item, _, keys in sorted(items, key=lambda x: (x[1], x[0])):
        if not held.intersection(keys):
            held.update(keys)
            accepted.append(item)
    return set(accepted)


def test_first_claims_equals_one_by_one(spark):
    rng = random.Random(11)
    items = []
    for i in range(400):
        keys = {f"id{rng.randint(0, 120)}", f"em{rng.randint(0, 150)}"}
        items.append((i, rng.randint(0, 1000), keys))
    claims = spark.createDataFrame([(i, o, k) for i, o, ks in items for k in ks],
                                   "item long, ord long, key string")
    got = {r.item for r in first_claims(claims, "item", ["ord"], "key").collect()}
    assert got == _sequential_claims(items)


def test_global_row_number_survives_one_partition(spark):
    df = spark.range(0, 50).withColumn("k", F.col("id") * 2)
    out = global_row_number(df.coalesce(1), ["k"]).orderBy("k").collect()
    assert [r.row_number for r in out] == list(range(1, 51))


def test_number_by_position_across_buckets(spark):
    from orderlake.operators.ordering import number_by_position
    rng = random.Random(5)
    rows = [(rng.choice(["f1", "f2", "f3"]), p) for p in rng.sample(range(10_000), 700)]
    df = spark.createDataFrame(rows, "f string, pos long").repartition(6)
    got = {(r.f, r.pos): r.n for r in number_by_position(df, "pos", ["f"], "n", 97).collect()}
    for f in ("f1", "f2", "f3"):
        ps = sorted(p for ff, p in rows if ff == f)
        assert [got[(f, p)] for p in ps] == list(range(1, len(ps) + 1))


def test_flag_first_marks_one_row_per_group(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["x", "y", None]), rng.randint(0, 5), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t long, id long").repartition(3)
    got = {r.id: r.first for r in flag_first(df, ["g"], ["t", "id"], "first").collect()}
    assert len(got) == len(rows)
    for g in ["x", "y", None]:
        mine = [r for r in rows if r[0] == g]
        if mine:
            best = min(mine, key=lambda r: (r[1], r[2]))
            assert [r[2] for r in mine if got[r[2]]] == [best[2]]


def test_value_versions_equal_a_sequential_scan(spark):
    rng = random.Random(17)
    # A hot group split into many spans, runs of equal values, null
    # values (equal to each other) and a one-row group.
    rows = [("hot", i, rng.choice([None, "a", "a", "b"])) for i in range(700)]
    rows += [("b", i * 3, rng.choice(["x", "y"])) for i in range(30)] + [("solo", 1, "z")]
    df = spark.createDataFrame(rows, "g string, k long, v string").repartition(5)
    out = value_versions(df, ["g"], ["k"], "v", "k", "until", span=F.floor(F.col("k") / 50))
    got = sorted(((r.g, r.k, r.v, r.until) for r in out.collect()), key=str)
    want = []
    for g in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
        opened = [r for i, r in enumerate(mine) if i == 0 or r[2] != mine[i - 1][2]]
        for j, (_, k, v) in enumerate(opened):
            want.append((g, k, v, opened[j + 1][1] if j + 1 < len(opened) else None))
    assert got == sorted(want, key=str)


def test_quantiles_are_selected_in_narrowing_brackets(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MOST_SORTED", 40)
    monkeypatch.setattr(ordering, "QUANTILE_ACCURACY", 100)
    rng = np.random.default_rng(8)
    wide, tied = rng.normal(size=5000), rng.choice([1.0, 2.0, 3.0], 5000, p=[0.2, 0.6, 0.2])
    rows = [(float(a), float(b), None) for a, b in zip(wide, tied)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(3)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    found = {(r.column_name, r.p): r.q for r in exact_quantiles(df, ["a", "b", "c"], probs).collect()}
    expected = {(name, p): float(np.quantile(data, p)) for name, data in (("a", wide), ("b", tied)) for p in probs}
    assert found == pytest.approx(expected, abs=1e-9)
