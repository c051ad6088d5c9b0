"""The Merkle manifest against a plain recomputation of every tree, on made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from orderlake.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, tree string, part int"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    values = [*row[:4], text]
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(level):
    """Root, and for each leaf the siblings on the way up with the place among them."""
    paths = [[] for _ in level]
    at = list(range(len(level)))
    while len(level) > 1:
        for leaf, place in enumerate(at):
            run = place // 3 * 3
            paths[leaf].append((place - run, [d for i, d in enumerate(level[run:run + 3]) if i != place - run]))
            at[leaf] = place // 3
        level = [_digest(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], paths


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    kept = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r, r[4])))
            for s in sources}
    trees = {s: _tree([_leaf(r, r[4]) for r in kept[s]]) for s in sources}
    root, upper = _tree([trees[s][0] for s in sources])
    out = []
    for number, s in enumerate(sources):
        for row, path in zip(kept[s], trees[s][1]):
            path = path + upper[number]
            folded = _leaf(row, row[5])
            for place, others in path:
                folded = _digest(*others[:place], folded, *others[place:])
            out.append((row[0], _leaf(row, row[4]), trees[s][0], root, _digest(*(d for _, run in path for d in run)),
                        folded, folded == root))
    return out


def _rows(counts, seed=1):
    """Documents of made-up sources with so many rows each; every fifth lost its line breaks."""
    pick, rows = random.Random(seed), []
    for source, count in counts.items():
        for _ in range(count):
            text = pick.choice([None, "", "a\nb", "é漢\n😀", "line\n" * 20, "plain"]) if count > 1 else "x\ny"
            lost = text if text is None or len(rows) % 5 else text.replace("\n", "")
            rows.append((len(rows) * 7 % 10_007, source, pick.choice([None, "en"]), len(text or ""), text, lost, "t", 1))
    pick.shuffle(rows)
    return rows


#: Parts of nine leaves, so that few rows need several of them and several shuffles.
LEVELS = 2


@pytest.mark.parametrize("counts", [{"a": 1}, {"a": 4}, {None: 3, "": 1, "B": 100, "a": 28, "é": 2, "z": 27}])
def test_proofs_equal_a_plain_recomputation(spark, counts):
    rows = _rows(counts)
    got = manifest.verify_documents(spark.createDataFrame(rows, SCHEMA), levels=LEVELS).collect()
    assert sorted(map(tuple, got)) == sorted(_expected(rows))
    assert {r.verified for r in got if r.doc_id in {x[0] for x in rows if x[4] == x[5]}} <= {True}


def test_missing_and_repeated_ids(spark):
    rows = _rows({"a": 30, None: 12})
    rows += [(None, "a", None, None, None, None, "t", 1), (None, "a", None, None, "x", "y", "t", 1), rows[0], rows[0],
             (2 ** 60 + 1, "a", "en", 1, "x", "x", "t", 1)]
    got = manifest.verify_documents(spark.createDataFrame(rows, SCHEMA), levels=LEVELS).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=key) == sorted(_expected(rows), key=key)


def test_no_documents(spark):
    assert manifest.verify_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_choice_of_leaves_is_proved_from_the_least_nodes(spark):
    rows = _rows({"a": 100, "b": 5, "c": 40})
    placed, nodes = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).select(
        "source", "doc_id", manifest.leaf_digest().alias("leaf"), manifest.leaf_digest().alias("presented")), LEVELS)
    got = manifest.prove(placed.where("doc_id % 3 = 0"), nodes, LEVELS).collect()
    whole = {(r[0], r[4]) for r in _expected(rows)}
    assert {(r.doc_id, r.proof_sha256) for r in got} == {x for x in whole if x[0] % 3 == 0}
    assert all(r.verified for r in got)
    # Leaves 0 to 2 of nine give their parent, so only its two siblings are missing.
    assert manifest.missing_nodes(np.arange(3), 0, 9, 1) == [(0, 1, 1), (0, 1, 2)]
    assert manifest.missing_nodes(np.array([0, 8]), 0, 9, 2) == [(0, 0, 1), (0, 0, 2), (0, 0, 6), (0, 0, 7), (0, 1, 1),
                                                                 (manifest.TOP, 0, 1)]
