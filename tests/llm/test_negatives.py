"""Hard negatives against comparing all rows, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from repopulse.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, leaf string, score int"  # clashing names on purpose


def plain(rows, anchors, positives=5, wanted=5):
    vectors = {i: (label, np.floor(256 * np.array(v, float)).astype(np.int64)) for i, label, v in rows}
    out = set()
    for a in anchors:
        label, own = vectors[a]
        scored = sorted((-int(own @ v), i, other == label) for i, (other, v) in vectors.items() if i != a)
        for score, p, _ in [s for s in scored if s[2]][:positives]:
            fits = [(n, i) for n, i, same in scored if not same and -80 * score <= -100 * n <= -100 * score][:wanted]
            out |= {(a, p, rank, i, -score, -n) for rank, (n, i) in enumerate(fits, 1)}
    return out


def clustered(n, seed=3):
    """Vectors of several lengths around a few centres, with copies."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 6))
    points = centres[rng.integers(0, 12, n)] * rng.uniform(0.5, 2, (n, 1)) + 0.1 * rng.normal(size=(n, 6))
    points[n // 2 : n // 2 + n // 10] = points[0]
    return [(i, int(label), p.astype(np.float32).tolist()) for i, (label, p) in enumerate(zip(rng.integers(0, 4, n), points))]


@pytest.mark.parametrize("leaf_rows", [4000, 40])
def test_negatives_equal_those_of_comparing_all(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(negatives, "LEAF_ROWS", leaf_rows)
    rows = clustered(900)
    odd = [(None, 1, [1.0] * 6), (901, None, [1.0] * 6), (902, 1, None), (903, 1, [1.0, None]), (904, 1, [float("nan")] * 6), (905, 1, [float("inf")] * 6)]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows + odd], SCHEMA).repartition(4)
    found = negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    expected = plain(rows, range(0, 900, 20))
    assert len(found) == len(expected) > 500 and {tuple(r) for r in found} == expected


def test_subtrees_outside_the_ring_are_left_out():
    vectors = np.array([v for *_, v in clustered(3000)], float)
    square = float((vectors**2).sum(axis=1).max())
    even = negatives._even(vectors, square)
    tree = negatives.SplitTree(even, 200_000)
    for node, place, _, distances in tree.file(even):
        tree.near[node][:, place], tree.far[node][:, place] = distances.min(axis=0), distances.max(axis=0)
    leaf, anchors = tree.leaf_of(even), np.column_stack([vectors[:50], np.zeros(50)])
    distances = negatives._distances(anchors, even)
    tenth = np.sort(distances, axis=1)[:, 10:11]
    reached = tree.reached(anchors, 0 * tenth, tenth, 1e-6)
    for i, leaves in enumerate(reached):
        assert set(leaf[distances[i] <= tenth[i]]) <= set(leaves.tolist())
    assert np.mean([len(leaves) for leaves in reached]) < 0.5 * tree.leaves


def test_short_vectors_repeated_ids_and_empty_tables(spark):
    rows = [(0, 1, [1.0, 0.5]), (0, 1, [1.0, 0.5]), (1, 1, [1.0]), (2, 2, [0.9, 0.0]), (3, 2, [])]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    found = negatives.hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 256 * 230)]
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert negatives.hard_negatives(table, F.col("vec_id") == 1).count() == 1
