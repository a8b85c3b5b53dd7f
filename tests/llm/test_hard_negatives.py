"""Hard negatives against scoring every row with every anchor."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, score string, id string"


def by_scoring_all(rows, percent=(50, 95)):
    rows = {i: (label, np.floor(256 * np.array(v, dtype=np.float32).astype(np.float64)).astype(np.int64)) for i, label, v in rows}
    out = []
    for anchor, (label, vector) in rows.items():
        if anchor % 50:
            continue
        scores = {i: int(v @ vector) for i, (_, v) in rows.items() if i != anchor}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if rows[i][0] == label][:5]:
            wanted = [i for i in ranked if rows[i][0] != label and percent[0] * scores[p] <= 100 * scores[i] <= percent[1] * scores[p]]
            out += [(anchor, p, n + 1, i, scores[p], scores[i]) for n, i in enumerate(wanted[:3])]
    return sorted(out)


def _found(spark, rows):
    vectors = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    return sorted(map(tuple, hn.hard_negatives(vectors, F.col("vec_id") % 50 == 0).collect()))


@pytest.mark.parametrize("spread", [0.15, 1.0])
def test_equals_scoring_all(spark, monkeypatch, spread):
    monkeypatch.setattr(hn, "GROUP_ROWS", 300)
    monkeypatch.setattr(hn, "GROUP_ANCHORS", 7)
    rng = np.random.default_rng(6)
    centers = rng.normal(size=(4, 8))
    rows = [(i, int(rng.integers(3)), (centers[i % 4] + spread * rng.normal(size=8)).round(2).tolist()) for i in range(1000)]
    expected = by_scoring_all(rows)
    assert len(expected) > 100 and _found(spark, rows) == expected


def test_near_points_spare_scores():
    rng = np.random.default_rng(7)
    centers = 100 * rng.normal(size=(20, 16))
    anchors, candidates = (np.floor(np.repeat(centers, n, axis=0) + rng.normal(size=(20 * n, 16))) for n in (5, 50))
    scored = 0
    for anchor, chosen, scores in hn.tree_scores(anchors, candidates, lambda _, low, high: high >= np.partition(low, -10)[-10]):
        exact = candidates @ anchors[anchor]
        assert (exact[chosen] == scores).all() and set(np.flatnonzero(exact > np.sort(exact)[-10])) <= set(chosen)
        scored += len(chosen)
    assert scored < 0.5 * len(anchors) * len(candidates)


def test_odd_rows(spark):
    good = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.75, 9.0]), (3, 2, [0.75, -1.0]), (4, 2, [0.5]), (5, 3, [0.25, 0.0]), (6, 3, []), (50, 9, [-1.0, 0.0])]
    odd = [(7, None, [0.9, 0.0]), (8, 2, None), (9, 2, [0.9, None]), (10, 2, [0.9, math.nan]), (11, 2, [math.inf, 0.9]), (None, 2, [0.9, 0.9]), (12, 2, [3e38, 0.0])]
    expected = [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 3, 65536, 49152), (0, 1, 3, 4, 65536, 32768)]
    assert _found(spark, good + odd + good[:3]) == expected
    assert _found(spark, []) == [] and _found(spark, odd) == [] and _found(spark, good[1:4]) == []


def test_long_vectors_are_scored_exactly(spark):
    rows = [(0, 1, [1e5, 1.0]), (1, 1, [1e5, 3.0]), (2, 2, [8e4, 5.0]), (3, 2, [8e4, 5.004])]
    assert _found(spark, rows) == by_scoring_all(rows) != []
