"""Hard negatives against a search over all pairs, for several block sizes and odd rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from toponym.llm import hard_negatives


def plain_search(rows):
    """rows: id -> (label, whole-number vector)."""
    out = set()
    for anchor in (i for i in rows if i % 10 == 0):
        label, vector = rows[anchor]
        near = [(-sum(a * b for a, b in zip(vector, v)), i, x) for i, (x, v) in rows.items() if len(v) == len(vector)]
        same = sorted((s, i) for s, i, x in near if x == label and i != anchor)[:5]
        for score, positive in same:
            fits = sorted((s, i) for s, i, x in near if x != label and 30 * -score <= 100 * -s <= 90 * -score)[:10]
            out |= {(anchor, positive, k, i, -score, -s) for k, (s, i) in enumerate(fits, 1)}
    return out


def made_rows():
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.7) for c in centres[i % 4]], rng.choice([i % 4, 0])) for i in range(300)]
    rows += [(i, [0.5, 0.25, 0.0, -0.5, 1.0, 0.125] * 2, i % 3) for i in range(300, 420)]  # one vector many times
    rows += [(i, [0.0] * 12, i % 2) for i in range(420, 440)]
    rows += [(i, [40_000.0 * x for x in centres[i % 4]], i % 2) for i in range(440, 460)]  # scores beyond a float's whole numbers
    rows += [(i, [1.0, 0.5], i % 2) for i in range(460, 475)]  # shorter vectors
    return rows


@pytest.mark.parametrize(("block_rows", "block_anchors"), [(16_384, 4_096), (50, 7)])
def test_equals_all_pairs(spark, monkeypatch, block_rows, block_anchors):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block_anchors)
    monkeypatch.setattr(hard_negatives, "_FIRST_DEPTH", 4)
    good = made_rows()
    expected = plain_search({i: (x, [math.floor(256 * c) for c in v]) for i, v, x in good})
    odd = [(10, good[10][1], good[10][2]), (900, None, 1), (910, [], 1), (920, [1.0, None], 1), (930, [math.nan] * 12, 1), (940, [math.inf] * 12, 0), (950, [1e30] * 12, 0), (960, [1.0] * 12, None), (None, [1.0] * 12, 1)]
    rows = spark.createDataFrame([(*r, "x") for r in good + odd], "vec_id long, embedding array<double>, label int, score string")
    result = hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()
    assert len(result) == len(expected) and {tuple(r) for r in result} == expected


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).collect() == []
    single = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(single, F.lit(True)).collect() == []


def test_reading_stops_early():
    """With few dimensions and a close row at the top, most of a block stays unread."""
    import numpy as np

    vectors = np.random.default_rng(2).normal(0, 50, (20_000, 2)).round()
    lists = hard_negatives._SortedLists(vectors)
    read = []
    lists.vectors = type("Counted", (), {"__getitem__": lambda _, at: read.append(len(at)) or vectors[at], "__len__": lambda _: len(vectors), "dtype": vectors.dtype})()
    (at, scores), = lists.best(np.array([3.0, -4.0]), np.ones(len(vectors), bool), [(-(1 << 62), 1 << 62)], 5)
    assert sorted(scores) == sorted(vectors @ [3.0, -4.0])[-5:]
    assert sum(read) < 5_000
