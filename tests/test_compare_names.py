"""All pairs of two lists of names are compared at once, with the plain distance's results."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tests.model import levenshtein
from toponym.operators import compare_names, similarity
from toponym.operators.compare_names import close_pairs
from toponym.operators.half_index import HalfIndex


def _names(seed: int) -> list[str]:
    rng = random.Random(seed)
    letters = "abAB -éя𝒳"
    return sorted({"".join(rng.choices(letters, k=rng.choice((0, 1, 3, 6, 9, 12, 63, 64)))) for _ in range(150)} | {"aaaaaaaab", "baaaaaaaa"})


def test_all_close_pairs_with_their_edits():
    left, right = _names(1), _names(2)
    for share in (0.25, 0.45, 1.0):
        budget = {a: int(len(a) * share) for a in left}
        a = pa.table({"a": left, "len_a": [len(x) for x in left], "k": list(budget.values())})
        b = pa.table({"b": right, "len_b": [len(x) for x in right]})
        got = {(left[x], right[y], int(edits)) for x, y, edits in zip(*close_pairs(a, b, 1)) if left[x]}
        want = {(x, y, levenshtein(x, y)) for x in left for y in right if x}
        assert got == {(x, y, d) for x, y, d in want if 1 <= d <= budget[x]}


def test_names_longer_than_a_word_and_empty_ones(spark):
    long = "Abc " * 40
    left = spark.createDataFrame([("X", long), ("X", ""), ("X", "b"), (None, "b"), ("Y", "b")], "blk string, a string")
    right = spark.createDataFrame([("X", long + "d"), ("X", "b"), ("X", None), ("Z", "b")], "blk string, b string")
    pairs = similarity.similar_pairs(left, right, lambda n: similarity.F.lit(1), min_edits=0)
    assert {tuple(r) for r in pairs.collect()} == {("X", long, long + "d", 160, 1), ("X", "", "b", 0, 1), ("X", "b", "b", 1, 0)}


def test_the_index_loses_no_pair_of_few_edits(monkeypatch):
    monkeypatch.setattr(compare_names, "INDEXED_NAMES", 1)
    left, right = _names(3), _names(4)
    a = pa.table({"a": left, "len_a": [len(x) for x in left], "k": [min(3, len(x) // 2) for x in left]})
    b = pa.table({"b": right, "len_b": [len(x) for x in right]})
    edits = {(x, y): levenshtein(x, y) for x in left for y in right if x}
    want = {(x, y, d) for (x, y), d in edits.items() if 1 <= d <= min(3, len(x) // 2)}
    got = [(left[x], right[y], int(d)) for x, y, d in zip(*close_pairs(a, b, 1)) if left[x]]
    assert len(got) == len(want) and set(got) == want
    fewest = {x: min(d for z, _, d in want if z == x) for x, _, _ in want}
    closest = {(left[x], right[y], int(d)) for x, y, d in zip(*close_pairs(a, b, 1, only_closest=True)) if left[x]}
    assert closest == {(x, y, d) for x, y, d in want if d == fewest[x]}


def test_few_names_are_measured_when_few_edits_are_allowed():
    rng = np.random.default_rng(5)
    points = rng.integers(0, 20, (2000, 12)).astype(np.uint32)
    counts = np.stack([np.bincount(x, minlength=64) for x in points])
    index = HalfIndex(points.ravel(), np.arange(2000) * 12, np.full(2000, 12), counts)
    typed = points[:500].copy()
    typed[:, [1, 4, 9]] = 30
    pairs = [pair for x, y in index.candidates(typed, counts[:500], 3) for pair in zip(x, y)]
    assert {(i, i) for i in range(500)} <= set(pairs)
    assert len(pairs) < 600


def test_names_are_laid_out_once_and_rare_characters_lose_no_pair(monkeypatch):
    laid_out, weights = [], compare_names._weights
    monkeypatch.setattr(compare_names, "_weights", lambda *args: laid_out.append(args) or weights(*args))
    left, right = _names(6), _names(7)
    a = pa.table({"a": left, "len_a": [len(x) for x in left], "k": [len(x) * 45 // 100 for x in left]})
    b = pa.table({"b": right, "len_b": [len(x) for x in right]})
    want = {(x, y, d) for x in left for y in right if x and 1 <= (d := levenshtein(x, y)) <= len(x) * 45 // 100}
    for least in (0, 0.3, 1):
        monkeypatch.setattr(compare_names, "LEAST_SHARE", least)
        assert {(left[x], right[y], int(d)) for x, y, d in zip(*close_pairs(a, b, 1)) if left[x]} == want
    assert len(laid_out) == 3


def test_long_names_get_their_edits():
    rng = random.Random(8)
    right = ["".join(rng.choices("abcdeé ", k=n)) for n in (40, 64, 65, 128, 129, 200)]
    left = [x[:7] + "Z" * k + x[9:] + "dd" * (len(x) < 65) * 13 for x in right for k in (1, 4)]
    a = pa.table({"a": left, "len_a": [len(x) for x in left], "k": [len(x) * 45 // 100 for x in left]})
    b = pa.table({"b": right, "len_b": [len(x) for x in right]})
    want = {(x, y, d) for x in left for y in right if 1 <= (d := levenshtein(x, y)) <= len(x) * 45 // 100}
    assert {(left[x], right[y], int(d)) for x, y, d in zip(*close_pairs(a, b, 1))} == want and len(want) >= len(left)


def test_names_with_a_close_neighbour_are_not_searched_further(monkeypatch):
    searched, candidates = {}, HalfIndex.candidates

    def counted(self, points, counts, k):
        searched[k] = searched.get(k, 0) + len(points)
        return candidates(self, points, counts, k)

    monkeypatch.setattr(compare_names, "INDEXED_NAMES", 1)
    monkeypatch.setattr(HalfIndex, "candidates", counted)
    left = ["Abcdefghix", "Abcdefgxyz", "Abcdefghxy"]
    a = pa.table({"a": left, "len_a": [10] * 3, "k": [3] * 3})
    b = pa.table({"b": ["Abcdefghij"], "len_b": [10]})
    found = {(left[x], int(d)) for x, _, d in zip(*close_pairs(a, b, 1, only_closest=True))}
    assert found == {("Abcdefghix", 1), ("Abcdefghxy", 2), ("Abcdefgxyz", 3)}
    assert searched[1] == 3 and searched[2] <= 2 and searched[3] <= 1
