"""The similarity join equals brute force over all pairs of sets."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from toponym.llm import jaccard_join


def brute_force(rows: list[tuple[int, str | None]], percent: int = 80) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        many = [tuple(words[k : k + 5]) for k in range(len(words) - 4)] if len(words) >= 5 else [tuple(words)] * bool(words)
        sets[doc] = frozenset(many)
    part = {doc: doc for doc in sets}

    def root(k: int) -> int:
        while part[k] != k:
            k = part[k]
        return k

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                part[max(x, y)] = min(x, y)
    return {doc: (len(sets[doc]), root(doc)) for doc in ids}


def found(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(frame).collect()}


def made_up_corpus(groups: int, copies: int, seed: int) -> list[tuple[int, str | None]]:
    """Groups of texts with growing numbers of changed words around one original, and a passage in all texts."""
    rng = random.Random(seed)
    passage = " ".join(f"common{k}" for k in range(30))
    texts: list[str | None] = [None, "", " \t\n", "One two", "one TWO", "one\x0btwo", "a b c d e", "a b c d e f", "\x85 x"]
    for g in range(groups):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([4, 6, 20, 60, 70, 250, 300, 1100]))]
        for _ in range(copies):
            own = list(words)
            for _ in range(rng.randrange(0, 2 + len(own) // 40)):
                own[rng.randrange(len(own))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(own) + (f" {passage}" if g % 2 else ""))
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(k, texts[at]) for k, at in enumerate(order)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = made_up_corpus(24, 12, seed)
    assert found(spark, rows) == brute_force(rows)


def test_equals_brute_force_when_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 5)
    rows = made_up_corpus(6, 40, 3)
    assert found(spark, rows) == brute_force(rows)


def test_sets_that_fill_few_partitions_still_meet(monkeypatch):
    """With hardly any partitions, single shingles must take over without losing a pair."""
    import numpy as np

    rarity = np.zeros(jaccard_join._COUNT_CELLS, np.uint8)
    rng = np.random.default_rng(1)
    monkeypatch.setattr(jaccard_join, "_FIRST_BAND", 16)
    for n in (16, 40, 90, 400, 1500):
        for _ in range(20):
            a = np.unique(rng.integers(1, 1 << 62, n).astype(np.uint64))
            differ = jaccard_join._budget(n, 80) // 2
            b = np.unique(np.append(a[: n - differ], rng.integers(1, 1 << 62, differ // 2).astype(np.uint64)))
            if 100 * (n - differ) >= 80 * (n + differ // 2):
                shared = np.intersect1d(jaccard_join._signatures(a, rarity, 80), jaccard_join._signatures(b, rarity, 80))
                assert len(shared)


def test_empty_table_and_repeated_rows(spark):
    assert found(spark, []) == {}
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    result = jaccard_join.jaccard_components(frame).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in result) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]


def test_id_with_several_texts(spark):
    """Documents that are similar to any text of an id are in its component."""
    text = {k: " ".join(f"{k}{n}" for n in range(60)) for k in "abc"}
    rows = [(1, text["a"]), (1, text["b"]), (2, text["a"] + " x"), (3, text["b"] + " x"), (4, text["c"])]
    assert {k: c for k, (_, c) in found(spark, rows).items()} == {1: 1, 2: 1, 3: 1, 4: 4}


def test_equals_brute_force_on_tables(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    rows = [tuple(r) for r in documents.collect()]
    assert found(spark, rows) == brute_force(rows)


def test_forest_of_pairs_in_parts(monkeypatch):
    """Dropping pairs on the way leaves the same trees, also of much the same texts."""
    rng = np.random.default_rng(3)
    x, y = np.triu_indices(40, 1)
    near = (x % 3 == y % 3) & (rng.random(len(x)) < 0.4)
    x, y, weight = x[near], y[near], rng.random(near.sum())
    whole = jaccard_join._forest(x, y, weight, 40)
    monkeypatch.setattr(jaccard_join, "HELD_PAIRS", 20)
    parts = [(x[k : k + 7], y[k : k + 7], weight[k : k + 7]) for k in range(0, len(x), 7)]
    a, b = jaccard_join._spanning_pairs(iter(parts), 40)
    assert set(zip(a, b, strict=True)) == set(zip(x[whole], y[whole], strict=True))
    assert [len(c) for c in jaccard_join._spanning_pairs(iter([]), 5)] == [0, 0]
