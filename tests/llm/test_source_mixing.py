"""Targets follow the weights and limits; documents are taken whole and near the targets."""

from __future__ import annotations

import random
from collections import defaultdict

from toponym.llm import source_mixing

SCHEMA = "doc_id long, text string, source string, copies string"


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share by weight, cap, and share the excess again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    total, out, open_ = sum(sizes.values()), {}, set(names)
    while open_:
        left = total - sum(out.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] >= 3 * sizes[s]}
        out |= {s: 3 * sizes[s] for s in full} if full else share
        open_ = open_ - full if full else set()
    return out


def test_mix_of_uneven_sources(spark):
    rng = random.Random(4)
    rows, k = [], 0
    for source, n in (("a", 30), ("b", 5000), ("c", 900), ("é", 400), ("z", 1), (None, 700)):
        for _ in range(n):
            words = rng.choice([0, 1, 3, 20, 40])
            rows.append((k, None if words == 0 and k % 2 else " ".join(["w"] * words) + " \t", source, "x"))
            k += 1
    frame = spark.createDataFrame(rows, SCHEMA)
    result = source_mixing.mix_sources(frame).collect()
    again = source_mixing.mix_sources(frame.repartition(7)).collect()
    assert sorted(map(tuple, result)) == sorted(map(tuple, again))
    source = {r[0]: r[2] for r in rows}
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    assert {r.doc_id: r.size for r in result} == size
    per_source, taken = defaultdict(int), defaultdict(int)
    for r in result:
        per_source[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 3
    expected = targets(per_source)
    for r in result:
        assert r.source_size == per_source[source[r.doc_id]]
        assert abs(r.target - expected[source[r.doc_id]]) < 1e-6 * max(1, r.target)
    for s, words in taken.items():
        assert abs(words - expected[s]) <= 20.5, s


def test_each_document_keeps_its_chance(spark):
    """Half of two sources' documents: over many documents, long and short ones are taken alike."""
    rows = [(k, " ".join(["w"] * (10 if k % 3 else 40)), "ab"[k % 2], "x") for k in range(6000)]
    result = source_mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), weights=(1.0, 3.0)).where("source_size > 0").collect()
    for parity, mean in ((0, 0.5), (1, 1.5)):
        for long in (True, False):
            copies = [r.copies for r in result if r.doc_id % 2 == parity and (r.size == 40) == long]
            assert abs(sum(copies) / len(copies) - mean) < 0.05


def test_empty_table_and_repeated_rows(spark):
    assert source_mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, "a b", "s", "x")] * 3 + [(2, None, None, "x")]
    result = source_mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.size, r.taken) for r in sorted(result)] == [(2, 2)] * 3 + [(0, 0)]
