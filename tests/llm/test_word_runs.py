"""Runs and collapsed texts against a brute-force search on small alphabets, and odd texts."""

from __future__ import annotations

import random
import re

import numpy as np

from toponym.llm import word_runs


def plain_runs(words):
    """Every maximal stretch per period, shortest period first."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i + p - start >= max(24, 3 * p):
                    found.setdefault((start, i + p - start), p)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def samples():
    rng = random.Random(5)
    for k in range(300):
        letters = "ab" if k % 3 else "abcdefgh"
        words = [rng.choice(letters) for _ in range(rng.randrange(0, 90))]
        for _ in range(rng.randrange(0, 4)):
            unit = [rng.choice(letters) for _ in range(rng.randrange(1, 14))]
            words += (unit * 30)[: rng.randrange(1, 110)]
            words += [rng.choice(letters) for _ in range(rng.randrange(0, 5))]
        yield words
    yield ["a"] * 24
    yield ["a"] * 23
    yield ["b", "a", "a", "a"] * 9
    yield list("aab" * 8 + "aab"[:2])


def test_runs_equal_brute_force():
    for words in samples():
        assert word_runs.find_runs(np.array([ord(w) for w in words], np.int64)) == plain_runs(words)


def test_documents_equal_brute_force(spark):
    texts = [" ".join(words) for words in samples()]
    texts += [None, "", " \n\t ", "\x0bone\x0b", "x y " * 30, "🙂 " * 40, texts[0], "z " * 200_000, " ".join(map(str, range(50_000)))]
    documents = spark.createDataFrame([(k % 290, k, t, "x") for k, t in enumerate(texts)], "doc_id long, runs int, text string, collapsed string").repartition(5)
    by_row = {(r.doc_id, r.collapsed, tuple(map(tuple, r.runs))) for r in word_runs.collapse_runs(documents).collect()}
    expected = set()
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)] if words[0] == "z" else []
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        expected.add((k % 290, " ".join(w for i, w in enumerate(words) if i not in gone), tuple(runs)))
    assert by_row == expected
    assert word_runs.collapse_runs(documents.limit(0)).collect() == []
