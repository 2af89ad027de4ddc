"""Every token is counted once, for the section that holds most of it."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np

from toponym.llm import token_counts


def plain_count(lengths: list[int], ends: list[int]) -> list[int]:
    """Section of every byte, and the commonest one of each token's bytes, the earlier on a tie."""
    section = [k for k, end in enumerate(ends) for _ in range(end - (ends[k - 1] if k else 0))]
    out, at = [0] * len(ends), 0
    for n in lengths:
        own = section[at : at + n]
        out[max(sorted(set(own)), key=own.count)] += 1
        at += n
    return out


def test_rule_for_crossing_tokens():
    rng = np.random.default_rng(2)
    for _ in range(300):
        lengths = rng.integers(1, 7, rng.integers(1, 12))
        size = int(lengths.sum())
        ends = np.union1d(rng.integers(1, size + 1, rng.integers(0, 5)), [size])
        assert token_counts.attribute_tokens(lengths, ends).tolist() == plain_count(lengths.tolist(), ends.tolist())


def test_sections_add_up_to_one_encoding(spark):
    texts = ["one line", "two\nlines here\n", "\n\n\n  x", None, "", "é漢\n🙂 <|endoftext|>", "word " * 100_000 + "\nend"]
    documents = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, section string").repartition(3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), "rb") as file:
        encoding, _ = token_counts._encoding(file.read())
    found = defaultdict(list)
    for r in sorted(token_counts.section_tokens(documents).collect()):
        found[r.doc_id].append(r)
    for k, text in enumerate(texts):
        whole = (text or "").encode()
        assert b"".join(whole[r.start : r.end] for r in found[k]) == whole
        assert [r.section for r in found[k]] == list(range(len((text or "").splitlines(keepends=True)) or 1))
        assert sum(r.n_tokens for r in found[k]) == len(encoding.encode_ordinary(text or ""))
    assert token_counts.section_tokens(documents.limit(0)).collect() == []


def test_long_white_space(spark):
    """Runs that the tokenizer can still split alone give the same tokens; longer ones are counted, too."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), "rb") as file:
        ranks = file.read()
    encoding, _ = token_counts._encoding(ranks)
    for run in (" " * 1_500, "\n" * 1_501, "\t \n\u3000" * 400, "\n" * 1_200 + " "):
        for text in (run, f"a{run}", f"{run}b c", f"a {run}b{run}'s {run}9{run}", f"x{run}!{run[:20]}y"):
            assert token_counts.encode(text, ranks).tolist() == encoding.encode_ordinary(text)
    texts = ["a" + " " * 1_000_000 + "b", "a" + "\n" * 1_000_000 + "b"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = defaultdict(int)
    for r in token_counts.section_tokens(documents).toArrow().to_pylist():
        counts[r["doc_id"]] += r["n_tokens"]
    # Each space is a token, the last one together with "b"; line breaks come in pairs.
    assert counts == {0: 1_000_001, 1: 1 + 500_000 + 1 + 1}
