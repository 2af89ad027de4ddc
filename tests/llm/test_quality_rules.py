"""Measures equal a plain recount; the verdict separates ordinary text from junk."""

from __future__ import annotations

import re
from collections import Counter

from toponym.llm import quality_rules
from toponym.llm.words import SLICE_BYTES


def recount(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often, inside = Counter(windows), set()
    for k, window in enumerate(windows):
        if often[window] > 1:
            inside.update(range(k, k + 8))
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


ODD = [
    None, "", " ", "\n\n", "a", "a\na\n a\na", "é ü x \x85y 漢字 🙂", "a b c d e f g h " * 3, "x\r\nx\r\n\nx", "#*$%&|<> <b>|", "\x1c \x0b\x0c|",
    "w " * (SLICE_BYTES // 2) + "end\nend", "z" * 5000,
]


def measures(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string").repartition(3)
    refs = quality_rules.language_references(documents)
    return documents, refs, {r.doc_id: r for r in quality_rules.quality_measures(documents, refs).collect()}


def test_measures_equal_a_recount(spark):
    _, _, found = measures(spark, [(k, text, "en", "x") for k, text in enumerate(ODD)])
    for k, text in enumerate(ODD):
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == recount(text), repr((text or "")[:40])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_junk_is_rejected_and_ordinary_text_kept(spark):
    plain = [" ".join(f"the {a}{b}ing of {b}{a} was" for b in "bcdfgklmnprstvwz") for a in ("ra", "se", "ti", "lo", "mu", "ve", "da", "no")]
    junk = ["#### $$$ " + " ".join(f"|{k}$$$ ***%%%" for k in range(60)), " ".join(f"{k:09d}" for k in range(80))]
    rows = [(k, text, "en" if k in (1, 3, 5, 7) else None, "x") for k, text in enumerate(plain + junk)]
    documents, refs, found = measures(spark, rows)
    assert [found[k].kept for k in range(len(rows))] == [True] * len(plain) + [False] * len(junk)
    passed = quality_rules.passing_documents(documents, refs)
    assert passed.columns == documents.columns
    assert sorted(r.doc_id for r in passed.collect()) == list(range(len(plain)))


def test_without_rows_or_languages(spark):
    assert measures(spark, [])[2] == {}
    _, _, found = measures(spark, [(1, "word " * 5, None, "x"), (2, " ".join(f"w{k}" for k in range(40)), None, "x")])
    assert (found[1].kept, found[2].kept) == (False, True)
