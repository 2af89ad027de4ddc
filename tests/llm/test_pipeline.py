"""Each stage of the corpus pipeline takes effect on its input and leaves other documents alone."""

from __future__ import annotations

import hashlib
import os
import random

import corpus_pipeline

COMMON = "the report of group was sent to board and it read by all them in hall with a for".split()


def text(k: int) -> str:
    """Made-up prose in an order of its own for each ``k``."""
    return " ".join(random.Random(k).choices(COMMON, k=120)) + "."


def test_stages(spark, scratch):
    item = "How many apples are left in the basket when seven children each take two apples out of it every day?"
    token = hashlib.sha1(b"made up").hexdigest()
    texts = {k: text(k) for k in range(60)}
    texts |= {60: "#### $$$ " * 60, 61: "short", 62: None, 63: text(3), 64: text(4) + " again", 65: f"{text(65)} {item} {text(66)}", 67: f'{text(67)} token = "{token}" end'}
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(k, t, "en", f"s{k % 2}", len(t or "")) for k, t in texts.items()], columns)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    benchmark.write.parquet(os.path.join(scratch, "benchmark.parquet"))
    gone = {"quality_rules": {60, 61, 62}, "near_duplicates": {63, 64}, "decontamination": {65}, "secrets": set()}
    left = set(texts)
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, scratch)
        result.write.parquet(os.path.join(scratch, str(k)))
        rows = {r.doc_id: r for r in spark.read.parquet(os.path.join(scratch, str(k))).collect()}
        if name == "source_mix":
            assert set(rows) <= left and result.columns == [*docs.columns, "copies"]
            assert all(1 <= r.copies <= 3 for r in rows.values())
            break
        left -= gone[name]
        assert set(rows) == left, name
        assert result.columns == docs.columns
        docs = spark.read.parquet(os.path.join(scratch, str(k)))
    assert token not in rows[67].text if 67 in rows else True


def test_repeated_and_null_ids(spark, scratch):
    """The made-up token stands in a document without an id."""
    token = hashlib.sha1(b"made up too").hexdigest()
    rows = [(k, text(k)) for k in range(20)]
    rows += [(3, text(3))] * 3 + [(4, text(104)), (None, text(105)), (None, text(105)), (None, f'{text(106)} token = "{token}"'), (None, text(5))]
    path = os.path.join(scratch, "documents")
    spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(path)
    docs = spark.read.parquet(path)
    once = corpus_pipeline.keep_one_copy(spark, docs, scratch)
    expected = sorted({(k, t) for k, t in rows} - {(None, text(5))}, key=str)
    assert sorted(((r.doc_id, r.text) for r in once.collect()), key=str) == expected
    once.write.parquet(path + "-once")
    clean = corpus_pipeline.redact_secrets(spark, spark.read.parquet(path + "-once"), scratch)
    assert not [r for r in clean.collect() if token in r.text]
    mixed = corpus_pipeline.mix_sources(spark, spark.read.parquet(path + "-once"), scratch).collect()
    assert len({(r.doc_id, r.text) for r in mixed}) == len(mixed)
    assert None in {r.doc_id for r in mixed}


def test_empty_table_and_clashing_columns(spark, scratch):
    """Columns named as the stages' own ones neither fail nor count; an empty table passes all stages."""
    rows = [(k, text(k), "en", "s", 1, 7, 8, "x", 9) for k in range(30)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, copies int, component_id int, finding string, item_id int"
    spark.createDataFrame([(1, "Which of the two rivers is the longer one?")], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    for name, given in (("some", rows), ("none", [])):
        docs = spark.createDataFrame(given, columns)
        for k, (stage_name, stage) in enumerate(corpus_pipeline.STAGES):
            path = os.path.join(scratch, f"{name}-{k}")
            stage(spark, docs, scratch).write.parquet(path)
            docs = spark.read.parquet(path)
            assert sorted(docs.columns) == sorted(c.split()[0] for c in columns.split(", ")), stage_name
        assert bool(docs.count()) == bool(given) and not docs.where("copies = 7").count()
