"""Held-out accuracy on the tables, and defined results for odd texts."""

from __future__ import annotations

import os

from toponym.llm import catalog, language_id

SCHEMA = "doc_id long, text string, lang string, lang_pred string"


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    result = catalog.document_languages(spark, tables).collect()
    assert {r.doc_id for r in result} == set(lang)
    held = [r.lang_pred == lang[r.doc_id] for r in result if r.held_out and lang[r.doc_id]]
    assert len(held) > 150 and sum(held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 for r in result)


def test_odd_texts(spark):
    english, german = "the cat and the dog went out with them ", "der hund und die katze gingen mit ihnen hinaus "
    known = [(k, (english if k % 2 else german) * (1 + k % 5), "en" if k % 2 else "de", "x") for k in range(60)]
    odd = [None, "", "123 !? 🙂", english.upper(), german * 30_000, "Ω", "é"]
    documents = spark.createDataFrame(known + [(100 + k, t, None, "x") for k, t in enumerate(odd)], SCHEMA).repartition(3)
    model = language_id.train_language_model(documents)
    result = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict_languages(documents, model).collect()}
    assert [result[k] for k in (100, 101, 102)] == [("und", 0.0)] * 3
    assert (result[103][0], result[104][0]) == ("en", "de")
    assert result[105][0] in ("en", "de") and result[106][0] in ("en", "de")


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "some text", None, "x")], SCHEMA)
    model = language_id.train_language_model(documents)
    assert [tuple(r) for r in language_id.predict_languages(documents, model).collect()] == [(1, "und", 0.0)]
    assert language_id.predict_languages(documents.limit(0), model).collect() == []
