"""Held-out ranking on the tables, and defined results for odd texts."""

from __future__ import annotations

import os

from toponym.llm import catalog, quality_classifier


def test_held_out_ranking(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    label = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    result = catalog.quality_scores(spark, tables).collect()
    assert len(result) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in result)
    held = [(r.score, label[r.doc_id]) for r in result if r.held_out and r.doc_id in label]
    good, bad = ([s for s, x in held if x == k] for k in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad)) > 0.95
    assert sum((s >= 0.3) == (x == 1) for s, x in held) / len(held) > 0.93


def test_odd_texts_and_missing_labels(spark):
    texts = [None, "", " ", "word", "a " * 300_000, "🙂🙂", "ok fine then " * 9]
    documents = spark.createDataFrame([(k, t, 0.5) for k, t in enumerate(texts)], "doc_id long, text string, score double").repartition(3)
    labels = spark.createDataFrame([(0, 1), (0, 0), (3, None), (4, 0), (6, 1), (6, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = quality_classifier.train_quality_model(documents, known)
        result = {r.doc_id: r.score for r in quality_classifier.score_quality(documents, model).collect()}
        assert len(result) == len(texts) and all(0 <= s <= 1 for s in result.values())
    assert set(result.values()) == {0.5}
    assert quality_classifier.score_quality(documents.limit(0), model).collect() == []
