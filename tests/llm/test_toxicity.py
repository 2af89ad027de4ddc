"""Held-out accuracy on the tables, disguised insults, and defined results for odd texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from toponym.llm import catalog, toxicity


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    label = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    result = catalog.toxicity_scores(spark, tables).collect()
    assert len(result) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in result)
    held = [(r.score, label[r.doc_id]) for r in result if r.held_out and r.doc_id in label]
    toxic, clean = ([s for s, x in held if x == k] for k in (1, 0))
    assert sum((t > c) + (t == c) / 2 for t in toxic for c in clean) / (len(toxic) * len(clean)) > 0.97
    assert sum(s >= 0.5 for s in toxic) / len(toxic) > 0.85
    assert sum(s < 0.5 for s in clean) / len(clean) > 0.98


def labelled(spark):
    """Made-up sentences for the test; "blockhead" is the only insult."""
    rows = [(k, f"the {w} was seen near the old {w} house on day {k}, as you know", 0) for k, w in enumerate(["garden", "river", "market", "school"] * 30)]
    rows += [(1000 + k, f"the {w} was seen near the old house, you blockhead{'s' * (k % 2)}, on day {k}", 1) for k, w in enumerate(["garden", "river", "market", "school"] * 15)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_disguised_and_inflected_insults(spark):
    known = labelled(spark)
    model = toxicity.train_toxicity_model(known, known)
    texts = ["you bl0ckhead you", "such a b.l.o.c.k.h.e.a.d, you know", "your BLOCKHEADED friends and you", "see you in the garden", "the river market, 3 o'clock", None, ""]
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    assert [r.predicted for r in scored.orderBy("doc_id").collect()] == [1, 1, 1, 0, 0, 0, 0]


def test_features_count_what_they_name():
    lexicon = toxicity.Lexicon(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0), 0.1)
    row = toxicity._features(pa.array(["x", "GO now! YOU said e4sy?"]), lexicon)[1]
    n_words, n_bytes = 5, 22
    assert np.allclose(row[4:11] * [n_words, n_bytes, n_words, n_bytes, n_bytes, n_bytes, n_words], [1, 5, 1, 1, 1, 2, 1])


def test_odd_texts_and_missing_labels(spark):
    texts = [None, "", " ", "word", "a " * 300_000, "x" * 1_000_000, "🙂🙂 é", "you you !!!", "1.2.3 a1b @@@a"]
    documents = spark.createDataFrame([(k % 7, t, 0.5) for k, t in enumerate(texts)], "doc_id long, text string, score double").repartition(3)
    for labels, constant in (([(0, 1), (0, 0), (3, None), (4, 0), (6, 0)], None), ([(4, 0)], 0.0), ([(4, 1)], 1.0), ([], 0.0)):
        model = toxicity.train_toxicity_model(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = [r.score for r in toxicity.score_toxicity(documents, model).collect()]
        assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
        assert constant is None or set(scores) == {constant}
        assert toxicity.score_toxicity(documents.limit(0), model).collect() == []
