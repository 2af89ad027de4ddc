"""Identify the language of a text from its character n-grams.

Texts become TF-IDF vectors of hashed one- to three-character grams, with all
characters but letters read as spaces.  A sparse multinomial logistic regression
is trained on them with follow-the-regularised-leader steps: the L1 part of its
elastic-net penalty keeps most weights at zero, the L2 part keeps the others
small.  A temperature fitted on held-back rows makes its probabilities honest.

Document frequencies come from all documents to learn from.  The regression is
fitted on at most ``ROWS_PER_LANGUAGE`` documents of each language, picked by a
hash; whole texts are read in training and in prediction.

A text that is null or has no letter is ``und`` with score 0.  Equal texts get
equal results; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toponym.llm.calibration import fit_temperature, softmax
from toponym.llm.tables import hash_share, saved, sent_if_small, summed
from toponym.llm.words import slices

FEATURES = 1 << 15
ROWS_PER_LANGUAGE = 800
UNKNOWN = "und"

# Learning rate, its smoothing, and the penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.02
PASSES = 3
# One row in so many of the sample calibrates instead of training.
CALIBRATION = 5


@dataclass(frozen=True)
class LanguageModel:
    """Languages, inverse document frequencies, weights (feature by language) and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


@cache
def _letters() -> np.ndarray:
    """Per code point: its lower-case form if it is a letter, else a space."""
    table = np.full(0x110000, 32, np.uint32)
    for k in range(0x110000):
        if (c := chr(k)).isalpha():
            table[k] = ord(low) if len(low := c.lower()) == 1 else k
    return table


def _counts(column: pa.Array) -> Iterator[np.ndarray | None]:
    """Per text, how often each hashed gram occurs; None without a letter."""
    for _, _, words in slices(column):
        whole = np.frombuffer(words.bytes.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        letters = _letters()[whole]
        begins = np.zeros(len(words.bytes) + 1, np.int64)
        np.cumsum((words.bytes & 0xC0) != 0x80, out=begins[1:])
        rows = begins[words.rows]
        one = letters * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (letters[1:] * np.uint32(0x85EBCA6B))) * np.uint32(0xC2B2AE35)
        three = (two[:-1] ^ (letters[2:] * np.uint32(0x27D4EB2F))) * np.uint32(0x165667B1)
        grams = [(g >> np.uint32(17)).astype(np.int64) for g in (one, two, three)]
        for a, b in zip(rows[:-1], rows[1:], strict=True):
            if not (letters[a:b] != 32).any():
                yield None
                continue
            yield np.bincount(np.concatenate([g[a : max(a, b - k)] for k, g in enumerate(grams)]), minlength=FEATURES)


def _vector(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(counts)
    values = (1 + np.log(counts[at])) * idf[at]
    return at, values / max(np.linalg.norm(values), 1e-12)


def _fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> np.ndarray:
    """Weights of the regression, one follow-the-regularised-leader step per row."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for k in order.permutation(len(rows)):
            at, values = rows[k]
            w = weights(z[at], n[at])
            error = softmax((values @ w)[None])[0]
            error[labels[k]] -= 1
            gradient = values[:, None] * error
            squares = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / ALPHA * w
            n[at] = squares
    return weights(z, n)


def train_language_model(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from the text and language of all rows that have both."""
    known = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).dropna()

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for counts in _counts(batch[0]):
            if counts is not None:
                total[:-1] += counts > 0
                total[-1] += 1

    found = summed(known.select("text"), FEATURES + 1, add)
    idf = np.log((1 + found[-1]) / (1 + found[:-1])) + 1

    # Thinned by a hash first, so that a common language's rows don't all meet to be ranked.
    listed = documents.select(F.col(doc_id).alias("doc_id"), F.col(lang).cast("string").alias("lang")).dropna()
    sizes = sent_if_small(saved(listed.groupBy("lang").count(), "languages"))
    listed = listed.join(sizes, "lang").where(hash_share("doc_id") * F.col("count") < 2 * ROWS_PER_LANGUAGE)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = listed.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= ROWS_PER_LANGUAGE).select("doc_id", "lang").distinct()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(None, None) if c is None else _vector(c, idf) for c in _counts(batch[0])]
            yield pa.RecordBatch.from_pydict({
                "lang": batch[1],
                "at": pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                "values": pa.array([r[1] for r in rows], pa.list_(pa.float32())),
            })

    # The sample's size is bounded, so it may be sent to all tasks.
    texts = known.join(F.broadcast(sample), ["doc_id", "lang"]).select("text", "lang")
    rows = texts.mapInArrow(read, "lang string, at array<int>, values array<float>").where("at is not null").toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    labels = np.array([languages.index(x) for x in rows["lang"].to_pylist()], np.int64)
    vectors = [(a.values.to_numpy(), v.values.to_numpy().astype(float)) for a, v in zip(rows["at"], rows["values"], strict=True)]
    # An order that does not depend on how the rows were read.
    order = sorted(range(len(vectors)), key=lambda k: (labels[k], vectors[k][0].tobytes(), vectors[k][1].tobytes()))
    held = set(order[::CALIBRATION]) if len(order) >= 4 * CALIBRATION else set()
    train = [k for k in order if k not in held]
    weights = _fit([vectors[k] for k in train], labels[train], len(languages))
    back = sorted(held)
    scores = np.array([vectors[k][1] @ weights[vectors[k][0]] for k in back]).reshape(len(back), len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(scores, labels[back]))


def predict_languages(documents: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, ``lang_pred`` and ``score``, the probability of that language."""
    source = documents.select(F.col(doc_id), F.col(text).cast("string"))
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def guess(counts: np.ndarray | None) -> tuple[str, float]:
        m = sent.value
        if counts is None or not m.languages:
            return UNKNOWN, 0.0
        at, values = _vector(counts, m.idf)
        chances = softmax((values @ m.weights[at])[None] / m.temperature)[0]
        return m.languages[int(chances.argmax())], float(chances.max())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [guess(c) for c in _counts(batch[1])]
            yield pa.RecordBatch.from_pydict({
                doc_id: batch[0], "lang_pred": pa.array([f[0] for f in found], pa.string()), "score": pa.array([f[1] for f in found], pa.float64())
            })

    return source.mapInArrow(predict, f"`{doc_id}` {source.schema[0].dataType.simpleString()}, lang_pred string, score double")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
