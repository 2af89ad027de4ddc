"""Score document quality with random-indexing word vectors and a small network.

Every term (a run of letters and digits, or of other characters) falls into one
of ``BINS`` hashed bins, and every bin has a fixed sparse index vector of a few
plus and minus ones.  A bin's word vector is the sum of the index vectors of its
neighbours over the whole corpus, scaled to length one, so terms used alike get
similar vectors.  A document is pooled into the mean of its terms' vectors and
the mean of their squares.

A network with one hidden layer learns from labelled documents; a temperature
fitted on held-back ones calibrates its probabilities.  It is fitted on at most
``MAX_ROWS`` labelled documents, picked by a hash.

A null or empty text pools to zeros and is scored like any other.  A document
labelled twice counts with its smaller label.  Without labels every score is
0.5; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponym.llm.calibration import fit_temperature, softmax
from toponym.llm.tables import hash_share, summed
from toponym.llm.words import TERMS_AND_SIGNS, Words, mix, slices

BINS = 1 << 13
DIMENSIONS = 64
# Neighbours on either side that shape a term's vector, and non-zero places of an index vector.
REACH = 2
PLACES = 2

MAX_ROWS = 20_000
HIDDEN = 32
PASSES = 60
CALIBRATION = 5
GOOD_FROM = 0.3

_U = np.uint64


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, the scale of pooled features, the layers' weights, and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def _bins(words: Words) -> np.ndarray:
    return (words.hashes % _U(BINS)).astype(np.int64)


def word_vectors(documents: DataFrame, text: str = "text") -> np.ndarray:
    """One vector per bin, from all neighbours in all documents."""
    codes = mix(np.arange(1, BINS * PLACES + 1, dtype=_U)).reshape(PLACES, BINS)
    place, sign = (codes % _U(DIMENSIONS)).astype(np.int64), np.where(codes >> _U(40) & _U(1), 1.0, -1.0)

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for _, _, words in slices(batch[0], kinds=TERMS_AND_SIGNS):
            bins = _bins(words)
            for apart in range(1, REACH + 1):
                near = np.flatnonzero(words.row[apart:] == words.row[:-apart])
                left, right = bins[near], bins[near + apart]
                for k in range(PLACES):
                    cells = np.concatenate([left * DIMENSIONS + place[k][right], right * DIMENSIONS + place[k][left]])
                    total += np.bincount(cells, np.concatenate([sign[k][right], sign[k][left]]), BINS * DIMENSIONS)

    vectors = summed(documents.select(F.col(text).cast("string")), BINS * DIMENSIONS, add).reshape(BINS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text: the mean of its terms' vectors, and of their squares."""
    both = np.hstack([vectors, vectors**2])
    out = [np.zeros((0, 2 * DIMENSIONS), np.float32)]
    for _, _, words in slices(column, kinds=TERMS_AND_SIGNS):
        n = len(words.counts)
        counts = np.bincount(words.row * BINS + _bins(words), minlength=n * BINS).reshape(n, BINS).astype(np.float32)
        out.append(counts @ both / np.maximum(words.counts, 1)[:, None])
    return np.concatenate(out)


def _forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    """Train both layers with Adam on small batches."""
    random = np.random.default_rng(7)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, (HIDDEN, 2)), np.zeros(2)]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(PASSES):
        for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // 128)):
            hidden, scores = _forward(x[rows], tuple(layers))
            error = softmax(scores)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ layers[2].T * (1 - hidden**2)
            step += 1
            for k, g in enumerate((x[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
                g = g + 1e-4 * layers[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                layers[k] = layers[k] - 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def train_quality_model(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Word vectors from all ``documents``, and a network fitted on ``labels`` (``doc_id`` and 0 or 1)."""
    vectors = word_vectors(documents, text)
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
    # Thinned by a hash first, so that not all labels are sorted for the limit.
    thinned = known.where(hash_share("doc_id") * known.count() < 2 * MAX_ROWS)
    sample = thinned.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_ROWS)
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch[0], "label": batch[1], "pooled": pa.array(list(_pooled(batch[2], vectors)), pa.list_(pa.float32()))})

    # The sample's size is bounded, so it may be sent to all tasks.
    pooled = texts.join(F.broadcast(sample), "doc_id").select(F.col("doc_id").cast("string"), "label", "text").mapInArrow(read, "doc_id string, label int, pooled array<float>")
    rows = sorted(pooled.collect(), key=lambda r: (r.doc_id, r.pooled))
    x, y = np.array([r.pooled for r in rows], float).reshape(len(rows), 2 * DIMENSIONS), np.array([r.label for r in rows], int)
    if len(set(y)) < 2:
        flat = (np.zeros((x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 2)), np.zeros(2))
        return QualityModel(vectors, np.zeros(x.shape[1]), np.ones(x.shape[1]), flat, 1.0)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - mean) / spread
    held = np.random.default_rng(3).permutation(len(x)) % CALIBRATION == 0
    layers = _fit(x[~held], y[~held])
    return QualityModel(vectors, mean, spread, layers, fit_temperature(_forward(x[held], layers)[1], y[held]))


def score_quality(documents: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, ``score`` (probability of label 1) and ``predicted`` (1 from ``GOOD_FROM`` on)."""
    source = documents.select(F.col(doc_id), F.col(text).cast("string"))
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for batch in batches:
            scores = _forward((_pooled(batch[1], m.vectors) - m.mean) / m.spread, m.layers)[1]
            good = softmax(scores / m.temperature)[:, 1]
            yield pa.RecordBatch.from_pydict({doc_id: batch[0], "score": pa.array(good, pa.float64()), "predicted": pa.array((good >= GOOD_FROM).astype(np.int32))})

    return source.mapInArrow(score, f"`{doc_id}` {source.schema[0].dataType.simpleString()}, score double, predicted int")
