"""Score how toxic a text is with gradient-boosted trees over a few dense features.

The lexicon is learned from labelled documents, so any language with labels works.
It holds beginnings of words that occur mostly in toxic documents; a word takes the
strongest of its beginnings, so inflected and compound forms count too.

Features of a whole text:

* lexicon densities: the shares of words that lean and that lean strongly to toxic
  documents, and the number of the latter;
* second-person proximity: the share of words that are such hits with a word for
  "you" at most ``REACH`` words away;
* capitals: the share of characters, and of words in capitals only;
* punctuation: the shares of exclamation marks, question marks and other signs;
* obfuscation: the shares of words with digits or signs among their letters, and of
  those that are lexicon hits once this is undone (``1d10t``, ``i.d.i.o.t``).  Such
  hits count as lexicon hits as well.

Lexicon and trees learn from at most ``MAX_ROWS`` labelled documents, picked by a
hash.  A document's own words don't speak for themselves when the trees learn from
it.  A part of the sample is held back for the isotonic calibration, which turns
the trees' scores into probabilities.

A null or empty text has features of zero and is scored like any other.  Memory
grows with the longest text, by about 200 bytes per word.  A document labelled
twice counts with its larger label; repeated rows get a score each; other columns
are ignored.  Without labels of both kinds every score is the label found, or 0.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponym.llm.tables import hash_share, saved, summed
from toponym.llm.words import TERMS, Words, slices, text_bytes

MAX_ROWS = 20_000
TREES = 20
DEPTH = 3
CALIBRATION = 4
TOXIC_FROM = 0.5
REACH = 5
# Lengths in bytes of the beginnings that the lexicon holds, next to whole words.
BEGINNINGS = (4, 5, 6, 7, 8, 10)
# Entries come from at least so many toxic documents; the most frequent are kept.
LEAST_DOCUMENTS = 3
MAX_ENTRIES = 100_000
# Shares of toxic documents among those with a word, from which it leans and leans strongly.
LEANS, LEANS_STRONGLY = 0.5, 0.8
# Documents at the overall rate that each entry starts with.
PRIOR = 2

# Words for "you" and "your" in English, German, French and Spanish.
YOU = """
you your yours yourself u ur du dich dir dein deine deiner deinen ihr euch euer eure
tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros vuestro vuestra
"""
# Digits and signs that stand for letters.
LOOK_ALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "l"}
_SIGN = r"[!-/0-9:-@\[-`{-~]"
_DISGUISED = rf"[A-Za-z]{_SIGN}+[A-Za-z]|^[0-9@$!|]+[A-Za-z]"


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the entries in order, with the toxic and other documents that hold each, and the rate of toxic ones."""

    entries: np.ndarray
    toxic: np.ndarray
    other: np.ndarray
    rate: float


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, the trees and their calibration; without trees every score is the lexicon's rate."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def _beginnings(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words and hashes of their beginnings: whole words, then each length."""
    length = words.end - words.start
    yield np.arange(len(length)), words.hashes
    for size in BEGINNINGS:
        at = np.flatnonzero(length > size)
        yield at, words.span_hashes(words.start[at], words.start[at] + size)


def _leans(words: Words, lexicon: Lexicon, toxic: np.ndarray | None = None) -> np.ndarray:
    """How strongly each word leans to toxic documents, from 0 to 1.

    ``toxic`` has the labels of texts that the lexicon was learned from; they
    are left out of the count for their own words.
    """
    leans = np.zeros(len(words.start))
    if not len(lexicon.entries):
        return leans
    for at, hashes in _beginnings(words):
        place = np.minimum(np.searchsorted(lexicon.entries, hashes), len(lexicon.entries) - 1)
        known = lexicon.entries[place] == hashes
        at, place = at[known], place[known]
        yes, no = lexicon.toxic[place], lexicon.other[place]
        if toxic is not None:
            own = toxic[words.row[at]]
            yes, no = yes - own, no - (1 - own)
        leans[at] = np.maximum(leans[at], (yes + PRIOR * lexicon.rate) / (yes + no + PRIOR))
    return leans


def _undone(column: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words per text; those with digits or signs among their letters, read as letters, and the text of each."""
    parts = pc.split_pattern_regex(column.fill_null(""), r"[\x20\x09-\x0D]+")
    words, rows = pc.list_flatten(parts), pc.list_parent_indices(parts)
    total = np.bincount(rows.filter(pc.not_equal(words, "")).to_numpy(), minlength=len(column))
    # A sign at the end is punctuation.
    words = pc.replace_substring_regex(words, rf"^[\"'(\[*_]+|{_SIGN}+$", "")
    disguised = pc.match_substring_regex(words, _DISGUISED)
    words, rows = words.filter(disguised), rows.filter(disguised)
    for sign, letter in LOOK_ALIKES.items():
        words = pc.replace_substring(words, sign, letter)
    return total, pc.replace_substring_regex(words, _SIGN, ""), rows.to_numpy()


def _features(column: pa.Array, lexicon: Lexicon, toxic: np.ndarray | None = None) -> np.ndarray:
    """One row of features per text."""
    you = np.sort(next(slices(pa.array([YOU]), kinds=TERMS))[2].hashes)
    data, at = text_bytes(column)
    out = [np.zeros((0, 13))]
    for first, end, words in slices(column, lower=True, kinds=TERMS):
        n, raw = end - first, data[at[first] : at[end]]

        def share(mask: np.ndarray, bounds: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(mask))[bounds]) / np.maximum(whole, 1)

        size = np.diff(words.rows)
        labels = None if toxic is None else toxic[first:end]
        leans = _leans(words, lexicon, labels)
        total, hidden, owner = _undone(column.slice(first, n))
        hidden_leans = np.zeros(len(hidden))
        for a, _, terms in slices(hidden, lower=True, kinds=TERMS):
            terms.__dict__["row"] = terms.row + a
            found = _leans(terms, lexicon, None if labels is None else labels[owner])
            np.maximum.at(hidden_leans, terms.row, found)
        hits = leans >= LEANS_STRONGLY
        hidden_hits = np.bincount(owner[hidden_leans >= LEANS_STRONGLY], minlength=n)
        hidden_weak = np.bincount(owner[hidden_leans >= LEANS], minlength=n)
        strong = share(hits, words.first, 1) + hidden_hits
        addressed = np.append(0, np.cumsum(np.isin(words.hashes, you)))
        place = np.arange(len(leans))
        near = addressed[np.minimum(place + REACH + 1, words.first[1:][words.row])] > addressed[np.maximum(place - REACH, words.first[:-1][words.row])]
        capital = (raw >= 65) & (raw <= 90)
        capitals = np.append(0, np.cumsum(capital))
        loud = (capitals[words.end] - capitals[words.start] == words.end - words.start) & (words.end - words.start > 2)
        sign = (raw > 32) & (raw < 127) & (TERMS[raw] == 0)
        out.append(np.stack([
            (share(leans >= LEANS, words.first, 1) + hidden_weak) / np.maximum(total, 1),
            strong / np.maximum(total, 1),
            np.log1p(strong),
            share(hits & near, words.first, total),
            share(np.diff(addressed), words.first, total),
            share(capital, words.rows, size),
            share(loud, words.first, total),
            share(raw == ord("!"), words.rows, size),
            share(raw == ord("?"), words.rows, size),
            share(sign, words.rows, size),
            np.bincount(owner, minlength=n) / np.maximum(total, 1),
            hidden_hits / np.maximum(total, 1),
            np.log1p(total),
        ], axis=1))
    return np.concatenate(out)


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """The lexicon of labelled texts (``text``, and ``label`` 0 or 1)."""
    toxic, other = (sample.where(F.col("label") == x).select("text") for x in (1, 0))
    n_toxic, n_other = toxic.count(), other.count()

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in slices(batch[0], lower=True, kinds=TERMS):
                found = [np.stack([words.row[at].astype(np.uint64), h]) for at, h in _beginnings(words)]
                hashes, documents = np.unique(np.unique(np.concatenate(found, axis=1), axis=1)[1], return_counts=True)
                yield pa.RecordBatch.from_pydict({"entry": hashes.view(np.int64), "documents": documents})

    counted = toxic.mapInArrow(entries, "entry long, documents long").groupBy("entry").agg(F.sum("documents").alias("documents"))
    kept = counted.where(F.col("documents") >= LEAST_DOCUMENTS).orderBy(F.desc("documents"), "entry").limit(MAX_ENTRIES).toArrow()
    hashes = kept["entry"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, yes = hashes[order], kept["documents"].to_numpy()[order].astype(float)

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for _, _, words in slices(batch[0], lower=True, kinds=TERMS):
            found = []
            for at, h in _beginnings(words):
                place = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
                known = hashes[place] == h
                found.append(words.row[at[known]] * len(hashes) + place[known])
            total += np.bincount(np.unique(np.concatenate(found)) % len(hashes), minlength=len(hashes))

    no = summed(other, len(hashes), add) if len(hashes) else np.zeros(0)
    rate = n_toxic / max(1, n_toxic + n_other)
    leaning = (yes + PRIOR * rate) / (yes + no + PRIOR) >= LEANS
    return Lexicon(hashes[leaning], yes[leaning], no[leaning], rate)


def train_toxicity_model(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, and 0 or 1) and the texts of these documents."""
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    # Thinned by a hash first, so that not all labels are sorted for the limit.
    thinned = known.where(hash_share("doc_id") * known.count() < 2 * MAX_ROWS)
    chosen = thinned.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_ROWS)
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    # The sample's size is bounded, so it may be sent to all tasks.
    sample = saved(texts.join(F.broadcast(chosen), "doc_id"), "labelled")
    lexicon = learn_lexicon(sample)
    if lexicon.rate in (0, 1):
        return ToxicityModel(lexicon, None, None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = _features(batch[2], lexicon, batch[1].to_numpy())
            yield pa.RecordBatch.from_pydict({"part": batch[0], "label": batch[1].cast(pa.float64()), "features": pa.array(list(features), pa.list_(pa.float64()))})

    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(CALIBRATION)).cast("int")
    rows = sample.select(part, "label", "text").mapInArrow(read, "part int, label double, features array<double>")
    rows = saved(rows, "features").withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, minInstancesPerNode=3, seed=7).fit(rows.where("part > 0"))
    margins = trees.transform(rows).select("part", "label", vector_to_array("rawPrediction")[1].alias("margin"))
    held = margins.where("part = 0")
    # A sample too small to hold back both labels calibrates on itself.
    held = held if held.select("label").distinct().count() == 2 else margins
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="margin").fit(held))


def score_toxicity(documents: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, ``score`` (probability that it is toxic) and ``predicted`` (1 from ``TOXIC_FROM`` on)."""
    source = documents.select(F.col(doc_id), F.col(text).cast("string"))
    if model.trees is None:
        scored = source.select(doc_id, F.lit(model.lexicon.rate).alias("score"))
    else:
        sent = documents.sparkSession.sparkContext.broadcast(model.lexicon)

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([batch[0], pa.array(list(_features(batch[1], sent.value)), pa.list_(pa.float64()))], ["_id", "_features"])

        rows = source.mapInArrow(read, f"_id {source.schema[0].dataType.simpleString()}, _features array<double>")
        margins = model.trees.transform(rows.select("_id", array_to_vector("_features").alias("features")))
        margins = margins.select("_id", vector_to_array("rawPrediction")[1].alias("margin"))
        scored = model.calibration.transform(margins).select(F.col("_id").alias(doc_id), F.col("prediction").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
