"""Quality rules: keep documents whose text is distributed like its language.

For every language the corpus gives two reference histograms over all of its
documents: character classes, and common words.  A document is compared with
each language by the Jensen-Shannon distance (0 equal, 1 disjoint) and judged
against the nearest one, so a missing or wrong language label does no harm.
Short texts have noisy histograms: character classes are compared from
``MIN_CHARS`` characters on and words from ``MIN_WORDS`` words on, and below
these lengths a histogram rejects nothing.

Plain rules come first: a document fails with fewer than 20 words, or when over
30 percent of its words lie in eight-word windows that occur more than once.

A null text counts as empty and fails.  Rows are judged one by one, so repeated
rows get equal results; an empty table gives an empty result; other columns
are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponym.llm.tables import summed
from toponym.llm.words import Words, mix, slices

MIN_CHARS = 100
MIN_WORDS = 40
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.42

# Languages that get a reference, most frequent first.
MAX_LANGUAGES = 500
# Words are counted in so many hashed bins; the fullest bins are the common words.
WORD_BINS = 4096
COMMON_WORDS = 64
# A common word makes up at least this share of its language's words.
COMMON_SHARE = 0.005

_SYMBOLS = b"#*$%&|<>"
_CLASSES = 7  # white space, a-z, A-Z, digits, punctuation, other symbols, beyond ASCII
_CLASS = np.full(256, 5, np.uint8)
_CLASS[:33] = 0
_CLASS[97:123] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[list(b".,;:!?'\"()-")] = 4
_CLASS[192:] = 6
_CLASS[128:192] = 7  # continues a character that is already counted
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(_SYMBOLS)] = True

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "class_distance double, word_distance double, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class References:
    """Per language: shares of character classes, the common words' bins, and their shares and the rest's."""

    classes: np.ndarray
    bins: np.ndarray
    words: np.ndarray


def _per_row(flags: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many flags are set between each bound and the next."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[rows])


def _classes(words: Words) -> np.ndarray:
    n = len(words.rows) - 1
    row = np.repeat(np.arange(n), np.diff(words.rows))
    return np.bincount(row * 8 + _CLASS[words.bytes], minlength=n * 8).reshape(n, 8)[:, :_CLASSES]


def _bins(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(WORD_BINS)).astype(np.int64)


def language_references(documents: DataFrame, text: str = "text", lang: str = "lang") -> References:
    """Histograms of each language over all its documents."""
    counts = documents.where(F.col(lang).isNotNull()).groupBy(lang).count()
    langs = [r[0] for r in counts.orderBy(F.desc("count"), lang).limit(MAX_LANGUAGES).collect()]
    width = _CLASSES + WORD_BINS

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        of = pc.fill_null(pc.index_in(batch[1], pa.array(langs, pa.string())), -1).to_numpy(zero_copy_only=False)
        table = total.reshape(len(langs), width)
        for first, end, words in slices(batch[0]):
            known = of[first:end]
            np.add.at(table[:, :_CLASSES], known[known >= 0], _classes(words)[known >= 0])
            by_word = known[words.row]
            cell = by_word * WORD_BINS + _bins(words)
            table[:, _CLASSES:] += np.bincount(cell[by_word >= 0], minlength=len(langs) * WORD_BINS).reshape(-1, WORD_BINS)

    if not langs:
        return References(np.zeros((0, _CLASSES)), np.zeros((0, COMMON_WORDS), np.int64), np.zeros((0, COMMON_WORDS + 1)))
    table = summed(documents.select(F.col(text).cast("string"), F.col(lang).cast("string")), len(langs) * width, add)
    table = table.reshape(len(langs), width)
    classes, words = table[:, :_CLASSES], table[:, _CLASSES:]
    bins = np.argsort(-words, axis=1, kind="stable")[:, :COMMON_WORDS]
    common = np.take_along_axis(words, bins, axis=1)
    common[common < COMMON_SHARE * words.sum(axis=1, keepdims=True)] = 0
    rest = words.sum(axis=1, keepdims=True) - common.sum(axis=1, keepdims=True)
    shares = lambda x: x / np.maximum(x.sum(axis=1, keepdims=True), 1)
    return References(shares(classes), bins, shares(np.hstack([common, rest])))


def _distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts to one distribution."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _repeated_words(words: Words, size: int = 8) -> np.ndarray:
    """Per row, the words inside ``size``-word windows that occur at least twice in it."""
    at, h = words.windows(size)
    _, which, n = np.unique(mix(h + words.row[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    step = np.zeros(len(words.start) + 1, np.int64)
    again = at[n[which] > 1]
    np.add.at(step, again, 1)
    np.add.at(step, again + size, -1)
    return _per_row(np.cumsum(step[:-1]) > 0, words.first)


def _repeated_lines(words: Words) -> np.ndarray:
    """Per row, the lines that hold a word and equal an earlier line."""
    n = len(words.bytes)
    begins = np.union1d(words.rows, np.flatnonzero(words.bytes == 10) + 1)
    begins = begins[begins < n]
    ends = np.append(begins[1:], n)
    ends = ends - (words.bytes[ends - 1] == 10) if len(ends) else ends
    full = np.searchsorted(words.start, ends) > np.searchsorted(words.start, begins)
    begins, ends = begins[full], ends[full]
    row = np.searchsorted(words.rows, begins, "right") - 1
    h = mix(words.span_hashes(begins, ends) + row.astype(np.uint64))
    _, first = np.unique(h, return_index=True)
    rows = len(words.rows) - 1
    return np.bincount(row, minlength=rows) - np.bincount(row[first], minlength=rows)


def _measure(words: Words, refs: References) -> dict[str, np.ndarray]:
    n = len(words.rows) - 1
    inside = np.zeros(len(words.bytes) + 1, np.int64)
    np.add.at(inside, words.start, 1)
    np.add.at(inside, words.end, -1)
    characters = (words.bytes & 0xC0) != 0x80
    classes = _classes(words)
    class_distance, word_distance = np.ones(n), np.ones(n)
    for reference, bins, common in zip(refs.classes, refs.bins, refs.words, strict=True):
        class_distance = np.minimum(class_distance, _distance(classes, reference))
        slot = np.full(WORD_BINS, len(bins))
        slot[bins[common[:-1] > 0]] = np.flatnonzero(common[:-1] > 0)
        counts = np.bincount(words.row * (len(bins) + 1) + slot[_bins(words)], minlength=n * (len(bins) + 1))
        word_distance = np.minimum(word_distance, _distance(counts.reshape(n, -1), common))
    n_words, repeated = words.counts, _repeated_words(words)
    failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    strange = (classes.sum(axis=1) >= MIN_CHARS) & (class_distance > MAX_CLASS_DISTANCE)
    strange |= (n_words >= MIN_WORDS) & (word_distance > MAX_WORD_DISTANCE)
    return {
        "n_words": n_words,
        "word_chars": _per_row((np.cumsum(inside[:-1]) > 0) & characters, words.rows),
        "n_symbols": _per_row(_IS_SYMBOL[words.bytes], words.rows),
        "n_dup_lines": _repeated_lines(words),
        "n_repeat_words": repeated,
        "class_distance": class_distance,
        "word_distance": word_distance,
        "base_failed": failed,
        "kept": ~failed & ~(strange & bool(len(refs.classes))),
    }


def _judged(column: pa.Array, refs: References) -> dict[str, np.ndarray]:
    parts = [_measure(words, refs) for _, _, words in slices(column)]
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]} if parts else {}


def quality_measures(documents: DataFrame, refs: References, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, the measures, and whether the rules keep it."""
    source = documents.select(F.col(doc_id), F.col(text).cast("string"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({doc_id: batch[0], **_judged(batch[1], refs)})

    return source.mapInArrow(judge, f"`{doc_id}` {source.schema[0].dataType.simpleString()}, {MEASURES}")


def passing_documents(documents: DataFrame, refs: References, text: str = "text") -> DataFrame:
    """The rows of ``documents``, with all their columns, that the rules keep."""
    at = documents.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_judged(batch[at], refs)["kept"]))

    return documents.mapInArrow(keep, documents.schema)
