"""Find stretches of a text that repeat with a fixed period, and keep one period of each.

Looping model output, boilerplate tables and stuck scrapers leave runs such as
``a b c a b c a b c``.  A run is a stretch of consecutive words whose smallest
period is ``period``, at least ``MIN_WORDS`` words long and ``MIN_REPEATS``
periods long, that no neighbouring word extends with the same period.

Runs come from the enhanced suffix array of the words (Stoye and Gusfield's
branching tandem repeats, without a tree).  For each interval of suffixes that
share ``depth`` words, only the suffixes outside its largest child are looked
at: if the suffix ``depth`` words further on or back lies in the same interval
and the next words differ, a square with that period ends there.  A run has one
such square, at its end; rotating it to the left gives the run's start.

Documents in which no window of words occurs twice can't hold a run and skip the
suffix array.  Time grows with ``n log n`` of a text's ``n`` words, also when the
whole text is one long run, and memory with 100 to 200 bytes per word.  Rows are
handled one by one: repeated rows and ids give a result each, and columns other
than the id and the text are ignored.  A null or empty text has no runs and
collapses to an empty text; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponym.llm.words import SLICE_BYTES, mix, text_bytes

MIN_WORDS = 24
MIN_REPEATS = 3
# Any run holds two copies of a window of this many words, one period apart.
_WINDOW = MIN_WORDS - MIN_WORDS // MIN_REPEATS
_SPACE = r"[\x20\x09-\x0D]+"
_U = np.uint64


def _pieces(column: pa.Array) -> Iterator[pa.Array]:
    """The column in pieces of about ``SLICE_BYTES``; a longer text is a piece of its own."""
    at, first = text_bytes(column)[1], 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        yield column.slice(first, end - first)
        first = end


def _words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and the row of each."""
    parts = pc.split_pattern_regex(column.fill_null(""), _SPACE)
    words, rows = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = pc.not_equal(words, "")
    return words.filter(real), rows.filter(real).to_numpy()


def _rows_with_repeats(symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows in which some window of ``_WINDOW`` words occurs twice."""
    n = len(symbols) - _WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    spread, windows = mix(symbols.astype(_U)), np.zeros(n, _U)
    for k in range(_WINDOW):
        windows = windows * _U(0x9E3779B97F4A7C15) + spread[k : k + n]
    ordered = np.sort(windows)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(0, np.int64)
    found = again[np.minimum(np.searchsorted(again, windows), len(again) - 1)] == windows
    return np.unique(rows[:n][found])


def _suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted suffixes, the rank of each suffix, and the words that neighbours in the order share."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    levels, reach = [rank], 1  # ranks by the first 1, 2, 4, ... words
    while rank.max() + 1 < n:
        key = rank * (n + 1)
        key[:-reach] += rank[reach:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        levels.append(rank)
        reach *= 2
    suffixes = np.argsort(rank)
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        level = np.append(levels[k], -1)
        step = (level[a] == level[b]).astype(np.int64) << k
        a, b, shared = np.minimum(a + step, n), np.minimum(b + step, n), shared + step
    return suffixes, rank, shared


def _last_smaller(values: np.ndarray) -> np.ndarray:
    """For each value the place of the last smaller one before it, or -1."""
    values, stack, out = values.tolist(), [], []
    for at, value in enumerate(values):
        while stack and values[stack[-1]] >= value:
            stack.pop()
        out.append(stack[-1] if stack else -1)
        stack.append(at)
    return np.array(out, np.int64)


def _small_children(shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranks of the suffixes outside the largest child of their interval, with its depth, first and last rank.

    A suffix comes once per interval that it lies in, at most ``log n`` times.
    """
    n = len(shared)
    first, last = _last_smaller(shared) + 1, n - 1 - _last_smaller(shared[::-1])[::-1]
    cut = np.flatnonzero(shared > 0)  # children are parted where exactly the interval's depth is shared
    cut = cut[np.argsort(first[cut] * (n + 1) + last[cut], kind="stable")]
    new = np.append(True, (np.diff(first[cut]) != 0) | (np.diff(last[cut]) != 0))[: len(cut)]
    group = np.cumsum(new) - 1
    ends = cut[np.append(new[1:], True)[: len(cut)]]  # the last cut of each interval
    begin = np.concatenate([np.where(new, first[cut], np.append(0, cut[:-1] + 1)[: len(cut)]), ends + 1])
    size = np.concatenate([cut, last[ends]]) - begin + 1
    owner, at = np.concatenate([group, np.arange(len(ends))]), np.concatenate([cut, ends])
    by_size = np.lexsort((-size, owner))
    small = by_size[np.append(False, np.diff(owner[by_size]) == 0)[: len(by_size)]]
    size, at = size[small], np.repeat(at[small], size[small])
    ranks = np.arange(size.sum()) + np.repeat(begin[small] - np.cumsum(size) + size, size)
    return ranks, shared[at], first[at], last[at]


def _run_start(symbols: np.ndarray, start: int, period: int) -> int:
    """Where the stretch that has ``period`` and covers ``start`` begins."""
    step = period
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(symbols[low:start] != symbols[low + period : start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, 2 * step
    return start


def find_runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs in a sequence of whole numbers: start, length and period, in this order."""
    if len(symbols) < MIN_WORDS:
        return []
    suffixes, rank, shared = _suffix_array(symbols)
    ranks, depth, first, last = _small_children(shared)
    at, padded = suffixes[ranks], np.append(symbols, symbols.max() + 1)
    found = []
    for square in (at, at - depth):
        # Both halves of the square, and the period before it, begin with the interval's words.
        ok = (square >= depth) & (square + depth < len(symbols))
        square, period, low, high = square[ok], depth[ok], first[ok], last[ok]
        ok = np.logical_and.reduce([(rank[p] >= low) & (rank[p] <= high) for p in (square, square + period, square - period)])
        square, period = square[ok], period[ok]
        ok = padded[square + period] != padded[square + 2 * period]
        found.append(np.stack([square[ok] + 2 * period[ok], period[ok]]))
    end, period = np.unique(np.concatenate(found, axis=1), axis=1)
    for back in range(1, MIN_WORDS):  # short periods must last for the least length
        before = end - back - period
        ok = (back + period > MIN_WORDS) | ((before >= 0) & (symbols[np.maximum(before, 0)] == symbols[end - back]))
        end, period = end[ok], period[ok]
    runs: list[tuple[int, int, int]] = []
    here: list[tuple[int, int]] = []  # length and period of the runs that end at the same word
    last_end = -1
    for e, p in zip(end.tolist(), period.tolist(), strict=True):
        if e != last_end:
            here, last_end = [], e
        # A multiple of a period found already describes the same run.
        if not any(p % q == 0 and length >= p for length, q in here):
            start = _run_start(symbols, e - 2 * p, p)
            here.append((e - start, p))
            runs.append((start, e - start, p))
    return sorted(runs)


def _collapse(column: pa.Array) -> tuple[list[list[dict[str, int]]], pa.Array]:
    """Per text its runs, and its words without the repeats."""
    words, rows = _words(column)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    symbols = codes + rows * (len(words) + 1)  # no word is shared between texts
    begin = np.searchsorted(rows, np.arange(len(column) + 1))
    runs: list[list[dict[str, int]]] = [[] for _ in range(len(column))]
    keep = np.ones(len(words), np.int64)
    looked = _rows_with_repeats(symbols, rows)
    if len(looked):
        places = np.flatnonzero(np.isin(rows, looked))
        drop = np.zeros(len(words) + 1, np.int64)
        for start, length, period in find_runs(symbols[places]):
            row, at = int(rows[places[start]]), int(places[start])
            runs[row].append({"start": at - int(begin[row]), "length": length, "period": period})
            drop[at + period] += 1
            drop[at + length] -= 1
        keep = np.cumsum(drop)[:-1] == 0
    kept = words.filter(pa.array(keep.astype(bool)))
    offsets = np.append(0, np.cumsum(keep))[begin]
    return runs, pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), kept), " ")


def collapse_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, ``runs`` (first word from 0, length and period in words) and ``collapsed``.

    ``collapsed`` is the text without the words that repeat a run's first
    period, its other words joined by one space.
    """
    source = documents.select(F.col(doc_id), F.col(text).cast("string"))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for piece in _pieces(batch[1]):
                runs, collapsed = _collapse(piece)
                ids = batch[0].slice(done, len(piece))
                done += len(piece)
                yield pa.RecordBatch.from_arrays([ids, pa.array(runs, kind), collapsed], [doc_id, "runs", "collapsed"])

    schema = f"`{doc_id}` {source.schema[0].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return source.mapInArrow(collapse, schema)
