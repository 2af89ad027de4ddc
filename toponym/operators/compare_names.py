"""Edit distances between two lists of names, many pairs at once.

Two steps, both on whole arrays.  Names that may have up to three edits are
looked up in an index (``half_index``).  For larger budgets, a matrix product of
the names' character counts gives how many characters each pair has in common;
every edit costs at most one of them, so pairs with too few are out.  The pairs left get
their distance from Myers' bit-vector algorithm, which keeps a column of the
distance table in 64-bit words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from toponym.operators.half_index import MOST_EDITS, HalfIndex

# Longest name whose column fits one word; longer ones take several.
WORD = 64

# Characters are counted in this many classes.  Characters that share a class
# can only make a pair look closer, so no pair is lost.
CLASSES = 64

# From this many names of similar length on, the index is faster than comparing all.
INDEXED_NAMES = 1 << 13

# A character that fewer names have (or have as often) is left out of the matrix product.
LEAST_SHARE = 0.001

# Pairs weighed by one matrix product, names in it, names looked up together, and distances taken at once.
TILE_PAIRS = 1 << 18
TILE_NAMES = 1024
LOOKED_UP_NAMES = 1 << 13
BATCH = 1 << 14


class _Names:
    """Names ordered by length, as one array of code points."""

    def __init__(self, names: pa.ChunkedArray, lengths: pa.ChunkedArray):
        lengths = lengths.to_numpy()
        self.order = np.argsort(lengths, kind="stable")
        self.lengths = lengths[self.order].astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        text = "".join(names.take(pa.array(self.order)).to_pylist())
        self.points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        cells = np.repeat(np.arange(len(self.order)) * CLASSES, self.lengths) + self.points % CLASSES
        self.counts = np.bincount(cells, minlength=len(self.order) * CLASSES).reshape(-1, CLASSES)


def _weights(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices, a row per name, whose product is the most characters that each pair can have in common.

    Characters that fewer than ``least`` of the right-hand names have count as common if the left-hand name has
    them.  The last column is 1 on the left and free on the right, for what the caller takes off.
    """
    most = np.minimum(left.max(axis=0, initial=0), right.max(axis=0, initial=0))
    kind = np.repeat(np.arange(CLASSES), most)
    nth = np.arange(len(kind)) - np.repeat(np.cumsum(most) - most, most)
    theirs = right[:, kind] > nth
    usual = theirs.mean(axis=0) >= least
    ours = left[:, kind] > nth
    others = ours[:, ~usual].sum(axis=1, dtype=np.float32)
    ones = np.ones(len(left), np.float32), np.ones(len(right), np.float32)
    return np.column_stack([ours[:, usual], others, ones[0]]), np.column_stack([theirs[:, usual], ones[1], ones[1]])


def _positions(codes: np.ndarray, alphabet: int) -> np.ndarray:
    """Per name (row) and character (column): the positions that hold it, as bits; longer names have columns for each word."""
    size = codes.shape[1]
    word = np.uint32 if size <= 32 else np.uint64
    bits = np.zeros((len(codes), max(1, -(-size // WORD)) * alphabet), word)
    rows = np.arange(len(codes))
    for i in range(size):
        bits[rows, i // WORD * alphabet + codes[:, i]] |= word(1 << i % WORD)
    return bits


def _distances(bits: np.ndarray, rows: np.ndarray, sizes: int | np.ndarray, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Edit distance of each pair: a row of ``bits``, a name with this pair's or all pairs' size, and a stretch of ``codes``."""
    # By length, so that the pairs with characters left are the last ones.
    order = np.argsort(lengths.astype(np.uint16) if lengths.max(initial=0) < 1 << 16 else lengths, kind="stable")
    row, starts, lengths = rows[order] * bits.shape[1], starts[order], lengths[order]
    words = max(1, -(-int(np.max(sizes, initial=0)) // WORD))
    alphabet, one, top = bits.shape[1] // words, bits.dtype.type(1), bits.dtype.type(WORD - 1)
    bits = bits.ravel()
    all_up, all_down = np.full((words, len(rows)), ~(one ^ one)), np.zeros((words, len(rows)), bits.dtype)
    for j, left in enumerate(np.searchsorted(lengths, np.arange(lengths.max(initial=0)), "right").tolist()):
        at = row[left:] + codes[starts[left:] + j]
        above_more, above_less = one, None
        for word in range(words):
            up, down = all_up[word, left:], all_down[word, left:]
            same = bits[at + word * alphabet] if word else bits[at]
            if word:
                same |= above_less
            level = (((same & up) + up) ^ up) | same | down
            more, less = down | ~(level | up), up & level
            next_more, next_less = (more >> top, less >> top) if word + 1 < words else (None, None)
            more, less = (more << one) | above_more, less << one
            if word:
                less |= above_less
            all_up[word, left:], all_down[word, left:] = less | ~(level | more), more & level
            above_more, above_less = next_more, next_less
    # The last column begins at the other name's length and goes up or down by one in each row.
    total = lengths.astype(np.int64)
    ends = np.array([(1 << n) - 1 for n in range(WORD + 1)], np.uint64).astype(bits.dtype)
    sizes = sizes[order] if isinstance(sizes, np.ndarray) else sizes
    for word in range(words):
        column = ends[np.clip(sizes - word * WORD, 0, WORD)]
        total += np.bitwise_count(all_up[word] & column)
        total -= np.bitwise_count(all_down[word] & column)
    edits = np.empty(len(rows), np.int64)
    edits[order] = total
    return edits


def _sharing(ours: np.ndarray, theirs: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers of the pairs that lack at most ``k`` characters, and how many they lack at least.

    The last column of ``theirs`` takes off the length of each pair's longer name.
    """
    step, found, waiting = max(1, TILE_PAIRS // len(ours)), [], 0
    for at in range(0, len(theirs), step):
        tile = theirs[at : at + step]
        spare = (ours @ tile.T).ravel()
        near = np.flatnonzero(spare >= -k)
        x, y = np.divmod(near, len(tile))
        found.append((x, y + at, -spare[near]))
        waiting += len(near)
        if waiting >= TILE_PAIRS or at + step >= len(theirs):
            yield tuple(np.concatenate(part) for part in zip(*found))
            found, waiting = [], 0


def close_pairs(a: pa.Table, b: pa.Table, min_edits: int, only_closest: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers in ``a`` and ``b`` of the pairs with ``min_edits <= edits <= k``, and their edits.

    With ``only_closest``, each ``a`` keeps the pairs with its fewest edits.

    ``a`` has columns ``a``, ``len_a`` and the budget ``k``, which is the same for
    names of one length; ``b`` has ``b`` and ``len_b``.
    """
    left, right = _Names(a["a"], a["len_a"]), _Names(b["b"], b["len_b"])
    budget = a["k"].to_numpy()[left.order]
    alphabet, codes = np.unique(right.points, return_inverse=True)
    # Names are read up to the longest one's length, so the last ones need room behind them.
    codes = np.concatenate([codes, np.zeros(right.lengths[-1], codes.dtype)])
    found = [(np.zeros(0, np.int64),) * 3]
    fewest = np.full(len(left.lengths), np.iinfo(np.int64).max)
    long = []
    index = weights = None

    def coded(points: np.ndarray) -> np.ndarray:
        """Places of characters in the alphabet; those that aren't in it get the one after its end."""
        known = np.minimum(np.searchsorted(alphabet, points), max(len(alphabet) - 1, 0))
        return np.where(alphabet[known] == points, known, len(alphabet)) if len(alphabet) else np.zeros_like(known)

    def looked_up(points: np.ndarray, at: int, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, None, int]]:
        """Candidates from the index; for the closest, first those one edit away, then two, and so on for names without any."""
        for most in range(1, k + 1) if only_closest else [k]:
            still = np.flatnonzero(fewest[at : at + len(points)] >= most)
            for x, y in index.candidates(points[still], left.counts[at : at + len(points)][still], most):
                yield still[x], y, None, most

    # The names that fit a word, and those within their reach.
    short = np.searchsorted(left.lengths, WORD, "right")
    near = np.searchsorted(right.lengths, (left.lengths + budget)[:short].max(initial=0), "right")
    sizes, first = np.unique(left.lengths, return_index=True)
    for size, begin, end in zip(sizes.tolist(), first, [*first[1:], len(left.lengths)]):
        k = int(budget[begin])
        lo, hi = np.searchsorted(right.lengths, [size - k, size + k + 1])
        if lo == hi:
            continue
        indexed = 1 <= k <= MOST_EDITS and k < size <= WORD and hi - lo >= INDEXED_NAMES
        if indexed:
            index = index or HalfIndex(right.points, right.starts, right.lengths, right.counts)
            lo = 0
        elif size <= WORD:
            weights = weights or _weights(left.counts[:short], right.counts[:near], LEAST_SHARE)
            ours, theirs = weights[0][begin:end], weights[1][lo:hi]
        else:
            ours, theirs = _weights(left.counts[begin:end], right.counts[lo:hi], 0)
        if not indexed:
            theirs[:, -1] = -np.maximum(right.lengths[lo:hi], size)
        step = LOOKED_UP_NAMES if indexed else TILE_NAMES
        for at in range(begin, end, step):
            to = min(at + step, end)
            points = left.points[left.starts[at] : left.starts[at] + (to - at) * size].reshape(to - at, size)
            bits = None
            if indexed:
                candidates = looked_up(points, at, k)
            else:
                candidates = ((*pairs, k) for pairs in _sharing(ours[at - begin : to - begin], theirs, k))
            for x, y, lacking, most in candidates:
                if size > WORD:
                    long.append((x + at, y + lo, lacking))
                    continue
                if not len(x):
                    continue
                if bits is None:
                    bits = _positions(coded(points), len(alphabet) + 1)
                if only_closest and lacking is not None:
                    # Those that lack fewest come first: they may show that the others can't be closest.
                    order = np.argsort(lacking.astype(np.int16), kind="stable")
                    x, y, lacking = x[order], y[order], lacking[order]
                for i in range(0, len(x), BATCH):
                    p, q = x[i : i + BATCH] + at, y[i : i + BATCH] + lo
                    if only_closest and lacking is not None:
                        may = lacking[i : i + BATCH] <= fewest[p]
                        p, q = p[may], q[may]
                    edits = _distances(bits, p - at, size, codes, right.starts[q], right.lengths[q])
                    keep = (edits >= min_edits) & (edits <= most)
                    p, q, edits = p[keep], q[keep], edits[keep]
                    if only_closest:
                        np.minimum.at(fewest, p, edits)
                        keep = edits <= fewest[p]
                        p, q, edits = p[keep], q[keep], edits[keep]
                    found.append((p, q, edits))
    if long:
        # There are few names of each great length, so all are measured together.
        x, y, lacking = (np.concatenate(part) for part in zip(*long))
        order = np.lexsort((lacking, left.lengths[x] // WORD))
        for i in range(0, len(order), BATCH):
            p, q, least = x[order[i : i + BATCH]], y[order[i : i + BATCH]], lacking[order[i : i + BATCH]]
            p, q = p[least <= fewest[p]], q[least <= fewest[p]]
            names, row = np.unique(p, return_inverse=True)
            sizes = left.lengths[names]
            points = np.full((len(names), sizes.max(initial=0)), len(alphabet))
            inside = np.arange(points.shape[1]) < sizes[:, None]
            texts = left.points[(left.starts[names][:, None] + np.arange(points.shape[1]))[inside]]
            points[inside] = coded(texts)
            edits = _distances(_positions(points, len(alphabet) + 1), row, left.lengths[p], codes, right.starts[q], right.lengths[q])
            keep = (edits >= min_edits) & (edits <= budget[p])
            found.append((p[keep], q[keep], edits[keep]))
            if only_closest:
                np.minimum.at(fewest, p[keep], edits[keep])
    x, y, edits = (np.concatenate(part) for part in zip(*found))
    keep = edits <= fewest[x]
    return left.order[x[keep]], right.order[y[keep]], edits[keep]
