"""Candidates for names a few edits apart, found by an index of halves in place of all pairs.

Cut a name into two halves.  Of ``k`` edits, either at most ``(k - 1) // 2`` fall
on the first half or at most ``k // 2`` on the second, so up to three edits leave
one half with at most one edit.  Two texts one edit apart are equal once the right
character is left out of the longer one, or one of each.  The index therefore holds
both halves of every name, whole and with each character left out, as hashes; equal
hashes of different texts only add candidates, which the caller measures.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Most edits that the index finds.
MOST_EDITS = 3

# Candidates looked at together.
BATCH = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
# Told apart: first and second half, whole and with a character left out.
_KINDS = np.array([[0x2545F4914F6CDD1D, 0xD6E8FEB86659FD93], [0xA0761D6478BD642F, 0xE7037ED1A0B428DB]], np.uint64)
_SEEN = np.uint64((1 << 22) - 1)


def _beginnings(points: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, 2, ... characters of names of one length."""
    out = np.zeros((len(points), points.shape[1] + 1), np.uint64)
    for i in range(points.shape[1]):
        out[:, i + 1] = out[:, i] * _BASE + points[:, i] + np.uint64(1)
    return out


def _less_one(begin: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the first ``size`` characters with each of them left out."""
    powers = np.full(size + 1, _BASE)
    powers[0] = 1
    shift = np.cumprod(powers)[:size][::-1]
    return begin[:, :size] * shift + begin[:, size : size + 1] - begin[:, 1 : size + 1] * shift


def _signatures(counts: np.ndarray) -> np.ndarray:
    """Per name, a bit for each character and each time it occurs again; characters may share bits.

    A bit that only one of two names has stands for at least one character that the other lacks.
    """
    out = np.zeros(len(counts), np.uint64)
    for nth in range(min(int(counts.max(initial=0)), 8)):
        out |= np.packbits(np.roll(counts > nth, 23 * nth, axis=1), axis=1).view(np.uint64)[:, 0]
    return out


class HalfIndex:
    """The halves of names that are ordered by length."""

    def __init__(self, points: np.ndarray, starts: np.ndarray, lengths: np.ndarray, counts: np.ndarray):
        self.lengths, self.signatures = lengths, _signatures(counts)
        keys, names = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        sizes, first = np.unique(lengths, return_index=True)
        for size, begin, end in zip(sizes.tolist(), first, [*first[1:], len(lengths)]):
            rows = points[starts[begin] : starts[begin] + (end - begin) * size].reshape(end - begin, size)
            for half, part in enumerate((size // 2, size - size // 2)):
                hashes = _beginnings((rows[:, ::-1] if half else rows)[:, :part])
                found = np.hstack([hashes[:, part:] + _KINDS[half, 0], _less_one(hashes, part) + _KINDS[half, 1]])
                keys.append(found.ravel())
                names.append(np.repeat(np.arange(begin, end), part + 1))
        keys, names = np.concatenate(keys), np.concatenate(names)
        order = np.argsort(keys)
        self.names = names[order]
        self.keys, self.first, self.times = np.unique(keys[order], return_index=True, return_counts=True)
        self.seen = np.zeros(int(_SEEN) + 1, bool)
        self.seen[self.keys >> np.uint64(42)] = True

    def candidates(self, points: np.ndarray, counts: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers in ``points`` and of the index that may be up to ``k`` edits apart, each pair once.

        ``points`` holds names of one length, which is greater than ``k``, and
        ``counts`` how often each has the characters of 64 classes.
        """
        size = points.shape[1]
        rows, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

        def look_up(hashes: np.ndarray) -> None:
            at = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
            wanted = hashes.ravel()[at]
            place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            hit = self.keys[place] == wanted
            rows.append(at[hit] // hashes.shape[1])
            places.append(place[hit])

        for half in (0, 1):
            hashes = _beginnings(points[:, ::-1] if half else points)
            whole, less = _KINDS[half]
            for part in sorted({(n + half) // 2 for n in range(size - k, size + k + 1)}):
                if (k - 1 + half) // 2 == 0:
                    look_up(hashes[:, part : part + 1] + whole)
                    continue
                if part:
                    look_up(_less_one(hashes, part) + less)
                if part < size:
                    look_up(_less_one(hashes, part + 1) + whole)
        rows, places = np.concatenate(rows), np.concatenate(places)
        order = np.argsort(rows, kind="stable")
        rows, places = rows[order], places[order]
        ends = np.cumsum(self.times[places])
        signatures = _signatures(counts)
        done = 0
        while done < len(rows):
            # All candidates of a name are looked at together, so that repeated ones are seen.
            before = ends[done - 1] if done else 0
            to = np.searchsorted(ends, before + BATCH, "right")
            if to < len(rows):
                to = np.searchsorted(rows, rows[to])
            if to <= done:
                to = np.searchsorted(rows, rows[done], "right")
            times = self.times[places[done:to]]
            x = np.repeat(rows[done:to], times)
            y = self.names[np.repeat(self.first[places[done:to]] - (ends[done:to] - times - before), times) + np.arange(len(x))]
            ours, theirs = signatures[x], self.signatures[y]
            may = (np.bitwise_count(ours & ~theirs) <= k) & (np.bitwise_count(theirs & ~ours) <= k) & (np.abs(self.lengths[y] - size) <= k)
            pairs = np.unique(x[may] * len(self.lengths) + y[may])
            yield np.divmod(pairs, len(self.lengths))
            done = to
