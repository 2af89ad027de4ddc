"""Learn which characters people confuse, and find the name that is cheapest to reach.

The costs come from pairs of a typed and an intended name.  How a name turned into
the other is not known, so expectation-maximisation weighs all ways at once: each
round counts every insertion, deletion and substitution by its probability under
the last round's counts.  A cost is the logarithm of an edit's probability relative
to that of an edit never seen: 1 for the latter, less for frequent ones, and never
below ``LEAST_COST``.

This floor makes the search exact.  Names within ``k`` edits are compared first; any
other name costs at least ``(k + 1) * LEAST_COST``, so only typed names without a
cheaper one so far are searched again with twice the edits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toponym.operators.similarity import similar_pairs
from toponym.session import materialise

LEAST_COST = 0.5
ROUNDS = 5
# Edits of each kind assumed seen before any data.
PRIOR = 0.1
# An edit's two characters in one number; 0 stands for no character.
_BASE = 1 << 21


def _codes(names: list[str]) -> np.ndarray:
    """Names of one length as a matrix of character numbers."""
    return np.frombuffer("".join(names).encode("utf-32-le"), np.uint32).reshape(len(names), -1).astype(np.int64) + 1


def _same_lengths(a: pa.Array, b: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of pairs with the same two lengths, and both sides' characters."""
    a, b = a.to_pylist(), b.to_pylist()
    sizes = np.array([(len(x), len(y)) for x, y in zip(a, b, strict=True)]).reshape(-1, 2)
    for size in np.unique(sizes, axis=0):
        at = np.flatnonzero((sizes == size).all(axis=1))
        # Long names go in smaller portions.
        for part in np.array_split(at, -(-len(at) * int((size + 1).prod()) // 1_000_000)):
            yield part, _codes([a[i] for i in part]), _codes([b[i] for i in part])


class _Weights:
    """A value for each edit (typed character, intended character) in a table, and one for all others."""

    def __init__(self, edits: np.ndarray, values: np.ndarray, other: float, same: float) -> None:
        order = np.argsort(edits)
        self.edits, self.values, self.other, self.same = edits[order], values[order], other, same

    def of(self, typed: np.ndarray | int, intended: np.ndarray | int) -> np.ndarray:
        edits = np.asarray(typed * _BASE + intended)
        out = np.full(edits.shape, self.other)
        if len(self.edits):
            at = np.minimum(np.searchsorted(self.edits, edits), len(self.edits) - 1)
            out = np.where(self.edits[at] == edits, self.values[at], out)
        return np.where(np.asarray(typed) == intended, self.same, out)


def _paths(a: np.ndarray, b: np.ndarray, w: _Weights, join: Callable[[np.ndarray, np.ndarray], np.ndarray], start: float) -> np.ndarray:
    """Values of all ways from the first characters of ``a`` to those of ``b``, joined by ``join``."""
    drop, add, swap = w.of(a, 0), w.of(0, b), w.of(a[:, :, None], b[:, None, :])
    out = np.full((a.shape[1] + 1, b.shape[1] + 1, len(a)), start)
    out[0, 0] = 0
    for i in range(out.shape[0]):
        for j in range(out.shape[1]):
            if i:
                out[i, j] = join(out[i, j], out[i - 1, j] + drop[:, i - 1])
            if j:
                out[i, j] = join(out[i, j], out[i, j - 1] + add[:, j - 1])
            if i and j:
                out[i, j] = join(out[i, j], out[i - 1, j - 1] + swap[:, i - 1, j - 1])
    return out


def _expected_edits(a: np.ndarray, b: np.ndarray, w: _Weights) -> tuple[np.ndarray, np.ndarray]:
    """Edits that may have turned ``a`` into ``b``, with their probabilities; kept characters are edits to themselves."""
    before = _paths(a, b, w, np.logaddexp, -np.inf)
    after = _paths(a[:, ::-1], b[:, ::-1], w, np.logaddexp, -np.inf)[::-1, ::-1]
    ways = (
        (before[:-1] + after[1:], np.broadcast_to(a.T[:, None], after[1:].shape), 0),
        (before[:, :-1] + after[:, 1:], 0, np.broadcast_to(b.T[None], after[:, 1:].shape)),
        (before[:-1, :-1] + after[1:, 1:], a.T[:, None], b.T[None]),
    )
    edits, shares = [], []
    for value, typed, intended in ways:
        share = np.exp(value + w.of(typed, intended) - before[-1, -1])
        edit = np.broadcast_to(typed * _BASE + intended, share.shape)
        edits.append(edit[share > 1e-6])
        shares.append(share[share > 1e-6])
    return np.concatenate(edits), np.concatenate(shares)


def learn_edit_costs(pairs: DataFrame) -> DataFrame:
    """Costs from pairs of ``typed`` and ``intended`` names: one row per edit seen.

    Columns: typed (empty for an insertion), intended (empty for a deletion), cost.
    """
    pairs = materialise(pairs.select("typed", "intended").dropna())
    weights = _Weights(np.zeros(0, np.int64), np.zeros(0), np.log(1e-4), np.log(0.9))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_expected_edits(a, b, weights) for _, a, b in _same_lengths(*batch.columns)]
            if found:
                edits, at = np.unique(np.concatenate([e for e, _ in found]), return_inverse=True)
                yield pa.RecordBatch.from_pydict({"edit": edits, "times": np.bincount(at, np.concatenate([s for _, s in found]), len(edits))})

    counted = pa.table({"edit": pa.array([], pa.int64()), "cost": pa.array([], pa.float64())})
    for _ in range(ROUNDS):
        # One row per two characters seen together.
        counted = pairs.mapInArrow(count, "edit long, times double").groupBy("edit").agg(F.sum("times").alias("times")).toArrow()
        edits, times = counted["edit"].to_numpy(), counted["times"].to_numpy()
        kept = edits // _BASE == edits % _BASE
        n_kept, edits, times = times[kept].sum(), edits[~kept], times[~kept]
        kinds = len(np.unique(edits // _BASE)) * len(np.unique(edits % _BASE)) + 1
        total = times.sum() + PRIOR * kinds
        changed = np.log((times.sum() + 1) / (times.sum() + n_kept + 2))
        weights = _Weights(edits, np.log((times + PRIOR) / total) + changed, np.log(PRIOR / total) + changed, np.log1p(-np.exp(changed)))
    unseen = weights.other - changed
    cost = np.clip((weights.values - changed) / unseen, LEAST_COST, 1.0)
    rows = pa.table({"edit": weights.edits, "cost": cost})
    letter: Callable[[Column], Column] = lambda code: F.when(code == 0, "").otherwise(F.decode(F.unhex(F.lpad(F.hex(code - 1), 8, "0")), "UTF-32"))
    return pairs.sparkSession.createDataFrame(rows).select(letter(F.floor(F.col("edit") / _BASE)).alias("typed"), letter(F.col("edit") % _BASE).alias("intended"), "cost")


def _weighted(pairs: DataFrame, costs: DataFrame) -> DataFrame:
    """``pairs`` (``blk``, ``a``, ``b``) with the ``cost`` of the cheapest way from ``a`` to ``b``."""
    table = costs.toArrow()
    first = [np.array([ord(c) + 1 if c else 0 for c in table[side].to_pylist()], np.int64) for side in ("typed", "intended")]
    weights = _Weights(first[0] * _BASE + first[1], table["cost"].to_numpy(), 1.0, 0.0)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cost = np.zeros(batch.num_rows)
            for at, a, b in _same_lengths(batch["a"], batch["b"]):
                cost[at] = _paths(a, b, weights, np.minimum, np.inf)[-1, -1]
            # Rounded, so that ways of equal cost tie whatever their order.
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cost.round(9))], ["blk", "a", "b", "cost"])

    return pairs.select("blk", "a", "b").mapInArrow(weigh, "blk string, a string, b string, cost double")


def cheapest_names(typed: DataFrame, names: DataFrame, costs: DataFrame) -> DataFrame:
    """For each typed name (``blk``, ``a``) the name ``b`` of its block that is cheapest to reach, and the ``cost``.

    ``names`` has ``blk`` and ``b``; empty names are no candidates, ties go to the
    smallest.  Typed names whose block has no names are left out.
    """
    names = materialise(names.where("b != ''"))
    left = materialise(typed.dropna().distinct().join(names.select("blk").distinct(), "blk", "left_semi"))
    longest = left.select(F.length("a").alias("n")).union(names.select(F.length("b"))).agg(F.max("n")).first()[0] or 0
    done, edits = [], 2
    while not left.isEmpty():
        pairs = _weighted(similar_pairs(left, names, lambda n, k=edits: F.lit(k), min_edits=0), costs)
        best = materialise(pairs.groupBy("blk", "a").agg(F.min(F.struct("cost", "b")).alias("best")).select("blk", "a", "best.b", "best.cost"))
        # Unseen names have more edits.
        sure = best if edits >= longest else best.where(F.col("cost") < (edits + 1) * LEAST_COST)
        done.append(sure)
        left = materialise(left.join(sure, ["blk", "a"], "left_anti"))
        edits *= 2
    if not done:
        return left.select("blk", "a", F.col("a").alias("b"), F.lit(0.0).alias("cost"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out
