"""Pairs of names at most one edit apart, found by an index instead of all pairs.

Cut the right-hand name into two halves.  One edit changes at most one of them,
so the left-hand name still begins with the first half or ends with the second.
Joining on (block, length, half) therefore finds every such pair, and the work
grows with the number of names that share a half, not with all pairs of a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toponym.functions.distance import edit_distance


def _halves(name: Column, length: Column) -> Column:
    """The first and second half that a name of ``length`` has if it shares them with ``name``."""
    first = F.floor(length / 2).cast("int")
    return F.array(
        F.struct(length.alias("len"), F.lit(0).alias("half"), F.left(name, first).alias("part")),
        F.struct(length.alias("len"), F.lit(1).alias("half"), F.right(name, length - first).alias("part")),
    )


def one_edit_pairs(left: DataFrame, right: DataFrame, min_edits: int = 1) -> DataFrame:
    """All pairs of a block with ``min_edits <= edits <= 1``: ``blk``, ``a``, ``b``, ``edits``.

    ``left`` has distinct ``blk, a`` and ``right`` distinct ``blk, b``; rows with
    a null take no part.
    """
    near = F.flatten(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda k: _halves(F.col("a"), F.length("a") + k)))
    lhs = left.dropna().select("blk", "a", F.explode(F.filter(near, lambda h: h["len"] >= 0)).alias("h")).select("blk", "a", "h.*")
    rhs = right.dropna().select("blk", "b", F.explode(_halves(F.col("b"), F.length("b"))).alias("h")).select("blk", "b", "h.*")
    first = F.floor(F.col("len") / 2).cast("int")
    # A pair that shares both halves is taken from the first.
    once = (F.col("half") == 0) | (F.left("a", first) != F.left("b", first))
    pairs = lhs.join(rhs, ["blk", "len", "half", "part"]).where(once)
    pairs = pairs.withColumn("edits", edit_distance(F.col("a"), F.col("b"), F.lit(1)))
    return pairs.where(F.col("edits") >= min_edits).select("blk", "a", "b", "edits")
