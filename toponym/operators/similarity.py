"""Similarity join within a blocking key, and the fuzzy-match operators on it.

The cost of fuzzy matching is the sum over blocks (countries) of
``left keys x right keys`` comparisons, and one block may hold a large
share of all keys.  A plain equi-join on the block would hand each country to
one task, so the join spreads every block over a grid of cells instead:

* per block, the left keys are split into ``pl = ceil(nl / chunk)`` hash
  buckets and the right keys into ``pr = ceil(nr / chunk)`` buckets;
* a left key goes to cells ``(block, i, 0..pr-1)`` and a right key to cells
  ``(block, 0..pl-1, j)``, so every left/right pair of a block meets in
  exactly one cell, and no cell holds many more than ``chunk * chunk`` pairs;
* both sides are hash-partitioned on ``(block, i, j)`` with an explicit
  partition count, which adaptive execution keeps (it would otherwise
  coalesce this small-in-bytes, CPU-heavy join into a few tasks), and the
  cogroup reuses that partitioning without another shuffle.

Inside a cell, names that may have up to three edits are looked up in an index,
and the others are compared as arrays (``compare_names``): a pair costs a
few nanoseconds unless its characters allow a match.  Names are copied once per
bucket of the other side, so a larger ``chunk`` shuffles less.  Inputs are read
twice (grid shape and grid sides), so callers should pass materialised key
tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toponym.functions.distance import (
    DEFAULT_TIERS,
    edit_budget,
    tier_label,
)
from toponym.operators.compare_names import close_pairs
from toponym.operators.half_index import MOST_EDITS
from toponym.operators.one_edit import one_edit_pairs
from toponym.session import materialise, shuffle_partitions

# Keys per grid bucket; a cell compares about CHUNK * CHUNK pairs.
DEFAULT_CHUNK = 8192

# Where only the index is used, a cell takes this many times the left and right keys.  A name is looked up
# once per cell, which hardly costs more among many names, and a neighbour in its cell ends its search.
INDEXED_CHUNKS = (4, 32)

# Pairs that one task of the join should weigh, if its cells are not larger.
PAIRS_PER_TASK = 60_000_000

# The grid-shape table has one row per block.  It is broadcast when a count
# shows at most this many rows (a few megabytes); beyond it, it is joined with
# a shuffle.
SHAPE_BROADCAST_ROWS = 200_000

_PAIRS = pa.schema([("blk", pa.string()), ("a", pa.string()), ("b", pa.string()), ("len_a", pa.int32()), ("edits", pa.int32())])


def similar_pairs(
    left: DataFrame,
    right: DataFrame,
    budget: Callable[[Column], Column],
    min_edits: int = 1,
    chunk: int = DEFAULT_CHUNK,
    partitions: int | None = None,
    only_closest: bool = False,
    chunks: tuple[int, int] = (1, 1),
) -> DataFrame:
    """All pairs of the same block with ``min_edits <= d <= budget(len(a))``.

    With ``only_closest``, pairs may be missing whose ``a`` has another with fewer edits.
    A cell takes ``chunks`` times ``chunk`` keys of the left and the right side.

    ``left`` has columns ``blk, a`` and ``right`` has ``blk, b``; both are
    expected to be distinct.  Rows with a null block or name take no part.
    Returns ``blk, a, b, len_a, edits``.
    """
    n = partitions or shuffle_partitions(left.sparkSession)
    rhs = right.where(F.col("blk").isNotNull() & F.col("b").isNotNull()).select("blk", "b", F.length("b").alias("len_b"))
    blocks = rhs.groupBy("blk").agg(F.count(F.lit(1)).alias("nr"), F.min("len_b").alias("lo"), F.max("len_b").alias("hi"))
    small = blocks.count() <= SHAPE_BROADCAST_ROWS

    def sized(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    # Names that are too long or too short for every name of their block go no further.
    lhs = (
        left.where(F.col("blk").isNotNull() & F.col("a").isNotNull())
        .select("blk", "a", F.length("a").alias("len_a"))
        .withColumn("k", budget(F.col("len_a")))
        .where(F.col("k") >= F.lit(max(min_edits, 0)))
        .join(sized(blocks), "blk")
        .where((F.col("len_a") + F.col("k") >= F.col("lo")) & (F.col("len_a") - F.col("k") <= F.col("hi")))
        .select("blk", "a", "len_a", "k")
    )
    shape = materialise(
        lhs.groupBy("blk").agg(F.count(F.lit(1)).alias("nl")).join(blocks, "blk").select(
            "blk",
            F.ceil(F.col("nl") / (chunks[0] * chunk)).cast("int").alias("pl"),
            F.ceil(F.col("nr") / (chunks[1] * chunk)).cast("int").alias("pr"),
            (F.col("nl") * F.col("nr")).alias("pairs"),
        )
    )
    pairs, cells = shape.agg(F.sum("pairs"), F.sum(F.col("pl").cast("long") * F.col("pr"))).first()
    n = max(n, min(-(-(pairs or 0) // PAIRS_PER_TASK), 4 * (cells or 0)))
    cell = ["blk", "i", "j"]
    shape = sized(shape.drop("pairs"))
    lhs = (
        lhs.join(shape, "blk")
        .withColumn("i", F.pmod(F.xxhash64("a"), F.col("pl")).cast("int"))
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("pr") - 1)))
        .select(*cell, "a", "len_a", "k")
        .repartition(n, *cell)
    )
    rhs = (
        rhs.join(shape, "blk")
        .withColumn("j", F.pmod(F.xxhash64("b"), F.col("pr")).cast("int"))
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("pl") - 1)))
        .select(*[F.col(c).alias(c) for c in cell], "b", "len_b")
        .repartition(n, *cell)
    )

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        if not a.num_rows or not b.num_rows:
            return _PAIRS.empty_table()
        x, y, edits = close_pairs(a, b, min_edits, only_closest)
        a, b = a.take(pa.array(x)), b.take(pa.array(y))
        return pa.table([a["blk"], a["a"], b["b"], a["len_a"], pa.array(edits, pa.int32())], schema=_PAIRS)

    return lhs.groupBy(*cell).cogroup(rhs.groupBy(*cell)).applyInArrow(compare, "blk string, a string, b string, len_a int, edits int")


def _residue_side(keys: DataFrame) -> DataFrame:
    return keys.select(F.col("Input_CountryCode").alias("blk"), F.col("normalized_city").alias("a"))


def _gazetteer_side(gaz_keys: DataFrame) -> DataFrame:
    return gaz_keys.select(
        F.col("Output_CountryCode").alias("blk"), F.col("normalized_geo_city").alias("b")
    )


def candidate_pairs(
    residue: DataFrame,
    gaz_keys: DataFrame,
    max_tier: int = max(DEFAULT_TIERS),
    tiers: Sequence[int] = DEFAULT_TIERS,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Every gazetteer key of the same country within ``max_tier`` percent edits.

    Candidates have ``d > 0`` and ``100 * d <= max_tier * len``.  Columns:
    Input_CountryCode, normalized_city, normalized_geo_city, edits, tier.
    """
    pairs = similar_pairs(
        _residue_side(residue),
        _gazetteer_side(gaz_keys),
        budget=lambda n: edit_budget(n, max_tier),
        min_edits=1,
        chunk=chunk,
    )
    usable = [t for t in tiers if t <= max_tier] or [max_tier]
    return pairs.select(
        F.col("blk").alias("Input_CountryCode"),
        F.col("a").alias("normalized_city"),
        F.col("b").alias("normalized_geo_city"),
        F.col("edits"),
        tier_label(F.col("edits"), F.col("len_a"), usable).alias("tier"),
    )


def closest(pairs: DataFrame) -> DataFrame:
    """Per input key, the candidate with fewest edits, then the smallest name.

    ``min`` over a struct plans as a partial and a final aggregate, so a key
    with many candidates is reduced before the shuffle.
    """
    best = pairs.groupBy("Input_CountryCode", "normalized_city").agg(
        F.min(F.struct("edits", "normalized_geo_city")).alias("best")
    )
    return best.select(
        "Input_CountryCode",
        "normalized_city",
        F.col("Input_CountryCode").alias("Output_CountryCode"),
        F.col("best.normalized_geo_city").alias("normalized_geo_city"),
        F.col("best.edits").alias("edits"),
    )


def best_candidate(
    residue: DataFrame,
    gaz_keys: DataFrame,
    max_tier: int = max(DEFAULT_TIERS),
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """The closest gazetteer key within ``max_tier`` for each residue key that has one.

    A name within a few edits can't be beaten by one further off: the index of
    halves settles the keys that have one, and only the others are compared
    with all names of similar length.
    """
    residue = materialise(residue)

    def closest_within(keys: DataFrame, most: int | None, chunks: tuple[int, int]) -> DataFrame:
        def budget(length: Column) -> Column:
            allowed = edit_budget(length, max_tier)
            return allowed if most is None else F.least(allowed, F.lit(most))

        pairs = similar_pairs(_residue_side(keys), _gazetteer_side(gaz_keys), budget, chunk=chunk, only_closest=True, chunks=chunks)
        return closest(
            pairs.select(F.col("blk").alias("Input_CountryCode"), F.col("a").alias("normalized_city"), F.col("b").alias("normalized_geo_city"), "edits")
        )

    settled = materialise(closest_within(residue, MOST_EDITS, INDEXED_CHUNKS))
    rest = residue.where(edit_budget(F.length("normalized_city"), max_tier) > MOST_EDITS)
    rest = materialise(rest.join(settled, ["Input_CountryCode", "normalized_city"], "left_anti"))
    return settled.unionByName(closest_within(rest, None, (1, 1)))


def fuzzy_match(
    residue: DataFrame, gaz_keys: DataFrame, percent: int = 25, chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """One fuzzy tier: every residue key left-joined to its best candidate within ``percent``.

    ``distance_percent`` is ``percent`` on every row, matched or not.
    """
    best = best_candidate(residue, gaz_keys, percent, chunk).drop("edits")
    joined = residue.join(best, ["Input_CountryCode", "normalized_city"], "left")
    return joined.select(
        "Input_CountryCode",
        "normalized_city",
        "Output_CountryCode",
        "normalized_geo_city",
        F.lit(percent).alias("distance_percent"),
    )


def fuzzy_match_absolute(
    keys: DataFrame, gaz_keys: DataFrame, max_edits: int = 1, chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Each key matched to a gazetteer key at most ``max_edits`` edits away; equal names qualify.

    Columns: the input key, the gazetteer key and ``edits``.  One edit is
    looked up in an index; larger budgets compare names of similar length.
    """
    sides = _residue_side(keys), _gazetteer_side(gaz_keys)
    if max_edits <= 1:
        pairs = one_edit_pairs(*sides, min_edits=0).where(F.col("edits") <= max_edits)
    else:
        pairs = similar_pairs(*sides, budget=lambda n: F.lit(max_edits), min_edits=0, chunk=chunk)
    return closest(
        pairs.select(
            F.col("blk").alias("Input_CountryCode"),
            F.col("a").alias("normalized_city"),
            F.col("b").alias("normalized_geo_city"),
            "edits",
        )
    )


def top_k_candidates(pairs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` closest candidates per key, ranked by edits then name.

    ``row_number() <= k`` plans as a partial window-group limit before the
    shuffle, so each map task forwards at most ``k`` rows per key.
    """
    w = Window.partitionBy("Input_CountryCode", "normalized_city").orderBy("edits", "normalized_geo_city")
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "Input_CountryCode",
        "normalized_city",
        F.col("rank").cast("int").alias("rank"),
        "normalized_geo_city",
        "edits",
        "tier",
    )


def ambiguous_matches(pairs: DataFrame) -> DataFrame:
    """Keys whose fewest-edit candidates are two or more names, decided by the name tie-break."""
    key = ["Input_CountryCode", "normalized_city"]
    first = pairs.groupBy(*key).agg(F.min(F.struct("edits", "normalized_geo_city")).alias("m"))
    tied = (
        pairs.join(first, key)
        .where(F.col("edits") == F.col("m.edits"))
        .groupBy(*key)
        .agg(
            F.first("m.edits").alias("edits"),
            F.count(F.lit(1)).alias("tied"),
            F.first("m.normalized_geo_city").alias("chosen"),
            F.min(
                F.when(F.col("normalized_geo_city") != F.col("m.normalized_geo_city"), F.col("normalized_geo_city"))
            ).alias("runner_up"),
        )
    )
    return tied.where(F.col("tied") >= 2).select(*key, "edits", "tied", "chosen", "runner_up")


def match_details(pairs: DataFrame) -> DataFrame:
    """For each fuzzy match: measured edits, relative score and the next-best edit count.

    ``pairs`` holds all candidates of the keys without an exact match.  The two
    closest of each key are its match and the runner-up.
    """
    key = ["Input_CountryCode", "normalized_city"]
    ranked = top_k_candidates(pairs, 2)
    best = F.col("rank") == 1
    out = ranked.groupBy(*key).agg(
        F.max(F.when(best, F.col("normalized_geo_city"))).alias("normalized_geo_city"),
        F.max(F.when(best, F.col("tier"))).alias("distance_percent"),
        F.max(F.when(best, F.col("edits"))).alias("edits"),
        F.max(F.when(~best, F.col("edits"))).alias("next_edits"),
    )
    return out.select(
        *key, "normalized_geo_city", "distance_percent", "edits", (F.col("edits") * 100.0 / F.length("normalized_city")).alias("score"), "next_edits"
    )
