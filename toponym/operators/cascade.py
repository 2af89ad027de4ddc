"""The tier cascade: exact match first, then the smallest fuzzy tier that admits a key.

For a fixed input key the tier test ``100 * d <= t * len`` is monotone in the
edit distance, the tiers ascend and the gazetteer is the same in every round.
A key therefore first matches at the smallest tier that admits its closest
candidate, and the cascade needs one similarity join at the largest tier
(``tiered_match``) instead of one per tier.  ``tiered_match_loop`` keeps the
round-by-round form, with its per-round uniqueness gate, for audits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponym.functions.distance import DEFAULT_TIERS, tier_label
from toponym.operators.exact import exact_matches, unmatched_keys
from toponym.operators.quality import assert_unique
from toponym.operators.similarity import DEFAULT_CHUNK, best_candidate, candidate_pairs
from toponym.session import shared_dir

MATCH_COLUMNS = [
    "Input_CountryCode",
    "normalized_city",
    "Output_CountryCode",
    "normalized_geo_city",
    "distance_percent",
]


def tiered_match(
    keys: DataFrame,
    gaz_keys: DataFrame,
    tiers: Sequence[int] = DEFAULT_TIERS,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """One row per matched input key with its gazetteer key and tier (0 = exact).

    Fuzzy candidates have ``d > 0`` and lie within the largest tier; the
    closest (fewest edits, then smallest name) wins and is labelled with the
    smallest tier that admits it.
    """
    exact = exact_matches(keys, gaz_keys)
    residue = unmatched_keys(keys, gaz_keys)
    best = best_candidate(residue, gaz_keys, max(tiers), chunk)
    fuzzy = best.select(
        "Input_CountryCode",
        "normalized_city",
        "Output_CountryCode",
        "normalized_geo_city",
        tier_label(F.col("edits"), F.length("normalized_city"), tiers).alias("distance_percent"),
    )
    return exact.select(*MATCH_COLUMNS).unionByName(fuzzy)


def tiered_match_loop(
    keys: DataFrame,
    gaz_keys: DataFrame,
    tiers: Sequence[int] = DEFAULT_TIERS,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """The cascade round by round, as a literal loop on a shrinking residue.

    Round 0 matches exactly; round ``t`` matches the residue within ``t``
    percent, keeps the closest candidate per key, gates on unique keys and
    removes the matched keys from the residue.  A key's closest candidate is
    the same in every round that admits one, so names are compared once, before
    the first fuzzy round.  Each round's matches and
    residue are checkpointed to the shared folder, which cuts the lineage
    (the plan would otherwise double with every round) and lets a lost
    executor recompute one round instead of the whole cascade.
    """
    shared_dir(keys.sparkSession)
    matched = assert_unique(exact_matches(keys, gaz_keys).checkpoint())
    residue = unmatched_keys(keys, gaz_keys).checkpoint()
    rounds = [matched.select(*MATCH_COLUMNS)]
    key = ["Input_CountryCode", "normalized_city"]
    best = best_candidate(residue, gaz_keys, max(tiers), chunk).checkpoint() if tiers else None
    for t in sorted(tiers):
        within = best.where(F.col("edits") * 100 <= F.length("normalized_city") * t)
        found = within.join(residue, key, "left_semi").select(
            "Input_CountryCode",
            "normalized_city",
            "Output_CountryCode",
            "normalized_geo_city",
            F.lit(t).alias("distance_percent"),
        ).checkpoint()
        found = assert_unique(found)
        residue = residue.join(found, key, "left_anti").checkpoint()
        rounds.append(found)
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out


def tiered_match_name_dedup(
    keys: DataFrame,
    gaz_keys: DataFrame,
    tiers: Sequence[int] = DEFAULT_TIERS,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """The cascade with one fuzzy row per normalised name *across countries*.

    Each round left-joins the residue to its candidates, then keeps a single
    row per ``normalized_city`` regardless of country before dropping the
    unmatched rows.  So a misspelling typed in two countries matches in at
    most one of them per round, and an unmatched row can shadow a match.  The
    surviving row is chosen deterministically: smallest country (nulls
    first), then fewest edits, then smallest candidate name.
    """
    key = ["Input_CountryCode", "normalized_city"]
    residue = unmatched_keys(keys, gaz_keys)
    # All candidates within the largest tier, computed once; round t uses those within t.
    pairs = candidate_pairs(residue, gaz_keys, max(tiers), tiers, chunk).withColumn(
        "len", F.length("normalized_city")
    )
    spark = keys.sparkSession
    shared_dir(spark)
    residue = residue.checkpoint()
    pairs = pairs.checkpoint()
    rounds = [exact_matches(keys, gaz_keys).select(*MATCH_COLUMNS)]
    big = F.lit(2**31 - 1)
    for t in sorted(tiers):
        within = pairs.where(F.col("edits") * 100 <= F.col("len") * t)
        best = within.groupBy(*key).agg(F.min(F.struct("edits", "normalized_geo_city")).alias("b"))
        joined = residue.join(best, key, "left")
        survivor = joined.groupBy("normalized_city").agg(
            F.min(
                F.struct(
                    F.col("Input_CountryCode").alias("c"),
                    F.coalesce(F.col("b.edits"), big).alias("e"),
                    F.col("b.normalized_geo_city").alias("g"),
                )
            ).alias("s")
        )
        found = survivor.where(F.col("s.g").isNotNull()).select(
            F.col("s.c").alias("Input_CountryCode"),
            "normalized_city",
            F.col("s.c").alias("Output_CountryCode"),
            F.col("s.g").alias("normalized_geo_city"),
            F.lit(t).alias("distance_percent"),
        ).checkpoint()
        residue = residue.join(found, key, "left_anti").checkpoint()
        rounds.append(found)
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out
