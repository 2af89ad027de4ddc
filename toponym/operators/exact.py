"""Exact matching on (country, normalised name), and the residue it leaves.

Countries compare byte for byte and keys with a null part never match (plain
``=``, not null-safe equality).  An empty name matches an empty name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ["Input_CountryCode", "normalized_city", "Output_CountryCode", "normalized_geo_city"]


def _same_key(keys: DataFrame, gaz_keys: DataFrame):
    return (keys["Input_CountryCode"] == gaz_keys["Output_CountryCode"]) & (
        keys["normalized_city"] == gaz_keys["normalized_geo_city"]
    )


def exact_match(keys: DataFrame, gaz_keys: DataFrame) -> DataFrame:
    """Left join of every input key to its equal gazetteer key, labelled tier 0.

    Unmatched keys keep null gazetteer columns; ``distance_percent`` is 0 on
    every row, as a tier label rather than a measurement.
    """
    joined = keys.join(gaz_keys, _same_key(keys, gaz_keys), "left")
    return joined.select(*KEY_COLUMNS, F.lit(0).alias("distance_percent"))


def exact_matches(keys: DataFrame, gaz_keys: DataFrame) -> DataFrame:
    """Only the input keys that have an equal gazetteer key (an inner join)."""
    joined = keys.join(gaz_keys, _same_key(keys, gaz_keys), "inner")
    return joined.select(*KEY_COLUMNS, F.lit(0).alias("distance_percent"))


def matched_only(joined: DataFrame) -> DataFrame:
    """Rows of a left match join that found a gazetteer name."""
    return joined.where(F.col("normalized_geo_city").isNotNull())


def unmatched_keys(keys: DataFrame, gaz_keys: DataFrame) -> DataFrame:
    """Input keys without an equal gazetteer key; keys with a null part stay."""
    return keys.join(gaz_keys, _same_key(keys, gaz_keys), "left_anti").select(
        "Input_CountryCode", "normalized_city"
    )
