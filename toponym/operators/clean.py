"""Cleaning both sides and reducing them to matching keys.

Raw pairs are deduplicated *before* the normaliser runs: typed records repeat
heavily, so each distinct spelling is normalised once.  ``distinct`` treats
nulls as equal values and plans as a partial (map-side) aggregate, a hash
shuffle and a final aggregate, so a hot pair never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponym.functions.normalize import NOISE_WORDS, normalize_name

INPUT_KEY = ["Input_CountryCode", "normalized_city"]
GAZETTEER_KEY = ["Output_CountryCode", "normalized_geo_city"]


def clean_input(
    records: DataFrame,
    country: str = "country_code",
    city: str = "city",
    noise_words: Sequence[str] = NOISE_WORDS,
) -> DataFrame:
    """Distinct raw (country, city) pairs with their normalised name.

    Columns: Input_CountryCode, Input_City, normalized_city.
    """
    pairs = records.select(
        F.col(country).alias("Input_CountryCode"), F.col(city).alias("Input_City")
    ).distinct()
    return pairs.withColumn("normalized_city", normalize_name("Input_City", noise_words))


def clean_gazetteer(
    gazetteer: DataFrame,
    country: str = "cc_fips",
    name: str = "full_name_nd",
    noise_words: Sequence[str] = NOISE_WORDS,
) -> DataFrame:
    """Distinct raw (country, name) gazetteer pairs with their normalised name.

    Columns: Output_CountryCode, Output_City, normalized_geo_city.
    """
    pairs = gazetteer.select(
        F.col(country).alias("Output_CountryCode"), F.col(name).alias("Output_City")
    ).distinct()
    return pairs.withColumn("normalized_geo_city", normalize_name("Output_City", noise_words))


def input_keys(clean: DataFrame) -> DataFrame:
    """Distinct (Input_CountryCode, normalized_city) of a cleaned input."""
    return clean.select(*INPUT_KEY).distinct()


def gazetteer_keys(clean: DataFrame) -> DataFrame:
    """Distinct (Output_CountryCode, normalized_geo_city) of a cleaned gazetteer."""
    return clean.select(*GAZETTEER_KEY).distinct()
