"""The reconciliation job's stages, with the key tables materialised once.

Records repeat heavily, so the job first reduces both sides to distinct raw
pairs, normalises each pair once and reduces again to matching keys.  Those
key tables are small next to the records and each is read several times by
the matcher (exact join, residue, grid shape, grid sides), so they are
checkpointed to the shared folder (``spark.checkpoint.dir``):

* each is computed once instead of once per use;
* the optimizer cannot fold the normaliser back below the raw-pair
  ``distinct`` (it would otherwise run it per record, inside join keys and
  inferred null filters);
* the lineage is cut, so a lost executor costs a re-read, not a re-scan of
  the records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponym.functions.distance import DEFAULT_TIERS
from toponym.functions.normalize import NOISE_WORDS, normalize_name
from toponym.operators import cascade, clean, exact
from toponym.operators.similarity import DEFAULT_CHUNK
from toponym.session import materialise


@dataclass(frozen=True)
class Prepared:
    """Materialised inputs of the matcher.

    ``cleaned``: distinct raw input pairs with ``normalized_city`` (and counts);
    ``keys``: distinct input keys; ``gaz_keys``: distinct gazetteer keys.
    """

    cleaned: DataFrame
    keys: DataFrame
    gaz_keys: DataFrame

    def residue(self) -> DataFrame:
        """Input keys without an exact match (lazy)."""
        return exact.unmatched_keys(self.keys, self.gaz_keys)

    def pair_rows(self) -> DataFrame:
        """Input rows per raw pair (country_code, city, records), copies included.

        Cheap to keep and good enough to find the hot pairs a join must salt.
        """
        return self.cleaned.select(
            F.col("Input_CountryCode").alias("country_code"), F.col("Input_City").alias("city"), F.col("rows").alias("records")
        )

    def pair_records(self) -> DataFrame:
        """Distinct records per raw pair (country_code, city, records); needs ``count_records``."""
        if "records" not in self.cleaned.columns:
            raise ValueError("prepare(..., count_records=True) keeps the record counts")
        return self.cleaned.select(
            F.col("Input_CountryCode").alias("country_code"), F.col("Input_City").alias("city"), "records"
        )


def prepare_gazetteer(
    gazetteer: DataFrame,
    country: str = "cc_fips",
    name: str = "full_name_nd",
    noise_words: Sequence[str] = NOISE_WORDS,
) -> DataFrame:
    """Materialised distinct gazetteer keys."""
    return materialise(clean.gazetteer_keys(clean.clean_gazetteer(gazetteer, country, name, noise_words)))


def prepare(
    records: DataFrame,
    gazetteer: DataFrame,
    country: str = "country_code",
    city: str = "city",
    gaz_country: str = "cc_fips",
    gaz_name: str = "full_name_nd",
    noise_words: Sequence[str] = NOISE_WORDS,
    count_records: bool = False,
) -> Prepared:
    """Clean and key both sides once; returns materialised tables.

    The cleaned pairs carry ``rows``, the input rows of each raw pair, and
    with ``count_records`` also ``records``, the distinct ``record_id``
    count, both taken in the same pass over the records.
    """
    counts = [F.count(F.lit(1)).alias("rows")]
    if count_records:
        counts.append(F.countDistinct("record_id").alias("records"))
    pairs = records.groupBy(F.col(country).alias("Input_CountryCode"), F.col(city).alias("Input_City")).agg(*counts)
    cleaned = materialise(pairs.withColumn("normalized_city", normalize_name("Input_City", noise_words)))
    keys = materialise(clean.input_keys(cleaned))
    gaz_keys = prepare_gazetteer(gazetteer, gaz_country, gaz_name, noise_words)
    return Prepared(cleaned, keys, gaz_keys)


def match(
    prepared: Prepared, tiers: Sequence[int] = DEFAULT_TIERS, chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """The tiered matches of the prepared keys, materialised: checks and reports read them, too."""
    return materialise(cascade.tiered_match(prepared.keys, prepared.gaz_keys, tiers, chunk))
