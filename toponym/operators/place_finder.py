"""Find gazetteer names inside longer texts, such as addresses typed into a name field.

Places are looked up by word windows.  The index has one row per country and first
word with the word counts of the places that begin so; only windows of these lengths
are cut from a text and compared, so a common word like "San" adds a few windows per
occurrence however many places begin with it.  Of the places that start at a word the
longest wins, and reading goes on after its last word.

Words are parted by single spaces and compared byte for byte, as are countries.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponym.session import materialise


def _index(gaz_keys: DataFrame) -> DataFrame:
    """Places with their country, first word and number of words."""
    name = F.col("normalized_geo_city")
    return gaz_keys.where(F.col("Output_CountryCode").isNotNull() & (name != "")).select(
        F.col("Output_CountryCode").alias("country"), name.alias("place"), F.substring_index(name, " ", 1).alias("word"), F.size(F.split(name, " ")).alias("n_words")
    )


def _places_at_words(texts: DataFrame, places: DataFrame) -> DataFrame:
    """The longest place that starts at each word of each text: text_id, position, n_words, place."""
    lengths = places.groupBy("country", "word").agg(F.collect_set("n_words").alias("lengths"))
    starts = texts.select("text_id", "country", F.posexplode(F.split("text", " ")).alias("before", "word"))
    # Only single words travel to the index; each text is then read once more, at the words that begin a place.
    starts = starts.join(lengths, ["country", "word"]).select("text_id", (F.col("before") + 1).alias("position"), F.explode("lengths").alias("n_words"))
    starts = starts.groupBy("text_id").agg(F.collect_list(F.struct("position", "n_words")).alias("starts"))
    cut = texts.select("text_id", "country", F.split("text", " ").alias("words")).join(starts, "text_id")
    inside = F.filter("starts", lambda s: s["position"] + s["n_words"] - 1 <= F.size("words"))
    window = lambda s: F.struct(s["position"], s["n_words"], F.array_join(F.slice("words", s["position"], s["n_words"]), " ").alias("place"))
    windows = cut.select("text_id", "country", F.inline(F.transform(inside, window)).alias("position", "n_words", "place"))
    found = windows.join(places.select("country", "place"), ["country", "place"])
    return found.groupBy("text_id", "position").agg(F.max("n_words").alias("n_words"), F.max_by("place", "n_words").alias("place"))


def _read_in_order(found: DataFrame) -> DataFrame:
    """Drop places that begin inside one taken before."""

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, free = None, 0
        for batch in batches:
            keep = []
            for text_id, position, n_words in zip(*(batch[c].to_pylist() for c in ("text_id", "position", "n_words")), strict=True):
                if text_id != text:
                    text, free = text_id, 0
                keep.append(position >= free)
                if position >= free:
                    free = position + n_words
            yield batch.filter(pa.array(keep, pa.bool_()))

    return found.repartition("text_id").sortWithinPartitions("text_id", "position").mapInArrow(taken, found.schema)


def find_places(keys: DataFrame, gaz_keys: DataFrame) -> DataFrame:
    """Gazetteer names inside the names of ``keys``, in reading order.

    Columns: Input_CountryCode, normalized_city, position (of the place's first
    word, from 1), normalized_geo_city.  Places taken from one text never
    overlap; keys without a place have no row.
    """
    named = keys.where("Input_CountryCode is not null and normalized_city is not null")
    texts = materialise(named.select(F.monotonically_increasing_id().alias("text_id"), F.col("Input_CountryCode").alias("country"), F.col("normalized_city").alias("text")))
    taken = _read_in_order(_places_at_words(texts, _index(gaz_keys)))
    return taken.join(texts, "text_id").select(
        F.col("country").alias("Input_CountryCode"), F.col("text").alias("normalized_city"), "position", F.col("place").alias("normalized_geo_city")
    )
