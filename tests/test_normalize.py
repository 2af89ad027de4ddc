"""The name normaliser: hand cases and agreement with the Python model on real tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests import model
from toponym.functions import normalize as N

# Hand cases: raw value, expected matching form, what the case pins.
CASES = [
    ("NEW YORK", "New York", "title case"),
    ("  new   york ", "New York", "collapse and trim"),
    ("SAINT-DENIS", "Saint denis", "casing runs before punctuation"),
    ("Saint denis", "Saint Denis", "a second pass changes the key"),
    ("st. louis", "St Louis", "punctuation, then a space"),
    ("O'FALLON", "O fallon", "apostrophe"),
    ("(paris)", "paris", "leading punctuation suppresses the capital"),
    ("a(b)c", "A b c", "both parentheses become spaces"),
    ("a\\b^c$d", "A b c d", "regex metacharacters are literals"),
    ("paris [75]", "Paris [75]", "brackets and digits stay"),
    ("park avenue", "Park Avenue", "the standalone word stays"),
    ("Park-Avenue", "Park", "removed after punctuation"),
    ("LAVENUES", "L s", "removed inside a word"),
    ("new\tyork", "New york", "tab is white space but not a word boundary"),
    ("a\u000bb", "A b", "vertical tab is white space"),
    ("a\u00a0b", "A\u00a0b", "no-break space stays"),
    ("SÃO PAULO", "São Paulo", "accents stay"),
    ("ßa", "Ssa", "a capital may be two letters"),
    ("???", "", "empty, not null"),
    ("", "", "empty"),
    (None, None, "null propagates"),
]


def test_hand_cases(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in CASES], "raw string")
    got = [r.n for r in df.select(N.normalize_name(F.col("raw")).alias("n")).collect()]
    for (raw, want, why), g in zip(CASES, got):
        assert g == want, f"{raw!r}: {why}: got {g!r}"


def test_steps_are_the_documented_ones(spark):
    df = spark.createDataFrame([("a.B  avenue\tX",)], "s string")
    row = df.select(
        N.title_case("s").alias("t"),
        N.strip_punctuation("s").alias("p"),
        N.remove_noise("s").alias("r"),
        N.squeeze_whitespace("s").alias("w"),
    ).first()
    assert row.t == "A.b  Avenue\tx"
    assert row.p == "a B  avenue\tX"
    assert row.r == "a.B   \tX"
    assert row.w == "a.B avenue X"


def test_punctuation_list():
    assert len(N.PUNCTUATION) == 30
    assert "[" not in N.PUNCTUATION and "]" not in N.PUNCTUATION


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_agrees_with_model_on_tables(spark, data_root, folder):
    cities = spark.read.parquet(os.path.join(data_root, folder, "place_records.parquet")).select("city").distinct()
    rows = cities.select("city", N.normalize_name(F.col("city")).alias("n")).collect()
    bad = [(r.city, r.n, model.normalize(r.city)) for r in rows if r.n != model.normalize(r.city)]
    assert not bad, bad[:5]
