"""Matching: hand-built cases, the brute-force model on real tables, and grid invariance."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests import model
from toponym.operators import cascade, clean, exact, report, similarity
from toponym.plans import pipeline

GAZETTEER = [
    ("FR", "Paris"), ("FR", "PARIS"), ("FR", "Saint-Denis"), ("FR", "Marseille"),
    ("US", "Paris"), ("US", "San Francisco"), ("US", "Springfield"),
    ("IT", "Roma"), ("IT", "Milano"), ("IT", "Bari"), ("IT", "Bard"),
    ("GM", "Berlin"), ("GM", "Hamburg"), ("GM", "Ulm"), ("SP", "---"),
]

# Input country, input city, then the expected report columns.
EXPECTED = [
    ("FR", "PARIS", "FR", "Paris", "No", 0),
    ("FR", "paris!", "FR", "Paris", "No", 0),
    ("US", "San Fransisco", "US", "San Francisco", "No", 10),
    ("FR", "SAINT DENIS", "FR", "Saint denis", "No", 10),
    ("US", "Springfeld", "US", "Springfield", "No", 10),
    ("FR", "Marseile", "FR", "Marseille", "No", 15),
    ("IT", "Milan", "IT", "Milano", "No", 20),
    ("IT", "Rome", "IT", "Roma", "No", 25),
    ("GM", "Hanbury", "GM", "Hamburg", "No", 30),
    ("GM", "Olm", "GM", "Ulm", "No", 35),
    ("FR", "Prais", "FR", "Paris", "No", 40),
    ("GM", "Hanbary", "GM", "Hamburg", "No", 45),
    ("IT", "Rume", None, None, "Yes", None),
    ("IT", "Barx", "IT", "Bard", "No", 25),
    ("FR", "Pariss", "FR", "Paris", "No", 20),
    ("US", "Pariss", "US", "Paris", "No", 20),
    ("IT", "Paris", "IT", "Bari", "No", 40),
    ("ZZ", "Berlin", None, None, "Yes", None),
    (None, "Berlin", None, None, "Yes", None),
    ("FR", None, None, None, "Yes", None),
    ("FR", "???", None, None, "Yes", None),
    ("SP", "***", "SP", "", "Yes", 0),
]


def _hand_inputs(spark):
    rows = [(c, n) for c, n, *_ in EXPECTED] * 2  # every input twice
    records = spark.createDataFrame(rows, "country_code string, city string")
    gaz = spark.createDataFrame(GAZETTEER, "cc_fips string, full_name_nd string")
    return records, gaz


def test_hand_report(spark):
    records, gaz = _hand_inputs(spark)
    p = pipeline.prepare(records, gaz)
    got = report.match_report(p.cleaned, pipeline.match(p)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(EXPECTED, key=repr)


def test_loop_and_name_dedup_agree_on_hand_cases(spark):
    records, gaz = _hand_inputs(spark)
    p = pipeline.prepare(records, gaz)
    one_pass = sorted(map(tuple, pipeline.match(p).collect()), key=repr)
    loop = sorted(map(tuple, cascade.tiered_match_loop(p.keys, p.gaz_keys).collect()), key=repr)
    assert loop == one_pass
    dedup = {(r[0], r[1]): r[4] for r in cascade.tiered_match_name_dedup(p.keys, p.gaz_keys).collect()}
    # The name-level variant matches "Pariss" in only one country per round.
    assert sum(1 for (c, n) in dedup if n == "Pariss") == 2
    assert dedup[("FR", "Pariss")] == 20 and dedup[("US", "Pariss")] == 25


def test_loop_compares_names_once(spark, monkeypatch):
    compared, best = [], cascade.best_candidate
    monkeypatch.setattr(cascade, "best_candidate", lambda *args: compared.append(args) or best(*args))
    p = pipeline.prepare(*_hand_inputs(spark))
    rounds = {r.distance_percent for r in cascade.tiered_match_loop(p.keys, p.gaz_keys).collect()}
    assert rounds == {0, 10, 15, 20, 25, 30, 35, 40, 45} and len(compared) == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tiered_match_equals_model(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    records = spark.read.parquet(f"{d}/place_records.parquet").select("country_code", "city")
    gaz = spark.read.parquet(f"{d}/gazetteer.parquet").select("cc_fips", "full_name_nd")
    p = pipeline.prepare(records, gaz)
    got = {(r[0], r[1]): (r[3], r[4]) for r in pipeline.match(p).collect()}
    keys = {(r[0], model.normalize(r[1])) for r in records.collect()}
    gaz_keys = {(r[0], model.normalize(r[1])) for r in gaz.collect()}
    want = model.tiered(keys, gaz_keys)
    assert got == want
    assert {(r[0], r[1]) for r in p.keys.collect()} == keys
    for (c, _n), _ in got.items():
        assert c is not None


def test_grid_shape_does_not_change_pairs(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    records = spark.read.parquet(f"{d}/place_records.parquet").select("country_code", "city")
    gaz = spark.read.parquet(f"{d}/gazetteer.parquet").select("cc_fips", "full_name_nd")
    p = pipeline.prepare(records, gaz)
    residue = p.residue()
    base = sorted(map(tuple, similarity.candidate_pairs(residue, p.gaz_keys).collect()), key=repr)
    for chunk in (1, 3, 50):
        other = sorted(map(tuple, similarity.candidate_pairs(residue, p.gaz_keys, chunk=chunk).collect()), key=repr)
        assert other == base
    # And the pairs equal brute force.
    gaz_keys = [tuple(r) for r in p.gaz_keys.collect()]
    want = []
    for c, n in (tuple(r) for r in residue.collect()):
        for d_, g in model.candidates((c, n), gaz_keys):
            want.append((c, n, g, d_, model.tier_of(d_, len(n))))
    assert sorted(want, key=repr) == base


def test_absolute_variant_includes_equal_names(spark):
    keys = spark.createDataFrame([("FR", "Paris"), ("FR", "Pari"), ("FR", ""), ("US", "X")], "Input_CountryCode string, normalized_city string")
    gaz = spark.createDataFrame([("FR", "Paris"), ("FR", "P"), ("US", "Y")], "Output_CountryCode string, normalized_geo_city string")
    got = {(r[0], r[1]): (r[3], r[4]) for r in similarity.fuzzy_match_absolute(keys, gaz).collect()}
    assert got == {("FR", "Paris"): ("Paris", 0), ("FR", "Pari"): ("Paris", 1), ("FR", ""): ("P", 1), ("US", "X"): ("Y", 1)}


def test_exact_and_residue_partition_the_keys(spark, small_tables):
    records = spark.read.parquet(f"{small_tables}/place_records.parquet").select("country_code", "city")
    gaz = spark.read.parquet(f"{small_tables}/gazetteer.parquet").select("cc_fips", "full_name_nd")
    p = pipeline.prepare(records, gaz)
    matched = exact.matched_only(exact.exact_match(p.keys, p.gaz_keys)).select("Input_CountryCode", "normalized_city")
    residue = p.residue()
    assert matched.count() + residue.count() == p.keys.count()
    assert matched.join(residue, ["Input_CountryCode", "normalized_city"]).count() == 0
