"""Places inside addresses and verdicts in force, against plain recounts."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests import model
from toponym.operators import as_of, place_finder
from toponym.plans import catalog


def places_in(text, places):
    words, out, i = text.split(" "), [], 0
    longest = max((len(p.split(" ")) for p in places if p), default=0)
    while i < len(words):
        n = next((n for n in range(min(longest, len(words) - i), 0, -1) if " ".join(words[i : i + n]) in places), 0)
        if n:
            out.append((i + 1, " ".join(words[i : i + n])))
        i += n or 1
    return out


def test_places_in_addresses(spark, small_tables):
    places = defaultdict(set)
    for c, n in map(tuple, catalog.gazetteer_keys(spark, small_tables).collect()):
        places[c].add(n or None)
    texts = [tuple(r) for r in catalog.unmatched_keys(spark, small_tables).collect()]
    expected = sorted((c, t, *hit) for c, t in texts if c is not None and t is not None for hit in places_in(t, places[c]))
    assert expected and sorted(map(tuple, catalog.find_places_in_addresses(spark, small_tables).collect())) == expected


def test_places_that_overlap(spark):
    rng = random.Random(3)
    names = {" ".join(rng.choice("abcd") for _ in range(rng.choice([1, 1, 2, 2, 3, 5]))) for _ in range(25)} - {"a", "d"}
    texts = {" ".join(rng.choice("abcdx") for _ in range(rng.randrange(1, 60))) for _ in range(200)} | {"", " ".join("abc" * 3_000)}
    keys = spark.createDataFrame([("X", t) for t in texts] + [("Y", "b"), (None, "b"), ("X", None)], "Input_CountryCode string, normalized_city string")
    gaz = spark.createDataFrame([("X", n) for n in names] + [("X", ""), ("X", None), (None, "b")], "Output_CountryCode string, normalized_geo_city string")
    expected = sorted(("X", t, *hit) for t in texts for hit in places_in(t, names))
    assert sorted(map(tuple, place_finder.find_places(keys, gaz).collect())) == expected
    assert place_finder.find_places(keys, gaz.limit(0)).collect() == []


def test_places_at_the_end_of_a_long_text(spark):
    # An address made up for the test; its last words begin longer places, too.
    text = "Floor 3 " * 1_000 + "San Juan"
    keys = spark.createDataFrame([("X", text)], "Input_CountryCode string, normalized_city string")
    gaz = spark.createDataFrame([("X", n) for n in ("San Juan", "San Juan Bay", "Juan", "Floor 3 Juan " * 9 + "End")], "Output_CountryCode string, normalized_geo_city string")
    assert [tuple(r) for r in place_finder.find_places(keys, gaz).collect()] == [("X", text, 2_001, "San Juan")]


def latest_before(history, time):
    return max(((r[1], r[0], r[2]) for r in history if r[1] < time), default=(None, None, None))


def test_verdicts_in_force(spark, small_tables):
    match = {(r.Input_CountryCode, r.Input_City): r.Output_City for r in catalog.match_report(spark, small_tables).collect()}
    history = defaultdict(list)
    for r in spark.read.parquet(f"{small_tables}/match_reviews.parquet").where("accepted is not null").collect():
        history[r.country_code, model.normalize(r.input_city), model.normalize(r.candidate_name)].append((r.review_id, r.reviewed_at, r.accepted))
    expected = {}
    for r in spark.read.parquet(f"{small_tables}/place_records.parquet").collect():
        found = match[r.country_code, r.city]
        at, review, accepted = latest_before(history.get((r.country_code, model.normalize(r.city), found), []) if found is not None else [], r.received_at)
        expected[r.record_id] = (r.record_id, found, review, accepted, at)
    assert any(row[2] for row in expected.values())
    assert sorted(map(tuple, catalog.verdict_in_force(spark, small_tables).collect())) == sorted(expected.values())


def test_latest_before_with_ties_and_long_histories(spark):
    rng, start = random.Random(8), datetime(2026, 1, 1)
    history = [(k % 3 or None, start + timedelta(hours=rng.randrange(0, 4_000, 50)), k) for k in range(300)]
    events = [(k % 4, start + timedelta(hours=rng.randrange(-100, 5_000, 10)), k) for k in range(400)]
    rows = as_of.join_latest_before(
        spark.createDataFrame(events, "key int, time timestamp, event int"), spark.createDataFrame(history, "key int, since timestamp, row int"), ["key"], "time", "since", "row"
    )
    expected = {(k, t, e, *max(((s, r) for key, s, r in history if key == k and s < t), default=(None, None))) for k, t, e in events}
    result = [tuple(r) for r in rows.collect()]
    assert len(result) == len(events) and set(result) == expected
    assert as_of.join_latest_before(rows.select("key", "time").limit(0), rows.select("key", F.col("time").alias("since"), "row"), ["key"], "time", "since", "row").collect() == []
