"""Places, noise words, verdicts and releases on the smallest tables, against a plain recount."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from tests import model
from toponym.plans import catalog


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def data(spark, tables):
    return {t: spark.read.parquet(f"{tables}/{t}.parquet").collect() for t in ("place_records", "gazetteer", "country_codes", "match_reviews")}


def test_prepare_gazetteer(spark, tables, data):
    known = {r.fips_code for r in data["country_codes"]}
    expected = Counter()
    for r in data["gazetteer"]:
        name = model.normalize(r.full_name_nd)
        for code in {None} if r.cc_fips is None else set(r.cc_fips.split(",")):
            checks = (code is None, "null_country"), (code not in known, "unknown_country"), (name is None, "null_name"), (name == "", "blank_name")
            expected[r.name_id, code, name, next((reason for bad, reason in checks if bad), None)] += 1
    assert Counter(map(tuple, catalog.prepare_gazetteer(spark, tables).collect())) == expected


def test_resolve_places(spark, tables, data):
    report = {(r.Input_CountryCode, r.Input_City): r for r in catalog.match_report(spark, tables).collect()}
    entries, approved = defaultdict(list), {}
    for r in sorted(data["gazetteer"], key=lambda r: r.name_id):
        entries[r.cc_fips, model.normalize(r.full_name_nd)].append(r)
        if r.name_type == "N":
            approved.setdefault(r.feature_id, r.full_name)
    expected = set()
    for r in data["place_records"]:
        match = report[r.country_code, r.city]
        found = entries[match.Output_CountryCode, match.Output_City] if match.distance_percent is not None else []
        best = min(found, key=lambda e: (e.name_type != "N", e.feature_class != "P", e.name_id)).feature_id if found else None
        expected.add((r.record_id, r.country_code, r.city, best, approved.get(best), len({e.feature_id for e in found}), match.distance_percent))
    assert Counter(map(tuple, catalog.resolve_places(spark, tables).collect())) == Counter(expected)


def test_noise_words(spark, tables, data):
    pairs = {r.record_id: (r.country_code, r.city) for r in data["place_records"]}
    keys = {p: (p[0], model.normalize(p[1])) for p in set(pairs.values())}
    gaz = {(r.cc_fips, model.normalize(r.full_name_nd)) for r in data["gazetteer"]}
    helped = defaultdict(set)
    for c, name in set(keys.values()) - gaz:
        for word in set(name.split(" ")) if c is not None and name is not None else ():
            rest = " ".join(w for w in name.split(" ") if w != word)
            if rest and (c, rest) in gaz:
                helped[word].add((c, name))
    records = Counter(keys[p] for p in pairs.values())
    names = Counter(w for _, g in gaz if g is not None for w in set(g.split(" ")))
    expected = {(w, len(k), sum(records[x] for x in k), names[w]) for w, k in helped.items()}
    assert {tuple(r) for r in catalog.suggest_noise_words(spark, tables).collect()} == expected
    standard = {(r.Input_CountryCode, r.Input_City): (r.Output_City, r.distance_percent) for r in catalog.match_report(spark, tables).collect()}
    result = catalog.reconcile_noise_words(spark, tables).collect()
    assert {(r[0], r[1]): (r.standard_city, r.standard_percent) for r in result} == standard and len(result) == len(standard)
    assert all("venue" not in (r.Output_City or "") for r in result)


def test_verdicts(spark, tables, data):
    votes = Counter()
    for r in data["match_reviews"]:
        votes[r.country_code, model.normalize(r.input_city), model.normalize(r.candidate_name)] += {True: 1, False: -1, None: 0}[r.accepted]
    gaz = {(r.cc_fips, model.normalize(r.full_name_nd)) for r in data["gazetteer"]}
    accepted, rejected = defaultdict(list), defaultdict(set)
    for (c, name, g), n in votes.items():
        if n > 0 and (c, g) in gaz:
            accepted[c, name].append((model.levenshtein(name, g), g))
        elif n < 0:
            rejected[c, name].add((c, g))
    expected = set()
    for pair in {(r.country_code, r.city) for r in data["place_records"]}:
        key = (pair[0], model.normalize(pair[1]))
        if key in accepted:
            edits, g = min(accepted[key])
            expected.add((*pair, g, edits, "review"))
            continue
        found = model.tiered([key], gaz - rejected[key]).get(key)
        expected.add((*pair, found[0], model.levenshtein(key[1], found[0]), "matching") if found else (*pair, None, None, None))
    assert Counter(map(tuple, catalog.reconcile_reviewed(spark, tables).collect())) == Counter(expected)
