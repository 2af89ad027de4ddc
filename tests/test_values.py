"""Values of the queries on the smallest tables, against a plain recount in Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest

from tests import model
from toponym.plans import catalog


@pytest.fixture(scope="module")
def want(spark, data_root):
    """The tables' keys, matches and candidates, counted by brute force."""
    tables = os.path.join(data_root, "sf0.001")
    records = {r.record_id: (r.country_code, r.city) for r in spark.read.parquet(f"{tables}/place_records.parquet").collect()}
    gazetteer = spark.read.parquet(f"{tables}/gazetteer.parquet").collect()
    pairs = Counter(records.values())
    names = {city: model.normalize(city) for _, city in pairs}
    key = {pair: (pair[0], names[pair[1]]) for pair in pairs}
    keys = set(key.values())
    gaz = {(r.cc_fips, model.normalize(r.full_name_nd)) for r in gazetteer}
    matches = model.tiered(keys, gaz)
    left = [k for k in keys if matches.get(k, (None, 1))[1] != 0]
    candidates = {k: c for k in left if (c := model.candidates(k, gaz))}
    per_key = Counter()
    for pair, n in pairs.items():
        per_key[key[pair]] += n
    return SimpleNamespace(tables=tables, pairs=pairs, key=key, keys=keys, gaz=gaz, matches=matches, left=left, candidates=candidates, per_key=per_key)


def rows(frame) -> Counter:
    return Counter(map(tuple, frame.collect()))


def named(k) -> bool:
    return k[0] is not None and bool(k[1])


def test_fuzzy_match(spark, want):
    def best(k):
        near = [c for c in want.candidates.get(k, []) if 100 * c[0] <= 25 * len(k[1])]
        return (*k, k[0], near[0][1], 25) if near else (*k, None, None, 25)

    assert rows(catalog.fuzzy_match(spark, want.tables)) == Counter(map(best, want.left))


def test_candidate_queries(spark, want):
    tier = lambda k, d: model.tier_of(d, len(k[1]))
    top = {(*k, i + 1, g, d, tier(k, d)) for k, c in want.candidates.items() for i, (d, g) in enumerate(c[:3])}
    assert rows(catalog.top_k_candidates(spark, want.tables)) == Counter(top)
    tied = {k: [g for d, g in c if d == c[0][0]] for k, c in want.candidates.items()}
    expected = {(*k, want.candidates[k][0][0], len(t), t[0], t[1]) for k, t in tied.items() if len(t) > 1}
    assert rows(catalog.ambiguous_matches(spark, want.tables)) == Counter(expected)
    details = {(*k, c[0][1], tier(k, c[0][0]), c[0][0], 100.0 * c[0][0] / len(k[1]), c[1][0] if len(c) > 1 else None) for k, c in want.candidates.items()}
    assert rows(catalog.match_details(spark, want.tables)) == Counter(details)


def test_rates_and_counts_per_country(spark, want):
    found = {r.country_code: r for r in catalog.country_match_rates(spark, want.tables).collect()}
    assert set(found) == {c for c, _ in want.pairs}
    for country, r in found.items():
        keys = [k for k in want.keys if k[0] == country]
        tiers = [want.matches[k][1] for k in keys if k in want.matches]
        assert (r.records, r.keys) == (sum(n for p, n in want.pairs.items() if p[0] == country), len(keys))
        assert (r.exact_keys, r.fuzzy_keys, r.unmatched_keys) == (tiers.count(0), len(tiers) - tiers.count(0), len(keys) - len(tiers))
        assert r.match_rate == len(tiers) / len(keys)
    used = {(k[0], g) for k, (g, _) in want.matches.items()}
    reached = Counter()
    for k in want.matches:
        reached[k[0]] += want.per_key[k]
    expected = {(c, sum(g[0] == c for g in want.gaz), sum(u[0] == c for u in used), reached[c]) for c, _ in want.gaz}
    assert rows(catalog.gazetteer_coverage(spark, want.tables)) == Counter(expected)


def test_spellings_and_unmatched_names(spark, want):
    spellings = Counter(want.key.values())
    expected = {(*k, g, t, spellings[k], want.per_key[k]) for k, (g, t) in want.matches.items()}
    assert rows(catalog.spelling_variants(spark, want.tables)) == Counter(expected)
    names = defaultdict(list)
    for k in want.keys:
        if named(k) and k not in want.matches:
            names[k[0]].append((-want.per_key[k], k[1]))
    expected = {(c, i + 1, name, -n) for c, found in names.items() for i, (n, name) in enumerate(sorted(found)[:10])}
    assert rows(catalog.unmatched_top_names(spark, want.tables)) == Counter(expected)
    unmatched = Counter()
    for k in want.keys:
        if k[1] and k not in want.matches:
            unmatched[k[1]] += want.per_key[k]
    share = 0.001 * sum(want.pairs.values())
    assert rows(catalog.approx_unmatched_heavy_hitters(spark, want.tables)) == Counter((n, c) for n, c in unmatched.items() if c >= share)


def test_names_of_other_countries_and_near_duplicates(spark, want):
    expected = {(*k, c) for k in want.keys if k[1] and k not in want.matches for c, g in want.gaz if g == k[1] and c is not None and c != k[0]}
    assert rows(catalog.cross_country_matches(spark, want.tables)) == Counter(expected)
    gaz = sorted(g for g in want.gaz if named(g))
    near = {(c, a, b) for i, (c, a) in enumerate(gaz) for d, b in gaz[i + 1 :] if c == d and abs(len(a) - len(b)) < 2 and model.levenshtein(a, b) == 1}
    assert rows(catalog.gazetteer_near_duplicates(spark, want.tables)) == Counter(near)


def test_clusters_of_spellings(spark, want):
    nodes = sorted(k for k in want.keys if named(k))
    part = {k: k for k in nodes}

    def root(k):
        while part[k] != k:
            k = part[k]
        return k

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if a[0] != b[0]:
                break
            if abs(len(a[1]) - len(b[1])) < 2 and model.levenshtein(a[1], b[1]) == 1:
                x, y = sorted((root(a), root(b)))
                part[y] = x
    sizes = Counter(map(root, nodes))
    assert rows(catalog.spelling_clusters(spark, want.tables)) == Counter((*k, root(k)[1], sizes[root(k)]) for k in nodes)


def test_report_by_tier_and_its_files(spark, want):
    per_tier = Counter(want.matches.get(k, (None, None))[1] for k in want.key.values())
    records = Counter()
    for k, n in want.per_key.items():
        records[want.matches.get(k, (None, None))[1]] += n
    expected = {(t, per_tier[t], records[t]) for t in (0, *model.TIERS, None)}
    assert rows(catalog.tier_counts_report(spark, want.tables)) == Counter(expected)
    report = rows(catalog.match_report(spark, want.tables))
    assert rows(catalog.write_report_partitioned(spark, want.tables)) == report
    text = lambda v: None if v is None or v == "" else str(v)
    ordered = [tuple(map(text, r[1:])) for r in sorted(catalog.sorted_report(spark, want.tables).collect())]
    written = catalog.write_report_csv(spark, want.tables)
    assert [c for _, c in written.dtypes] == ["bigint", *["string"] * 6]
    assert [tuple(map(text, r[1:])) for r in sorted(written.collect())] == ordered


def test_trace_snapshots_and_samples(spark, want, capsys):
    counts = Counter(t for _, t in want.matches.values())
    left, stages = len(want.keys), [("input_keys", None, len(want.keys)), ("gazetteer_keys", None, len(want.gaz))]
    for t in (0, *model.TIERS):
        left -= counts[t]
        stages += [("matches", t, counts[t]), ("residue", t, left)]
    trace = sorted(catalog.reconcile_traced(spark, want.tables).collect())
    assert [tuple(r) for r in trace] == [(i + 1, *s) for i, s in enumerate(stages)]
    assert "residue after 45" in capsys.readouterr().out
    expected = Counter()
    for t in model.TIERS:
        for k in want.keys:
            g, tier = want.matches.get(k, (None, None))
            hit = tier is not None and tier <= t
            expected[(t, "matched", *k, k[0], g, tier) if hit else (t, "missing", *k, None, None, None)] += 1
    assert rows(catalog.tier_snapshots(spark, want.tables)) == expected
    sample = catalog.review_sample(spark, want.tables).collect()
    per_tier = Counter(r.distance_percent for r in sample)
    assert per_tier == Counter({t: min(20, n) for t, n in counts.items() if t})
    assert all(want.matches[r.Input_CountryCode, r.normalized_city] == (r.normalized_geo_city, r.distance_percent) for r in sample)


def test_sketches(spark, want):
    names = defaultdict(set)
    for country, name in want.keys:
        names[country] |= {name} - {None}
    for r in catalog.approx_key_counts(spark, want.tables).collect():
        assert abs(r.distinct_names - len(names[r.country_code])) <= 1 + 0.06 * len(names[r.country_code])
    for r in catalog.approx_length_quantiles(spark, want.tables).collect():
        lengths = sorted(len(n) for c, n in want.keys if c == r.country_code and n is not None)
        assert (r.n, r.p50, r.p90, r.p99) == (len(lengths), *(lengths[-(-len(lengths) * q // 100) - 1] for q in (50, 90, 99)))


def test_learned_acceptance_ranks_held_out_pairs(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    verdicts = {r.review_id: r.accepted for r in spark.read.parquet(f"{tables}/match_reviews.parquet").collect()}
    scored = [(r.p_accept, verdicts[r.review_id]) for r in catalog.learn_match_acceptance(spark, tables).collect()]
    good, bad = ([s for s, accepted in scored if accepted is a] for a in (True, False))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad)) >= 0.93
    assert sum((s >= 0.5) == a for s, a in scored) / len(scored) >= 0.9
