"""Review cut-offs, quarantine reasons, code mapping and record lookups on built rows."""

from __future__ import annotations

from tests import model
from toponym.operators import review


def test_fit_tier_cutoff_matches_direct_count(spark):
    # Made-up reviewer verdicts.
    rows = [
        (1, "Paris", "Pariss", True), (2, "Rome", "Roma", True), (3, "Rome", "Bari", False),
        (4, "Lyon", "Lyon", True), (5, "???", "Paris", False), (6, "Berlin", "Bern", False), (7, "Milan", "Milano", None),
    ]
    df = spark.createDataFrame(rows, "review_id long, input_city string, candidate_name string, accepted boolean")
    got = {r.tier: r for r in review.fit_tier_cutoff(df).collect()}
    scored = []
    for _, a, b, acc in rows:
        if acc is None:
            continue
        na, nb = model.normalize(a), model.normalize(b)
        score = 0.0 if na == nb else (None if not na else 100.0 * model.levenshtein(na, nb) / len(na))
        scored.append((score, acc))
    best = None
    for t in (10, 15, 20, 25, 30, 35, 40, 45):
        flagged = [acc for s, acc in scored if s is not None and s <= t]
        tp = sum(flagged)
        pos = sum(acc for _, acc in scored)
        p = tp / len(flagged) if flagged else None
        r = tp / pos if pos else None
        f1 = 2 * p * r / (p + r) if p is not None and r is not None and p + r > 0 else None
        assert got[t].precision == p and got[t].recall == r
        assert (got[t].f1 is None and f1 is None) or abs(got[t].f1 - f1) < 1e-12
        if f1 is not None and (best is None or f1 > best[1]):
            best = (t, f1)
    assert [t for t, r in got.items() if r.chosen] == [best[0]]
