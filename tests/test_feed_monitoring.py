"""Match rates by every grouping, their breaks, and bursts of deliveries, against plain recounts."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from math import log

import pytest
from pyspark.sql import functions as F

from toponym.operators import bursts
from toponym.plans import catalog


@pytest.fixture(scope="module")
def delivered(spark, small_tables):
    """Every distinct record of the small tables, and whether the report matches it."""
    hit = {(r.Input_CountryCode, r.Input_City): r.distance_percent is not None for r in catalog.match_report(spark, small_tables).collect()}
    rows = {r.record_id: r for r in spark.read.parquet(f"{small_tables}/place_records.parquet").collect()}
    return [(r, hit[r.country_code, r.city]) for r in rows.values()]


def likelihood(m: int, n: int) -> float:
    return sum(k * log(k / n) for k in (m, n - m) if k)


def best_break(days: dict) -> tuple:
    """Day, rates and score of the best cut; ``days`` holds (records, matched) per day."""
    n, m = (sum(x) for x in zip(*days.values(), strict=True))
    cuts = []
    for day in sorted(days)[1:]:
        n1, m1 = (sum(x) for x in zip(*(v for d, v in days.items() if d < day), strict=True))
        cuts.append((day, m1 / n1, (m - m1) / (n - n1), likelihood(m1, n1) + likelihood(m - m1, n - n1) - likelihood(m, n)))
    top = max(c[3] for c in cuts)
    return next(c for c in cuts if c[3] >= top - 1e-6)


def test_breaks(spark, small_tables, delivered):
    days = defaultdict(lambda: defaultdict(lambda: (0, 0)))
    for r, hit in delivered:
        n, m = days[r.source][r.received_at.date()]
        days[r.source][r.received_at.date()] = n + 1, m + hit
    rows = {r.source: tuple(r)[1:] for r in catalog.match_rate_breaks(spark, small_tables).collect()}
    assert rows.keys() == days.keys()
    for source, row in rows.items():
        day, *numbers = best_break(days[source])
        assert row[0] == day and row[1:] == pytest.approx(numbers)


def plain_bursts(rows: list[tuple]) -> set[tuple]:
    """Bursts of (record_id, source, received_at) rows, one feed after the other."""
    found = set()
    for feed in {r[1] for r in rows}:
        burst: list[tuple] = []
        for row in [*sorted((r for r in rows if r[1] == feed and r[2]), key=lambda r: r[2]), None]:
            if burst and (row is None or row[2] - burst[-1][2] > timedelta(minutes=10)):
                ids = {r[0] for r in burst}
                found.add((feed, burst[0][2], burst[-1][2], len(burst), len(ids), len(burst) - len(ids)))
                burst = []
            if row:
                burst.append(row)
    return found


def test_bursts(spark, small_tables):
    records = spark.read.parquet(f"{small_tables}/place_records.parquet")
    rows = [(r.record_id, r.source, r.received_at) for r in records.collect()]
    found = [tuple(r) for r in catalog.delivery_bursts(spark, small_tables).collect()]
    assert set(found) == plain_bursts(rows) and len(found) == len(set(found))


def test_bursts_over_hours(spark):
    """Pauses of exactly ten minutes, bursts over midnight and many hours, repeats and nulls (made up for the test)."""
    start = datetime(2026, 1, 1, 22, 55)
    minutes = {"long": range(0, 600, 10), "cut": [0, 10, 21, 66, 200, 210, 215], None: [3, 3, 500]}
    rows = [(k, feed, start + timedelta(minutes=m)) for feed, at in minutes.items() for k, m in enumerate(at)]
    rows += [rows[0], rows[61], (99, "cut", None), (98, "cut", start + timedelta(minutes=225, microseconds=1))]
    frame = spark.createDataFrame(rows, "record_id long, source string, received_at timestamp")
    found = {tuple(r) for r in bursts.delivery_bursts(frame).collect()}
    assert found == plain_bursts(rows) and len([r for r in found if r[0] == "long"]) == 1
    assert bursts.delivery_bursts(frame.limit(0)).collect() == []
