"""Alerts for silent feeds, against a walk over all deliveries, with stops on the way."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

from toponym.streaming import silence

SCHEMA = "source string, received_at timestamp"
WEEK = timedelta(days=7)


def plain_alerts(rows: list[tuple[str, datetime]]) -> set[tuple]:
    clock, found = max(at for _, at in rows), set()
    for feed in {s for s, _ in rows}:
        times = sorted({at for s, at in rows if s == feed})
        pauses = [(b, b - a) for a, b in zip(times, times[1:])]
        for k, at in enumerate(times[1:], 1):
            due = at + max(p for end, p in pauses if at - WEEK < end <= at)
            if due < clock and (k + 1 == len(times) or times[k + 1] > due):
                found.add((feed, at, due))
    return found


def made_up_deliveries() -> list[tuple[str, datetime]]:
    """A busy feed, a slow one, one that stops, one with steady pauses and one that delivers once."""
    rng, start = random.Random(5), datetime(2026, 1, 1)
    rows = [("steady", start + timedelta(hours=6 * k)) for k in range(100)] + [("once", start + timedelta(days=3))]
    for feed, mean, days in (("busy", 900, 25), ("slow", 90_000, 25), ("stops", 4_000, 9)):
        at = start
        while at < start + timedelta(days=days):
            rows.append((feed, at))
            at += timedelta(seconds=rng.expovariate(1 / mean), microseconds=rng.randrange(9))
    return sorted(rows + rng.sample(rows, 50), key=lambda r: r[1])


def test_nothing_arrived(spark, scratch):
    assert silence.read_alerts(spark, f"{scratch}/none").collect() == []
