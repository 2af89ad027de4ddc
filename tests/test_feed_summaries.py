"""Answers from stored summaries against exact counts, and days added later."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from tests import model
from toponym.operators import feed_summaries
from toponym.plans import catalog


def test_months(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    names, delays = defaultdict(set), defaultdict(list)
    form = {}
    for r in spark.read.parquet(f"{tables}/place_records.parquet").collect():
        for key in ((r.received_at.date().replace(day=1), r.source), (r.received_at.date().replace(day=1), None)):
            names[key] |= {(r.country_code, form.setdefault(r.city, model.normalize(r.city)))} if r.country_code is not None and r.city is not None else set()
            delays[key] += [(r.received_at - r.recorded_at).total_seconds()] if r.recorded_at else []
    rows = catalog.feed_summaries(spark, tables).collect()
    assert len(rows) == len(names) and {(r.month, r.source) for r in rows} == set(names)
    for r in rows:
        exact, late = len(names[r.month, r.source]), sorted(delays[r.month, r.source])
        assert abs(r.names - exact) <= 0.1 * exact
        for q, value in ((0.5, r.delay_median), (0.95, r.delay_p95)):
            assert bisect_left(late, value) <= (q + 0.03) * len(late) and bisect_right(late, value) >= (q - 0.03) * len(late)


def test_days_are_added_once(spark, small_tables, scratch):
    records = spark.read.parquet(f"{small_tables}/place_records.parquet").where("received_at < '2026-01-09'").withColumn("recorded_at", F.when(F.col("source") != "x", F.col("recorded_at")))
    early = records.where("received_at < '2026-01-05'")
    path = f"{scratch}/summaries"
    feed_summaries.add_days(early, path)
    before = {tuple(r) for r in feed_summaries.read_summaries(spark, path).collect()}
    files = {f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    feed_summaries.add_days(records, path)
    after = [tuple(r) for r in feed_summaries.read_summaries(spark, path).collect()]
    assert before < set(after) and len(after) == records.select(F.to_date("received_at"), "source").distinct().count()
    assert files < {f for _, _, names in os.walk(path) for f in names}


def test_no_delays(spark, scratch):
    records = spark.createDataFrame([("X", "a", "f", None, "2026-02-01 10:00:00"), (None, "a", "f", None, "2026-02-02 10:00:00")], "country_code string, city string, source string, recorded_at timestamp, received_at string")
    records = records.withColumn("received_at", F.to_timestamp("received_at"))
    rows = feed_summaries.answer_periods(feed_summaries.summarise_days(records), F.lit("all")).orderBy("source").collect()
    assert [tuple(r) for r in rows] == [("all", None, 1.0, None, None), ("all", "f", 1.0, None, None)]
    feed_summaries.add_days(records.limit(0), f"{scratch}/none")
    assert feed_summaries.read_summaries(spark, f"{scratch}/none").collect() == []
