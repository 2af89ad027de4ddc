"""Bursts of deliveries: a feed's arrivals with no long pause between them.

A feed may deliver a third of all rows, so its arrivals are not sorted by one task.
Each hour of a feed is sorted on its own and finds the bursts that begin after a pause
inside it.  A table with one row per feed and hour then tells which burst was under way
when the hour began, and whether its first row went on with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toponym.session import materialise

MAX_PAUSE = "10 minutes"


def delivery_bursts(records: DataFrame, max_pause: str = MAX_PAUSE) -> DataFrame:
    """Per burst: source, started_at, ended_at, deliveries, distinct records, and repeats.

    ``records`` has ``record_id``, ``source`` and ``received_at``.  Rows at most
    ``max_pause`` apart are in one burst, however long it gets.  A null source
    is a feed of its own; rows without ``received_at`` are in no burst.
    """
    pause = F.expr(f"interval {max_pause}")
    at = F.col("received_at")
    rows = records.where(at.isNotNull()).select("source", "record_id", "received_at", F.floor(F.unix_micros(at) / 3_600_000_000).alias("hour"))
    inside = Window.partitionBy("source", "hour").orderBy("received_at")
    rows = rows.withColumn("begins", F.when(at > F.lag("received_at").over(inside) + pause, at))
    rows = materialise(rows.withColumn("begun", F.max("begins").over(inside)).drop("begins"))

    hours = rows.groupBy("source", "hour").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.max("begun").alias("begun"))
    feed = Window.partitionBy("source").orderBy("hour")
    before = F.lag("last").over(feed)
    hours = hours.withColumn("opens", F.when(before.isNull() | (F.col("first") > before + pause), F.col("first")))
    under_way = F.last(F.coalesce("begun", "opens"), ignorenulls=True).over(feed.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(F.col("source").alias("feed"), F.col("hour").alias("of"), F.coalesce("opens", under_way).alias("under_way"))

    same = rows["source"].eqNullSafe(hours["feed"]) & (rows["hour"] == hours["of"])
    dealt = rows.join(hours, same).withColumn("started_at", F.coalesce("begun", "under_way"))
    bursts = dealt.groupBy("source", "started_at").agg(
        F.max("received_at").alias("ended_at"), F.count(F.lit(1)).alias("deliveries"), F.countDistinct("record_id").alias("records")
    )
    return bursts.withColumn("repeats", F.col("deliveries") - F.col("records"))
