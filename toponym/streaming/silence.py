"""Alerts for feeds that have delivered nothing for longer than they usually pause.

A feed's usual pause is its longest of the seven days up to its last delivery.  The
clock is the latest arrival of any feed, so a silence is reported by the first
micro-batch in which the clock passes the usual pause, while the feed is still silent.

Most arrivals of a busy feed can't matter to that.  In every hour of a feed, only the
pauses longer than all before them in the hour, or than all after them, decide any
maximum over seven days.  Hours are reduced to these in tasks of their own, so one
task per feed then sees a few rows per hour, however much the feed delivers.

The state is a table of those pauses.  A batch writes its own and those of each feed's
last seven days, and its alerts follow from them.  Both are written once per batch, so
a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from toponym.streaming.reconcile import append_once, batch_folders, read_batches

HOUR = 3_600_000_000
MEMORY = 7 * 24 * HOUR

# Times are microseconds.  ``since`` is the delivery before ``at``; null at a feed's first.
STATE = "source string, at long, since long"


def deciding_pauses(arrivals: DataFrame, last: DataFrame) -> DataFrame:
    """The pauses that can be the longest of some seven days, each with the delivery that ends it (``at``).

    ``arrivals`` has distinct ``source, at``, and ``last`` each feed's latest
    delivery before them.  The first delivery of an hour is always kept.
    """
    hour = Window.partitionBy("source", "hour")
    rows = arrivals.withColumn("hour", F.floor(F.col("at") / HOUR))
    rows = rows.withColumn("since", F.lag("at").over(hour.orderBy("at"))).withColumn("pause", F.col("at") - F.col("since"))
    others = {"before": hour.orderBy("at"), "after": hour.orderBy(F.desc("at"))}
    longest = {name: F.max("pause").over(w.rowsBetween(Window.unboundedPreceding, -1)) for name, w in others.items()}
    beats = lambda c: F.col(c).isNull() | (F.col("pause") > F.col(c))
    inner = rows.withColumns(longest).where(F.col("since").isNotNull() & (beats("before") | beats("after")))

    hours = rows.groupBy("source", "hour").agg(F.min("at").alias("at"), F.max("at").alias("end"))
    ends = hours.unionByName(last.select("source", F.lit(None).cast("long").alias("hour"), "at", F.col("at").alias("end")))
    heads = ends.withColumn("since", F.lag("end").over(Window.partitionBy("source").orderBy("at"))).where("hour is not null")
    return inner.select("source", "at", "since").unionByName(heads.select("source", "at", "since"))


def new_silences(known: DataFrame, pauses: DataFrame, before: int | None, now: int) -> DataFrame:
    """Silences whose alert falls due while the clock goes from ``before`` to ``now``: source, silent_since, alert_at.

    ``known`` is the state before the batch, ``pauses`` those that the batch adds.
    """
    points = known.unionByName(pauses)
    open_ends = points.groupBy("source").agg(F.max("at").alias("since")).withColumn("at", F.lit(None).cast("long"))
    asked = pauses.where("since is not null").unionByName(open_ends)
    none = F.lit(None).cast("long")
    line = points.select("source", F.col("at").alias("t"), (F.col("at") - F.col("since")).alias("pause"), F.lit(False).alias("asked"), none.alias("next"))
    line = line.unionByName(asked.select("source", F.col("since").alias("t"), none.alias("pause"), F.lit(True).alias("asked"), F.col("at").alias("next")))
    week = Window.partitionBy("source").orderBy("t").rangeBetween(1 - MEMORY, 0)
    due = line.withColumn("due", F.col("t") + F.max("pause").over(week)).where("asked and (next is null or next > due)")
    due = due.where((F.col("due") < now) & (F.lit(True) if before is None else F.col("due") >= before))
    return due.select("source", F.timestamp_micros("t").alias("silent_since"), F.timestamp_micros("due").alias("alert_at"))


def silent_feeds_stream(stream: DataFrame, alerts: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append an alert to the table at ``alerts`` when a feed is silent for longer than usual.

    ``stream`` has ``source`` and ``received_at`` and comes in order of arrival.
    Re-delivered copies change nothing, nor does a row that comes after later ones
    of its feed.  Read the table with :func:`read_alerts`; the state is kept in
    ``<alerts>-pauses``.
    """

    state = f"{alerts}-pauses"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = {n: folder for n, folder in batch_folders(spark, state).items() if n < batch_id}
        known = spark.read.schema(STATE).parquet(earlier[max(earlier)]) if earlier else spark.createDataFrame([], STATE)
        end = F.max("at").over(Window.partitionBy("source"))
        known = known.withColumn("end", end).where(F.col("at") > F.col("end") - MEMORY).drop("end")

        def pauses() -> DataFrame:
            last = known.groupBy("source").agg(F.max("at").alias("at"))
            seen = last.select(F.col("source").alias("feed"), F.col("at").alias("seen"))
            rows = batch.select("source", F.unix_micros("received_at").alias("at")).where("at is not null").distinct()
            rows = rows.join(seen, F.col("source").eqNullSafe(F.col("feed")) & (F.col("at") <= F.col("seen")), "left_anti")
            return deciding_pauses(rows, last).withColumn("new", F.lit(True)).unionByName(known.withColumn("new", F.lit(False)))

        found = append_once(state, batch_id, pauses, spark)
        now, before = found.agg(F.max("at"), F.max(F.when(~F.col("new"), F.col("at")))).first()
        old, new = (found.where(c).drop("new") for c in ("not new", "new"))
        append_once(alerts, batch_id, lambda: new_silences(old, new, before, now or 0), spark)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The alerts so far: source, silent_since, alert_at; none if nothing has arrived."""
    rows = read_batches(spark, alerts)
    return spark.createDataFrame([], "source string, silent_since timestamp, alert_at timestamp") if rows is None else rows
