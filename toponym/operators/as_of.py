"""As-of join: the latest row of a history before each event.

Each history row is in force from just after its time up to and including the
time of the next one with the same key.  Both sides are dealt by key and period of
``PERIOD_DAYS``, a history row to every period that it is in force in.  A key with
very many events or a very long history is so spread over its periods, and an event
meets only the few history rows of its own period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 7


def _period(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / (PERIOD_DAYS * 86_400_000_000))


def join_latest_before(events: DataFrame, history: DataFrame, keys: Sequence[str], time: str, since: str, order: str) -> DataFrame:
    """``events`` with the columns of the latest ``history`` row whose ``since`` is strictly before ``time``.

    Both sides have the columns ``keys``; null keys match nothing.  Of history
    rows of one key and time, the one with the largest ``order`` counts.
    Events without an earlier row keep nulls.
    """
    values = [c for c in history.columns if c not in keys]
    last = history.where(F.col(since).isNotNull()).groupBy(*keys, F.col(since).alias("_since")).agg(F.max_by(F.struct(*values), order).alias("_row"))
    latest = events.select(F.max(time)).scalar()
    until = F.lead("_since").over(Window.partitionBy(*keys).orderBy("_since"))
    in_force = last.withColumn("_until", until).where(F.col("_since") < latest)
    periods = F.sequence(_period(F.col("_since")), _period(F.least("_until", latest)))
    in_force = in_force.withColumn("_period", F.explode(periods))
    at = events.withColumn("_period", _period(F.col(time)))
    same = [at[k] == in_force[k] for k in (*keys, "_period")]
    joined = at.join(in_force, [*same, at[time] > in_force["_since"], F.coalesce(at[time] <= in_force["_until"], F.lit(True))], "left")
    return joined.select(*[at[c] for c in events.columns], *[in_force["_row"][c].alias(c) for c in values])
