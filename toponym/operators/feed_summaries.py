"""Small daily summaries per feed that answer questions about any period.

A summary holds a HyperLogLog sketch of the names that a feed typed on a day and a KLL
sketch of its delivery delays.  Sketches of several days or feeds merge into that of
their union: a name seen on many days still counts once, and quantiles are those of
all delays together.  So a month or a year is answered from a few hundred bytes to
kilobytes per day and feed, without reading the records again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toponym.functions.normalize import normalize_name

SCHEMA = "day date, source string, names binary, delays binary, n_delays long"


def summarise_days(records: DataFrame) -> DataFrame:
    """One summary per UTC day of ``received_at`` and source."""
    key = F.when(F.col("country_code").isNotNull() & F.col("city").isNotNull(), F.xxhash64("country_code", normalize_name("city")))
    delay = (F.unix_micros("received_at") - F.unix_micros("recorded_at")) / 1e6
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    rows = records.select(day.alias("day"), "source", key.alias("key"), delay.alias("delay"))
    return rows.groupBy("day", "source").agg(F.hll_sketch_agg("key").alias("names"), F.kll_sketch_agg_double("delay").alias("delays"), F.count("delay").alias("n_delays"))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries; none if nothing is stored yet."""
    try:
        return spark.read.schema(SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMA)


def add_days(records: DataFrame, path: str) -> None:
    """Store the summaries of the days in ``records`` that ``path`` doesn't have yet.

    Days must be whole; those already stored are left as they are.
    """
    stored = read_summaries(records.sparkSession, path).select("day").distinct()
    summarise_days(records).join(stored, "day", "left_anti").write.mode("append").partitionBy("day").parquet(path)


def answer_periods(summaries: DataFrame, period: Column) -> DataFrame:
    """Per ``period`` and source, and per period over all sources (null): distinct names and delay quantiles.

    Columns: period, source, names, delay_median, delay_p95 (in seconds, null without delays).
    """
    both = summaries.select(period.alias("period"), F.explode(F.array("source", F.lit(None))).alias("source"), "names", "delays", "n_delays")
    merged = both.groupBy("period", "source").agg(
        F.hll_sketch_estimate(F.hll_union_agg("names")).cast("double").alias("names"), F.kll_merge_agg_double("delays").alias("delays"), F.sum("n_delays").alias("n")
    )

    def quantile(q: float) -> Column:
        return F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("delays", F.lit(q)))

    return merged.select("period", "source", "names", quantile(0.5).alias("delay_median"), quantile(0.95).alias("delay_p95"))
