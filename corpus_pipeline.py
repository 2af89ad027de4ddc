"""Turn a table of raw documents into a training mix.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)``, works
on every document that the step before it kept, and returns a DataFrame that is
written as Parquet and read again as the next step's ``docs``.  All steps but the
last return the columns of ``documents``; the last adds how often to take each
document.  Rows are told apart by a number of their own, so ids may be repeated or
null.  Other columns are passed on; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toponym.llm import decontamination, jaccard_join, quality_rules, secret_scan, source_mixing
from toponym.llm.tables import saved, sent_if_small, without_documents
from toponym.sources.tables import read_table


ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number per row, the same each time that the files are read."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.passing_documents(docs, quality_rules.language_references(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep one row: the first with the smallest id."""
    rows = numbered(docs)
    groups = jaccard_join.jaccard_components(rows, doc_id=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    groups = saved(groups.join(rows.select(ROW, "doc_id"), ROW), "groups")
    # Null ids come last.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    kept = groups.groupBy("component_id").agg(F.min_by(ROW, order).alias("kept"), F.count("*").alias("rows")).where("rows > 1")
    gone = groups.join(sent_if_small(saved(kept.select("component_id", "kept"), "kept")), "component_id").where(F.col(ROW) != F.col("kept")).select(ROW)
    return without_documents(rows, gone, ROW).drop(ROW)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = numbered(docs)
    leaks = decontamination.find_leaks(rows, read_table(spark, sf_dir, "benchmark"), doc_id=ROW)
    return without_documents(rows, leaks.select("doc_id"), ROW).drop(ROW)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    rows = numbered(docs)
    return secret_scan.redact_secrets(rows, secret_scan.scan_secrets(rows, doc_id=ROW), doc_id=ROW).drop(ROW)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mix takes, with ``copies``: how often (in place of a column of that name)."""
    docs = docs.drop("copies")
    rows = numbered(docs)
    copies = source_mixing.mix_sources(rows, doc_id=ROW).where("copies > 0").select(F.col("doc_id").alias(ROW), "copies")
    return rows.join(sent_if_small(saved(copies, "copies")), ROW).select(*docs.columns, "copies")


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_leaked_benchmarks),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
