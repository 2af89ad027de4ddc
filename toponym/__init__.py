"""Reconcile hand-typed place names with a trusted gazetteer on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``toponym.functions`` - column expressions: the name normaliser, edit
  distance and tier labels.
* ``toponym.sources`` - readers for the Parquet tables and the delimited
  text files, and the report writers.
* ``toponym.operators`` - cleaning, exact and fuzzy matching, the tier
  cascade, the report and data-quality tables.
* ``toponym.plans`` - whole jobs (files in, report out; per-record
  enrichment; daily incremental runs) and one function per named query.
* ``toponym.streaming`` - Structured Streaming ingestion and dashboards.
"""

from toponym.functions.normalize import normalize_name
from toponym.operators.cascade import tiered_match
from toponym.operators.report import match_report

__all__ = ["normalize_name", "tiered_match", "match_report"]
