"""Column-pruned loaders for the four Parquet tables of the reconciliation.

Each loader selects only the columns the caller names, so the Parquet scan
reads just those (``ReadSchema`` in the plan) and filters above it are pushed
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, keeping only ``columns`` if given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def place_records(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Typed records: record_id, country_code, city, source, recorded_at, received_at."""
    return read_table(spark, tables_dir, "place_records", *columns)


def gazetteer(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Trusted names: name_id, feature_id, cc_fips, full_name, full_name_nd, ..."""
    return read_table(spark, tables_dir, "gazetteer", *columns)


def country_codes(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Country code list: fips_code, iso2_code, iso3_code, country_name, region."""
    return read_table(spark, tables_dir, "country_codes", *columns)


def match_reviews(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Reviewer verdicts on proposed (typed name, gazetteer name) pairs."""
    return read_table(spark, tables_dir, "match_reviews", *columns)
