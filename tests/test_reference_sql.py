"""Each query with reference SQL returns the same rows in Spark as the SQL does in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from toponym.plans import catalog
from toponym.plans.sql import reference_sql

TABLES = ["place_records", "gazetteer", "country_codes", "match_reviews"]
SQL = reference_sql()


def _canon(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in ("sf0.001", "odd"):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_root, folder, t)}.parquet')")
        cons[folder] = con
    yield cons


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_root, duck, name, folder):
    got = getattr(catalog, name)(spark, os.path.join(data_root, folder))
    want = duck[folder].execute(SQL[name]).fetchall()
    assert _rows(got.collect()) == _rows(want)
