"""Plan shape: built-in expressions only, no Cartesian products, pruned scans, explicit join parallelism."""

from __future__ import annotations

from toponym.operators import similarity
from toponym.plans import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_match_plan_has_no_python_and_no_cartesian(spark, small_tables):
    plan = _plan(catalog.match_report(spark, small_tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_similarity_join_keeps_its_partition_count(spark, small_tables):
    p = catalog._prepared(spark, small_tables)
    plan = _plan(similarity.candidate_pairs(p.residue(), p.gaz_keys))
    assert "REPARTITION_BY_NUM" in plan


def test_scan_reads_only_needed_columns(spark, small_tables):
    plan = _plan(catalog.blank_names_report(spark, small_tables))
    assert "ReadSchema: struct<record_id:bigint,city:string>" in plan
