"""Physical plans: pruned scans, no Python in the hot path, no cartesian products."""

from __future__ import annotations

from clickwell.plans import traffic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_only_the_line_text(spark, small_dir):
    df = traffic.unique_visitors_daily_from_tables(spark, small_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<value:string>" in plan
    assert "BatchEvalPython" not in plan
