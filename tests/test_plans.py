"""Physical plans: filters and columns reach the scan, no row-multiplying or
Python operators in the SQL pipelines."""

from __future__ import annotations

import contextlib
import io

from lagwatch import reports


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_summary_pushes_snapshot_and_scope_into_scan(spark, dataset):
    plan = _plan(reports.fd_concentration_summary(spark, dataset))
    assert "EqualTo(ds,ScalarSubquery" in plan
    assert "EqualTo(sla_performance_flag,Within)" in plan
    assert "GreaterThanOrEqual(fulfillment_date,2026-01-01T00:00)" in plan
    assert "LessThan(fulfillment_date,2026-08-01T00:00)" in plan
    assert "In(market_code, [MARKET_1,MARKET_2,MARKET_3,MARKET_4])" in plan


def test_summary_has_no_expand_python_or_cartesian(spark, dataset):
    plan = _plan(reports.fd_concentration_summary(spark, dataset))
    for op in ("Expand", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan


def test_summary_reads_only_needed_columns(spark, dataset):
    plan = _plan(reports.fd_concentration_summary(spark, dataset))
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas
    for line in read_schemas:
        for unused in ("buyer_account_id", "category_level2_name", "handover_timestamp", "payment_method_type"):
            assert unused not in line


def test_distributions_have_no_python(spark, dataset):
    for report in (reports.rts_lag_distribution, reports.tts_lag_distribution, reports.base_extraction):
        plan = _plan(report(spark, dataset))
        assert "EvalPython" not in plan and "CartesianProduct" not in plan
