"""Table-writing jobs: returned rows against reference SQL, and reruns."""

import os

import pytest

from lagwatch import reports
from lagwatch.plans import jobs_sql as q
from lagwatch.sources import read_table
from tests.compare import assert_matches_sql, spark_rows

CASES = [
    (reports.pinned_snapshot_extract, q.PINNED_SNAPSHOT_EXTRACT_SQL),
    (reports.daily_lag_report_refresh, q.DAILY_LAG_REPORT_REFRESH_SQL),
    (reports.fd_concentration_history, q.FD_CONCENTRATION_HISTORY_SQL),
    (reports.package_state_merge, q.PACKAGE_STATE_MERGE_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, dataset, report, sql):
    assert_matches_sql(report(spark, dataset), sql, dataset)


@pytest.mark.parametrize("report", [reports.base_extraction, reports.journey_stage_events])
def test_results_can_be_read_after_a_rerun(spark, sf_small, report):
    first = report(spark, sf_small)
    second = report(spark, sf_small)
    assert spark_rows(first) == spark_rows(second)
