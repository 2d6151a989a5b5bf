"""Diagnostics against their reference SQL."""

import pytest

from lagwatch import reports
from lagwatch.plans import diagnostics_sql as q
from tests.compare import assert_matches_sql

CASES = [
    (reports.fd_ratio_trend, q.FD_RATIO_TREND_SQL),
    (reports.peak_separation, q.PEAK_SEPARATION_SQL),
    (reports.healthy_window_share, q.HEALTHY_WINDOW_SHARE_SQL),
    (reports.monthly_fd_overview, q.MONTHLY_FD_OVERVIEW_SQL),
    (reports.structural_backlog, q.STRUCTURAL_BACKLOG_SQL),
    (reports.tail_spike, q.TAIL_SPIKE_SQL),
    (reports.masked_tail, q.MASKED_TAIL_SQL),
    (reports.bucket_spike, q.BUCKET_SPIKE_SQL),
    (reports.ramp_up_month, q.RAMP_UP_MONTH_SQL),
    (reports.baseline_risk_curve, q.BASELINE_RISK_CURVE_SQL),
    (reports.stage_elapsed_time, q.STAGE_ELAPSED_TIME_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_diagnostic_matches_reference_sql(spark, dataset, report, sql):
    assert_matches_sql(report(spark, dataset), sql, dataset)
