"""Comparisons, projections and the status history against reference SQL and worked-out cases."""

import pytest

from lagwatch import reports
from lagwatch.plans import outlook_sql as q
from tests.compare import assert_matches_sql

CASES = [
    (reports.fd_ratio_change_drivers, q.FD_RATIO_CHANGE_DRIVERS_SQL),
    (reports.scoped_lag_report, q.SCOPED_LAG_REPORT_SQL),
    (reports.cohort_failure_projection, q.COHORT_FAILURE_PROJECTION_SQL),
    (reports.trigger_workload_replay, q.TRIGGER_WORKLOAD_REPLAY_SQL),
    (reports.package_status_history, q.PACKAGE_STATUS_HISTORY_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, dataset, report, sql):
    assert_matches_sql(report(spark, dataset), sql, dataset)


def test_findings_agree_with_their_own_reports(spark, dataset):
    holds = {(r["finding"], r["market_code"]): r["holds"] for r in reports.findings_recheck(spark, dataset).collect()}
    markets = {r["market_code"] for r in reports.monthly_fd_overview(spark, dataset).collect()}
    assert holds.keys() == {(finding, m) for finding in "ABCDEFG" for m in markets}
    apart = [(r["market_code"], r["separated"]) for r in reports.peak_separation(spark, dataset).collect()]
    spikes = {r["market_code"] for r in reports.tail_spike(spark, dataset).collect() if r["spike"]}
    bucket_spikes = {r["market_code"] for r in reports.bucket_spike(spark, dataset).collect()}
    for m in markets:
        assert holds["B", m] == all(s for market, s in apart if market == m)
        assert (holds["D", m], holds["F", m]) == (m in spikes, m in bucket_spikes)
