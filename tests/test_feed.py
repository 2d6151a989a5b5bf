"""Feed reports, consumed as streams, against SQL over the whole feed."""

import pytest

from lagwatch import reports
from lagwatch.streaming import feed_reports_sql as q
from tests.compare import assert_matches_sql

CASES = [
    (reports.stream_stage_times, q.STREAM_STAGE_TIMES_SQL),
    (reports.stream_outcome_lag_counts, q.STREAM_OUTCOME_LAG_COUNTS_SQL),
    (reports.stream_dedup_updates, q.STREAM_DEDUP_UPDATES_SQL),
    (reports.stream_late_arrival_audit, q.STREAM_LATE_ARRIVAL_AUDIT_SQL),
    (reports.stream_hourly_stage_counts, q.STREAM_HOURLY_STAGE_COUNTS_SQL),
    (reports.stream_sliding_pickup_volume, q.STREAM_SLIDING_PICKUP_VOLUME_SQL),
    (reports.stream_scan_sessions, q.STREAM_SCAN_SESSIONS_SQL),
    (reports.stream_open_package_alerts, q.STREAM_OPEN_PACKAGE_ALERTS_SQL),
    (reports.stream_unmatched_updates, q.STREAM_UNMATCHED_UPDATES_SQL),
    (reports.stream_daily_outcome_counts, q.STREAM_DAILY_OUTCOME_COUNTS_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_report_matches_reference_sql(spark, dataset, report, sql):
    assert_matches_sql(report(spark, dataset), sql, dataset)
