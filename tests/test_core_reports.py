"""The extract, lag distributions and concentration summaries against their reference SQL."""

import pytest

from lagwatch import reports
from lagwatch.plans.distributions_sql import (
    FD_CONCENTRATION_SUMMARY_SQL,
    RTS_FD_CONCENTRATION_SUMMARY_SQL,
    RTS_LAG_DISTRIBUTION_SQL,
    TTS_LAG_DISTRIBUTION_SQL,
)
from lagwatch.plans.extract_sql import BASE_EXTRACTION_SQL
from tests.compare import assert_matches_sql

CASES = [
    (reports.base_extraction, BASE_EXTRACTION_SQL),
    (reports.rts_lag_distribution, RTS_LAG_DISTRIBUTION_SQL),
    (reports.tts_lag_distribution, TTS_LAG_DISTRIBUTION_SQL),
    (reports.fd_concentration_summary, FD_CONCENTRATION_SUMMARY_SQL),
    (reports.rts_fd_concentration_summary, RTS_FD_CONCENTRATION_SUMMARY_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, dataset, report, sql):
    assert_matches_sql(report(spark, dataset), sql, dataset)
