"""Breakdowns, roll-ups and scope summaries against their reference SQL."""

import pytest

from lagwatch import reports
from lagwatch.plans import breakdowns_sql as q
from tests.compare import assert_matches_sql

CASES = [
    (reports.fd_concentration_by_payment, q.FD_CONCENTRATION_BY_PAYMENT_SQL),
    (reports.fd_ratio_by_risk_segment, q.FD_RATIO_BY_RISK_SEGMENT_SQL),
    (reports.category_fd_ratio, q.CATEGORY_FD_RATIO_SQL),
    (reports.top_tail_categories, q.TOP_TAIL_CATEGORIES_SQL),
    (reports.payment_fd_overview, q.PAYMENT_FD_OVERVIEW_SQL),
    (reports.tail_share_by_pickup_weekday, q.TAIL_SHARE_BY_PICKUP_WEEKDAY_SQL),
    (reports.fd_concentration_rollup, q.FD_CONCENTRATION_ROLLUP_SQL),
    (reports.on_time_flag_outcomes, q.ON_TIME_FLAG_OUTCOMES_SQL),
    (reports.lag_percentiles, q.LAG_PERCENTILES_SQL),
    (reports.conflicting_outcome_packages, q.CONFLICTING_OUTCOME_PACKAGES_SQL),
    (reports.lag_exclusion_audit, q.LAG_EXCLUSION_AUDIT_SQL),
    (reports.sla_compliance_summary, q.SLA_COMPLIANCE_SUMMARY_SQL),
    (reports.status_mix_by_month, q.STATUS_MIX_BY_MONTH_SQL),
    (reports.split_outcome_orders, q.SPLIT_OUTCOME_ORDERS_SQL),
    (reports.cohort_funnel, q.COHORT_FUNNEL_SQL),
    (reports.fd_ratio_confidence_interval, q.FD_RATIO_CONFIDENCE_INTERVAL_SQL),
    (reports.pickup_delay_distribution, q.PICKUP_DELAY_DISTRIBUTION_SQL),
    (reports.backlog_age_fd_ratio, q.BACKLOG_AGE_FD_RATIO_SQL),
    (reports.fd_ratio_by_pickup_wait, q.FD_RATIO_BY_PICKUP_WAIT_SQL),
    (reports.handover_timing_fd_ratio, q.HANDOVER_TIMING_FD_RATIO_SQL),
    (reports.fd_ratio_by_seller_prep, q.FD_RATIO_BY_SELLER_PREP_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_breakdown_matches_reference_sql(spark, dataset, report, sql):
    assert_matches_sql(report(spark, dataset), sql, dataset)
