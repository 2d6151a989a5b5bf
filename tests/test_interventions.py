"""Work lists and buyer rules against their reference SQL."""

import pytest

from lagwatch import reports
from lagwatch.plans import interventions_sql as q
from tests.compare import assert_matches_sql

CASES = [
    (reports.aged_cod_contacts, q.AGED_COD_CONTACTS_SQL),
    (reports.intervention_queue, q.INTERVENTION_QUEUE_SQL),
    (reports.open_backlog_age, q.OPEN_BACKLOG_AGE_SQL),
    (reports.lag_day_drilldown, q.LAG_DAY_DRILLDOWN_SQL),
    (reports.weekly_tail_monitor, q.WEEKLY_TAIL_MONITOR_SQL),
    (reports.late_only_buyers, q.LATE_ONLY_BUYERS_SQL),
    (reports.cod_block_candidates, q.COD_BLOCK_CANDIDATES_SQL),
    (reports.buyer_failure_history, q.BUYER_FAILURE_HISTORY_SQL),
    (reports.top_failing_buyers, q.TOP_FAILING_BUYERS_SQL),
    (reports.block_list_coverage, q.BLOCK_LIST_COVERAGE_SQL),
    (reports.block_rule_review, q.BLOCK_RULE_REVIEW_SQL),
    (reports.delivery_kpi, q.DELIVERY_KPI_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_work_list_matches_reference_sql(spark, dataset, report, sql):
    assert_matches_sql(report(spark, dataset), sql, dataset)
