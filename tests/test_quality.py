"""Data checks against their reference SQL."""

import pytest

from lagwatch import reports
from lagwatch.plans import quality_sql as q
from tests.compare import assert_matches_sql

CASES = [
    (reports.package_key_audit, q.PACKAGE_KEY_AUDIT_SQL),
    (reports.stage_order_violations, q.STAGE_ORDER_VIOLATIONS_SQL),
    (reports.updated_variant_audit, q.UPDATED_VARIANT_AUDIT_SQL),
    (reports.stage_choice_sensitivity, q.STAGE_CHOICE_SENSITIVITY_SQL),
    (reports.duplicate_row_audit, q.DUPLICATE_ROW_AUDIT_SQL),
    (reports.snapshot_inventory, q.SNAPSHOT_INVENTORY_SQL),
    (reports.snapshot_load_validation, q.SNAPSHOT_LOAD_VALIDATION_SQL),
    (reports.snapshot_status_changes, q.SNAPSHOT_STATUS_CHANGES_SQL),
    (reports.handover_gap_audit, q.HANDOVER_GAP_AUDIT_SQL),
    (reports.delivery_survival_curve, q.DELIVERY_SURVIVAL_CURVE_SQL),
    (reports.journey_stage_events, q.JOURNEY_STAGE_EVENTS_SQL),
    (reports.feed_snapshot_reconciliation, q.FEED_SNAPSHOT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_reference_sql(spark, dataset, report, sql):
    assert_matches_sql(report(spark, dataset), sql, dataset)


def _key_audit_by_hand(f_rows, l_rows):
    """Brute-force version of the key audit over the newest snapshot rows."""
    f_ds = max(r[0] for r in f_rows)
    l_ds = max(r[0] for r in l_rows)
    f = [r for r in f_rows if r[0] == f_ds and r[2] is not None]
    lg = [r for r in l_rows if r[0] == l_ds and r[2] is not None]
    f_keys = {(r[1], r[2]) for r in f}
    l_keys = {(r[1], r[2]) for r in lg}
    # Null references never match across the two tables, so each side keeps its own key row.
    key_rows = [k for k in f_keys if k[0] is not None] + [k for k in f_keys if k[0] is None]
    key_rows += [k for k in l_keys if k[0] is None or k not in f_keys]
    markets_of_ref: dict = {}
    for ref, market in key_rows:
        markets_of_ref.setdefault(ref, set()).add(market)

    def statuses(k):
        return {r[3] for r in f if (r[1], r[2]) == k}

    out = {}
    for market in {k[1] for k in key_rows}:
        mine_f = {k for k in f_keys if k[1] == market}
        mine_l = {k for k in l_keys if k[1] == market}
        out[market] = (
            sum(1 for k in mine_l if sum(1 for r in lg if (r[1], r[2]) == k) > 1),
            sum(1 for k in mine_f if {"DELIVERED", "DELIVERY_FAILED"} <= statuses(k)),
            sum(1 for k in key_rows if k[1] == market and len(markets_of_ref[k[0]]) > 1),
            sum(1 for k in mine_f if k[0] is None or k not in l_keys),
            sum(1 for k in mine_l if k[0] is None or k not in f_keys),
        )
    return out
