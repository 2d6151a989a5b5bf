"""Reference SQL for the extract and the relations derived from it."""

from lagwatch.plans.sqltext import MARKETS_IN

def base_extraction_sql(
    fulfillment_ds: str = "(SELECT max(ds) FROM fulfillment_core)",
    logistics_ds: str = "(SELECT max(ds) FROM logistics_detail)",
) -> str:
    """The extract for the given snapshot expressions (the newest by default)."""
    return f"""
WITH f AS (
    SELECT tracking_reference, market_code, buyer_account_id,
           strftime(fulfillment_date, '%Y-%m') AS month, fulfillment_date,
           CASE terminal_delivery_status WHEN 'DELIVERY_FAILED' THEN 'Failed'
                                         WHEN 'DELIVERED' THEN 'Delivered' END AS outcome,
           payment_method_type, buyer_risk_segment, category_level2_name
    FROM fulfillment_core
    WHERE ds = {fulfillment_ds}
      AND market_code IN {MARKETS_IN}
      AND sla_performance_flag = 'Within' AND order_to_rts_days <= 2
      AND terminal_delivery_status IN ('DELIVERY_FAILED', 'DELIVERED')
      AND fulfillment_date >= TIMESTAMP '2026-01-01' AND fulfillment_date < TIMESTAMP '2026-08-01'
), l AS (
    SELECT tracking_reference, market_code,
           greatest(stage1_rts_ts, stage1_rts_updated_ts) AS rts_time,
           greatest(stage1_tts_ts, stage1_tts_updated_ts) AS tts_time,
           greatest(stage1_delivery_failed_ts, stage1_delivery_failed_updated_ts) AS fd_time,
           greatest(stage1_delivered_ts, stage2_delivered_ts, stage3_delivered_ts,
                    stage1_delivered_updated_ts) AS delivered_time,
           is_tts_on_time, is_rts_on_time, backlog_aging_days_from_handover, handover_timestamp
    FROM logistics_detail
    WHERE ds = {logistics_ds} AND market_code IN {MARKETS_IN}
)
SELECT f.tracking_reference, f.market_code, f.buyer_account_id, f.month, f.fulfillment_date,
       f.outcome, f.payment_method_type, f.buyer_risk_segment, f.category_level2_name,
       l.rts_time, l.tts_time, l.fd_time, l.delivered_time, l.is_tts_on_time, l.is_rts_on_time,
       l.backlog_aging_days_from_handover, l.handover_timestamp
FROM f JOIN l ON f.tracking_reference = l.tracking_reference AND f.market_code = l.market_code
"""


# Scoped finished packages of the newest fulfillment snapshot joined to the
# newest logistics snapshot, stage times resolved to their latest variant.
BASE_EXTRACTION_SQL = base_extraction_sql()


def lagged_sql(anchor: str = "tts_time", base: str = BASE_EXTRACTION_SQL) -> str:
    """Extract rows with a valid calendar-day lag from ``anchor`` and its bucket number."""
    return f"""
    SELECT *, CASE WHEN lag_days <= 1 THEN 1 WHEN lag_days >= 8 THEN 8 ELSE lag_days END AS bucket
    FROM (
        SELECT b.*,
               CAST(CAST(CASE b.outcome WHEN 'Failed' THEN b.fd_time
                                        WHEN 'Delivered' THEN b.delivered_time END AS DATE)
                    - CAST(b.{anchor} AS DATE) AS INTEGER) AS lag_days
        FROM ({base}) b
    ) x
    WHERE lag_days >= 0
    """


# Lagged rows measured from pickup (transit-to-shipment).
LAGGED_TTS_SQL = lagged_sql("tts_time")
