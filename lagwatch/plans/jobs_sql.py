"""Reference SQL for what the table-writing jobs return."""

from lagwatch.plans.distributions_sql import (
    FD_CONCENTRATION_SUMMARY_SQL,
    RTS_LAG_DISTRIBUTION_SQL,
    TTS_LAG_DISTRIBUTION_SQL,
)
from lagwatch.plans.extract_sql import BASE_EXTRACTION_SQL, base_extraction_sql, lagged_sql
from lagwatch.plans.sqltext import bucket_label, pct

# The extract rebuilt from the 20260809 snapshot of both tables.
PINNED_SNAPSHOT_EXTRACT_SQL = base_extraction_sql("'20260809'", "'20260809'")

_NEWEST_F = "(SELECT max(ds) FROM fulfillment_core)"
_NEWEST_L = "(SELECT max(ds) FROM logistics_detail)"

# Rows of each output the daily refresh writes for the newest snapshots.
DAILY_LAG_REPORT_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, {_NEWEST_F} AS fulfillment_ds, {_NEWEST_L} AS logistics_ds, "
    f"CAST(count(*) AS BIGINT) AS rows FROM ({sql}) x"
    for name, sql in [
        ("base_extraction", BASE_EXTRACTION_SQL),
        ("rts_lag_distribution", RTS_LAG_DISTRIBUTION_SQL),
        ("tts_lag_distribution", TTS_LAG_DISTRIBUTION_SQL),
        ("fd_concentration_summary", FD_CONCENTRATION_SUMMARY_SQL),
    ]
)

# Concentration summary of every snapshot present in both tables.
FD_CONCENTRATION_HISTORY_SQL = f"""
WITH snaps AS (SELECT DISTINCT ds FROM fulfillment_core INTERSECT SELECT DISTINCT ds FROM logistics_detail),
rows AS (
    SELECT snaps.ds, l.* FROM snaps,
    LATERAL (SELECT * FROM ({lagged_sql("tts_time", base_extraction_sql("snaps.ds", "snaps.ds"))}) z) l
), p AS (
    SELECT ds, month, market_code, bucket,
           CAST(count(DISTINCT CASE WHEN outcome = 'Failed' THEN tracking_reference END) AS BIGINT) AS fd_packages,
           CAST(count(DISTINCT CASE WHEN outcome = 'Delivered' THEN tracking_reference END) AS BIGINT) AS sd_packages,
           CAST(count(DISTINCT tracking_reference) AS BIGINT) AS total_packages
    FROM rows GROUP BY ds, month, market_code, bucket
)
SELECT ds, month, market_code, {bucket_label('bucket')} AS time_lag_bucket, fd_packages, sd_packages, total_packages,
       {pct('fd_packages', 'total_packages')} AS fd_ratio_pct,
       {pct('fd_packages', 'CAST(sum(fd_packages) OVER (PARTITION BY ds, month, market_code) AS BIGINT)')}
           AS fd_concentration_pct,
       {pct('sd_packages', 'CAST(sum(sd_packages) OVER (PARTITION BY ds, month, market_code) AS BIGINT)')}
           AS sd_concentration_pct
FROM p
"""

_VALUE_COLUMNS = (
    "buyer_account_id, stage1_rts_ts, stage1_rts_updated_ts, stage1_tts_ts, stage1_tts_updated_ts, "
    "stage1_delivery_failed_ts, stage1_delivery_failed_updated_ts, stage1_delivered_ts, stage2_delivered_ts, "
    "stage3_delivered_ts, stage1_delivered_updated_ts, is_tts_on_time, is_rts_on_time, "
    "backlog_aging_days_from_handover, handover_timestamp"
)
_ORDER = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in _VALUE_COLUMNS.split(","))

# Each package's row from the newest snapshot holding it; among differing rows
# of that snapshot the greatest by column order (nulls lowest) wins.
PACKAGE_STATE_MERGE_SQL = f"""
SELECT tracking_reference, market_code, {_VALUE_COLUMNS}, ds AS last_ds
FROM (
    SELECT *, row_number() OVER (PARTITION BY tracking_reference, market_code ORDER BY ds DESC, {_ORDER}) AS rn
    FROM (SELECT DISTINCT * FROM logistics_detail) d
) r
WHERE rn = 1
"""
