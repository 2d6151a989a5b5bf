"""Reference SQL for the breakdowns, roll-ups, percentiles and scope summaries."""

from lagwatch.plans.diagnostics_sql import SUMMARY_WITH_ORDINAL_SQL
from lagwatch.plans.extract_sql import BASE_EXTRACTION_SQL, LAGGED_TTS_SQL
from lagwatch.plans.sqltext import MARKETS_IN, bucket_label, pct

_FD = "CAST(count(DISTINCT CASE WHEN outcome = 'Failed' THEN tracking_reference END) AS BIGINT)"
_SD = "CAST(count(DISTINCT CASE WHEN outcome = 'Delivered' THEN tracking_reference END) AS BIGINT)"
_TAIL = "CAST(count(DISTINCT CASE WHEN outcome = 'Failed' AND bucket = 8 THEN tracking_reference END) AS BIGINT)"
_TOTAL = "CAST(count(DISTINCT tracking_reference) AS BIGINT)"

# Failure counts, ratio and concentration per payment type and bucket.
FD_CONCENTRATION_BY_PAYMENT_SQL = f"""
WITH g AS (
    SELECT month, market_code, upper(trim(payment_method_type)) AS payment, bucket,
           {_FD} AS fd_packages, {_SD} AS sd_packages, {_TOTAL} AS total_packages
    FROM ({LAGGED_TTS_SQL}) l GROUP BY ALL
)
SELECT month, market_code, payment, {bucket_label('bucket')} AS time_lag_bucket,
       fd_packages, sd_packages, total_packages, {pct('fd_packages', 'total_packages')} AS fd_ratio_pct,
       {pct('fd_packages', 'CAST(sum(fd_packages) OVER (PARTITION BY month, market_code, payment) AS BIGINT)')}
           AS fd_concentration_pct
FROM g
"""

# Failure ratio per risk segment and bucket.
FD_RATIO_BY_RISK_SEGMENT_SQL = f"""
WITH g AS (
    SELECT month, market_code, buyer_risk_segment, bucket,
           {_FD} AS fd_packages, {_SD} AS sd_packages, {_TOTAL} AS total_packages
    FROM ({LAGGED_TTS_SQL}) l GROUP BY ALL
)
SELECT month, market_code, buyer_risk_segment, {bucket_label('bucket')} AS time_lag_bucket,
       fd_packages, sd_packages, total_packages, {pct('fd_packages', 'total_packages')} AS fd_ratio_pct
FROM g
"""

# Failures, tail failures and failure ratio per market and normalised category.
CATEGORY_FD_RATIO_SQL = f"""
WITH g AS (
    SELECT market_code, lower(trim(category_level2_name)) AS category,
           {_FD} AS fd_packages, {_TAIL} AS tail_fd_packages, {_TOTAL} AS total_packages
    FROM ({LAGGED_TTS_SQL}) l GROUP BY ALL
)
SELECT market_code, category, fd_packages, tail_fd_packages, total_packages,
       {pct('fd_packages', 'total_packages')} AS fd_ratio_pct, {pct('tail_fd_packages', 'fd_packages')} AS tail_share_pct
FROM g
"""

# Five categories with the highest tail share per market (30 failures or more).
TOP_TAIL_CATEGORIES_SQL = f"""
SELECT market_code, CAST(rank AS INTEGER) AS rank, category, fd_packages, tail_share_pct
FROM (
    SELECT *, row_number() OVER (PARTITION BY market_code
        ORDER BY CAST(tail_fd_packages AS DOUBLE) / fd_packages DESC, fd_packages DESC, category NULLS LAST) AS rank
    FROM ({CATEGORY_FD_RATIO_SQL}) c WHERE fd_packages >= 30
) r
WHERE rank <= 5
"""

# Failures, tail share and failure ratio per month, market and payment type.
PAYMENT_FD_OVERVIEW_SQL = f"""
WITH g AS (
    SELECT month, market_code, upper(trim(payment_method_type)) AS payment,
           {_FD} AS fd_packages, {_TAIL} AS tail_fd_packages, {_TOTAL} AS total_packages
    FROM ({LAGGED_TTS_SQL}) l GROUP BY ALL
)
SELECT month, market_code, payment, fd_packages, tail_fd_packages, total_packages,
       {pct('fd_packages', 'total_packages')} AS fd_ratio_pct, {pct('tail_fd_packages', 'fd_packages')} AS tail_share_pct
FROM g
"""

# Failures, tail share and failure ratio per market and ISO weekday of pickup.
TAIL_SHARE_BY_PICKUP_WEEKDAY_SQL = f"""
WITH g AS (
    SELECT market_code, CAST(isodow(tts_time) AS INTEGER) AS weekday,
           {_FD} AS fd_packages, {_TAIL} AS tail_fd_packages, {_TOTAL} AS total_packages
    FROM ({LAGGED_TTS_SQL}) l GROUP BY ALL
)
SELECT market_code, weekday, fd_packages, tail_fd_packages, total_packages,
       {pct('fd_packages', 'total_packages')} AS fd_ratio_pct, {pct('tail_fd_packages', 'fd_packages')} AS tail_share_pct
FROM g
"""

# Per-bucket counts at month-and-market, month and overall levels.
FD_CONCENTRATION_ROLLUP_SQL = f"""
WITH l AS (SELECT *, tracking_reference || chr(31) || market_code AS pkg FROM ({LAGGED_TTS_SQL}) x),
g AS (
    SELECT 'month_market' AS level, month, market_code, bucket,
           count(DISTINCT CASE WHEN outcome = 'Failed' THEN pkg END) AS fd,
           count(DISTINCT CASE WHEN outcome = 'Delivered' THEN pkg END) AS sd, count(DISTINCT pkg) AS total
    FROM l GROUP BY month, market_code, bucket
    UNION ALL
    SELECT 'month', month, NULL, bucket, count(DISTINCT CASE WHEN outcome = 'Failed' THEN pkg END),
           count(DISTINCT CASE WHEN outcome = 'Delivered' THEN pkg END), count(DISTINCT pkg)
    FROM l GROUP BY month, bucket
    UNION ALL
    SELECT 'all', NULL, NULL, bucket, count(DISTINCT CASE WHEN outcome = 'Failed' THEN pkg END),
           count(DISTINCT CASE WHEN outcome = 'Delivered' THEN pkg END), count(DISTINCT pkg)
    FROM l GROUP BY bucket
)
SELECT level, month, market_code, {bucket_label('bucket')} AS time_lag_bucket, CAST(fd AS BIGINT) AS fd_packages,
       CAST(sd AS BIGINT) AS sd_packages, CAST(total AS BIGINT) AS total_packages, {pct('fd', 'total')} AS fd_ratio_pct
FROM g
"""

# Failure ratio by on-time flags over the whole extract.
ON_TIME_FLAG_OUTCOMES_SQL = f"""
WITH g AS (
    SELECT market_code, is_rts_on_time, is_tts_on_time, {_FD} AS fd_packages, {_TOTAL} AS total_packages
    FROM ({BASE_EXTRACTION_SQL}) b GROUP BY ALL
)
SELECT *, {pct('fd_packages', 'total_packages')} AS fd_ratio_pct FROM g
"""

# Nearest-rank median and 90th percentile of pickup-to-outcome days.
LAG_PERCENTILES_SQL = f"""
WITH p AS (
    SELECT month, market_code, outcome, tracking_reference, min(lag_days) AS lag_days
    FROM ({LAGGED_TTS_SQL}) l GROUP BY month, market_code, outcome, tracking_reference
), r AS (
    SELECT *, count(*) OVER (PARTITION BY month, market_code, outcome ORDER BY lag_days
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           count(*) OVER (PARTITION BY month, market_code, outcome) AS n
    FROM p
)
SELECT month, market_code, outcome, CAST(max(n) AS BIGINT) AS packages,
       CAST(min(CASE WHEN 2 * cum >= n THEN lag_days END) AS INTEGER) AS p50_days,
       CAST(min(CASE WHEN 10 * cum >= 9 * n THEN lag_days END) AS INTEGER) AS p90_days,
       CAST(max(lag_days) AS INTEGER) AS max_days
FROM r GROUP BY month, market_code, outcome
"""

# Extract packages with both failed and delivered rows.
CONFLICTING_OUTCOME_PACKAGES_SQL = f"""
SELECT tracking_reference, market_code,
       CAST(count(*) FILTER (WHERE outcome = 'Failed') AS BIGINT) AS failed_rows,
       CAST(count(*) FILTER (WHERE outcome = 'Delivered') AS BIGINT) AS delivered_rows
FROM ({BASE_EXTRACTION_SQL}) b
GROUP BY tracking_reference, market_code
HAVING count(*) FILTER (WHERE outcome = 'Failed') > 0 AND count(*) FILTER (WHERE outcome = 'Delivered') > 0
"""

# Packages kept or dropped by the lag filter, with the first matching reason.
LAG_EXCLUSION_AUDIT_SQL = f"""
WITH r AS (
    SELECT month, market_code, outcome, tracking_reference,
           CASE WHEN tts_time IS NULL THEN 'missing_start'
                WHEN end_time IS NULL THEN 'missing_end'
                WHEN CAST(end_time AS DATE) - CAST(tts_time AS DATE) < 0 THEN 'negative_lag'
                ELSE 'kept' END AS reason
    FROM (SELECT *, CASE outcome WHEN 'Failed' THEN fd_time WHEN 'Delivered' THEN delivered_time END AS end_time
          FROM ({BASE_EXTRACTION_SQL}) b) x
)
SELECT month, market_code, outcome, reason, CAST(count(DISTINCT tracking_reference) AS BIGINT) AS packages
FROM r GROUP BY ALL
"""

_SCOPED_FULFILLMENT = f"""
SELECT *, strftime(fulfillment_date, '%Y-%m') AS month FROM fulfillment_core
WHERE ds = (SELECT max(ds) FROM fulfillment_core) AND market_code IN {MARKETS_IN}
  AND fulfillment_date >= TIMESTAMP '2026-01-01' AND fulfillment_date < TIMESTAMP '2026-08-01'
"""

_SLA = "(sla_performance_flag = 'Within' AND order_to_rts_days <= 2)"

# Finished packages and SLA-compliant ones per month and market.
SLA_COMPLIANCE_SUMMARY_SQL = f"""
WITH g AS (
    SELECT month, market_code, CAST(count(DISTINCT tracking_reference) AS BIGINT) AS packages,
           CAST(count(DISTINCT CASE WHEN {_SLA} THEN tracking_reference END) AS BIGINT) AS sla_packages
    FROM ({_SCOPED_FULFILLMENT}) f
    WHERE terminal_delivery_status IN ('DELIVERY_FAILED', 'DELIVERED')
    GROUP BY month, market_code
)
SELECT *, {pct('sla_packages', 'packages')} AS sla_pct FROM g
"""

# Item rows and packages per month, market and status in the newest snapshot.
STATUS_MIX_BY_MONTH_SQL = """
SELECT strftime(fulfillment_date, '%Y-%m') AS month, market_code, terminal_delivery_status,
       CAST(count(*) AS BIGINT) AS item_rows, CAST(count(DISTINCT tracking_reference) AS BIGINT) AS packages
FROM fulfillment_core WHERE ds = (SELECT max(ds) FROM fulfillment_core)
GROUP BY ALL
"""

# Orders with both delivered and failed packages.
SPLIT_OUTCOME_ORDERS_SQL = f"""
WITH f AS (SELECT *, tracking_reference || chr(31) || market_code AS pkg FROM ({_SCOPED_FULFILLMENT}) x
           WHERE order_reference IS NOT NULL)
SELECT order_reference, CAST(count(DISTINCT pkg) AS BIGINT) AS packages,
       CAST(count(DISTINCT CASE WHEN terminal_delivery_status = 'DELIVERY_FAILED' THEN pkg END) AS BIGINT)
           AS failed_packages,
       CAST(count(DISTINCT CASE WHEN terminal_delivery_status = 'DELIVERED' THEN pkg END) AS BIGINT)
           AS delivered_packages
FROM f GROUP BY order_reference
HAVING failed_packages >= 1 AND delivered_packages >= 1 AND packages >= 2
"""

# Packages surviving each step from fulfillment to a valid pickup lag.
COHORT_FUNNEL_SQL = f"""
WITH f AS ({_SCOPED_FULFILLMENT}),
b AS (SELECT DISTINCT month, market_code, tracking_reference FROM ({BASE_EXTRACTION_SQL}) x),
l AS (SELECT DISTINCT month, market_code, tracking_reference FROM ({LAGGED_TTS_SQL}) y)
SELECT f.month, f.market_code, CAST(count(DISTINCT f.tracking_reference) AS BIGINT) AS fulfilled,
       CAST(count(DISTINCT CASE WHEN {_SLA} THEN f.tracking_reference END) AS BIGINT) AS sla_ok,
       CAST(count(DISTINCT CASE WHEN {_SLA} AND terminal_delivery_status IN ('DELIVERY_FAILED', 'DELIVERED')
                                THEN f.tracking_reference END) AS BIGINT) AS finished,
       CAST(count(DISTINCT b.tracking_reference) AS BIGINT) AS matched,
       CAST(count(DISTINCT l.tracking_reference) AS BIGINT) AS valid_lag
FROM f
LEFT JOIN b ON b.month = f.month AND b.market_code = f.market_code AND b.tracking_reference = f.tracking_reference
LEFT JOIN l ON l.month = f.month AND l.market_code = f.market_code AND l.tracking_reference = f.tracking_reference
GROUP BY f.month, f.market_code
"""

# Wilson score interval of each bucket's failure ratio.
FD_RATIO_CONFIDENCE_INTERVAL_SQL = f"""
WITH s AS (
    SELECT month, market_code, time_lag_bucket, fd_packages, total_packages,
           CAST(fd_packages AS DOUBLE) / total_packages AS p, CAST(total_packages AS DOUBLE) AS n,
           1.959964 * 1.959964 AS z2
    FROM ({SUMMARY_WITH_ORDINAL_SQL}) x
)
SELECT month, market_code, time_lag_bucket, fd_packages, total_packages, p AS fd_ratio,
       (p + z2 / (2 * n)) / (1 + z2 / n) - 1.959964 * sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n) AS ci_low,
       (p + z2 / (2 * n)) / (1 + z2 / n) + 1.959964 * sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n) AS ci_high
FROM s
"""

# Days from ready-to-ship to pickup per month, market and bucket, with share.
PICKUP_DELAY_DISTRIBUTION_SQL = f"""
WITH d AS (
    SELECT month, market_code, tracking_reference,
           CAST(tts_time AS DATE) - CAST(rts_time AS DATE) AS lag_days
    FROM ({BASE_EXTRACTION_SQL}) b
), c AS (
    SELECT month, market_code, CASE WHEN lag_days <= 1 THEN 1 WHEN lag_days >= 8 THEN 8 ELSE lag_days END AS bucket,
           CAST(count(DISTINCT tracking_reference) AS BIGINT) AS package_count
    FROM d WHERE lag_days >= 0 GROUP BY ALL
)
SELECT month, market_code, {bucket_label('bucket')} AS time_lag_bucket, package_count,
       {pct('package_count', 'CAST(sum(package_count) OVER (PARTITION BY month, market_code) AS BIGINT)')}
           AS pct_of_packages
FROM c
"""

# Failures, tail failures and failure ratio per market and carrier backlog age.
BACKLOG_AGE_FD_RATIO_SQL = f"""
WITH g AS (
    SELECT market_code, backlog_aging_days_from_handover,
           {_FD} AS fd_packages, {_TAIL} AS tail_fd_packages, {_TOTAL} AS total_packages
    FROM ({LAGGED_TTS_SQL}) l GROUP BY ALL
)
SELECT market_code, backlog_aging_days_from_handover, fd_packages, tail_fd_packages, total_packages,
       {pct('fd_packages', 'total_packages')} AS fd_ratio_pct, {pct('tail_fd_packages', 'fd_packages')} AS tail_share_pct
FROM g
"""


# Failure ratio and tail share per market and ready-to-ship-to-pickup wait bucket.
FD_RATIO_BY_PICKUP_WAIT_SQL = f"""
WITH w AS (
    SELECT *, CAST(CAST(tts_time AS DATE) - CAST(rts_time AS DATE) AS INTEGER) AS wait_days
    FROM ({LAGGED_TTS_SQL}) l
), g AS (
    SELECT market_code,
           CASE WHEN wait_days <= 1 THEN 1 WHEN wait_days >= 8 THEN 8 ELSE wait_days END AS wait_bucket,
           {_FD} AS fd_packages, {_TAIL} AS tail_fd_packages, {_TOTAL} AS total_packages
    FROM w WHERE wait_days >= 0 GROUP BY ALL
)
SELECT market_code, {bucket_label('wait_bucket')} AS pickup_wait_bucket, fd_packages, tail_fd_packages,
       total_packages, {pct('fd_packages', 'total_packages')} AS fd_ratio_pct,
       {pct('tail_fd_packages', 'fd_packages')} AS tail_share_pct
FROM g
"""


# Failure ratio and tail share per market and carrier handover timing relative to pickup.
HANDOVER_TIMING_FD_RATIO_SQL = f"""
WITH h AS (
    SELECT *, CASE WHEN handover_timestamp IS NULL THEN 'no_handover'
                   WHEN handover_timestamp < tts_time THEN 'before_pickup'
                   WHEN handover_timestamp > tts_time + INTERVAL 24 HOUR THEN 'over_24h_after'
                   ELSE 'within_24h' END AS handover_timing
    FROM ({LAGGED_TTS_SQL}) l
), g AS (
    SELECT market_code, handover_timing,
           {_FD} AS fd_packages, {_TAIL} AS tail_fd_packages, {_TOTAL} AS total_packages
    FROM h GROUP BY ALL
)
SELECT market_code, handover_timing, fd_packages, tail_fd_packages, total_packages,
       {pct('fd_packages', 'total_packages')} AS fd_ratio_pct,
       {pct('tail_fd_packages', 'fd_packages')} AS tail_share_pct
FROM g
"""


# Failure ratio and tail share per market and seller preparation days. The
# extract does not carry the preparation days, so they are joined from the
# same scoped fulfillment rows (each fulfillment row keeps its own value).
FD_RATIO_BY_SELLER_PREP_SQL = f"""
WITH f AS (
    SELECT tracking_reference, market_code, order_to_rts_days,
           strftime(fulfillment_date, '%Y-%m') AS month,
           CASE terminal_delivery_status WHEN 'DELIVERY_FAILED' THEN 'Failed'
                                         WHEN 'DELIVERED' THEN 'Delivered' END AS outcome
    FROM fulfillment_core
    WHERE ds = (SELECT max(ds) FROM fulfillment_core) AND market_code IN {MARKETS_IN}
      AND {_SLA}
      AND terminal_delivery_status IN ('DELIVERY_FAILED', 'DELIVERED')
      AND fulfillment_date >= TIMESTAMP '2026-01-01' AND fulfillment_date < TIMESTAMP '2026-08-01'
), l AS (
    SELECT tracking_reference, market_code,
           greatest(stage1_tts_ts, stage1_tts_updated_ts) AS tts_time,
           greatest(stage1_delivery_failed_ts, stage1_delivery_failed_updated_ts) AS fd_time,
           greatest(stage1_delivered_ts, stage2_delivered_ts, stage3_delivered_ts,
                    stage1_delivered_updated_ts) AS delivered_time
    FROM logistics_detail
    WHERE ds = (SELECT max(ds) FROM logistics_detail) AND market_code IN {MARKETS_IN}
), r AS (
    SELECT f.tracking_reference, f.market_code, f.order_to_rts_days, f.outcome,
           CAST(CAST(CASE f.outcome WHEN 'Failed' THEN l.fd_time WHEN 'Delivered' THEN l.delivered_time END AS DATE)
                - CAST(l.tts_time AS DATE) AS INTEGER) AS lag_days
    FROM f JOIN l ON f.tracking_reference = l.tracking_reference AND f.market_code = l.market_code
), b AS (
    SELECT *, CASE WHEN lag_days <= 1 THEN 1 WHEN lag_days >= 8 THEN 8 ELSE lag_days END AS bucket
    FROM r WHERE lag_days >= 0
), g AS (
    SELECT market_code, order_to_rts_days,
           {_FD} AS fd_packages, {_TAIL} AS tail_fd_packages, {_TOTAL} AS total_packages
    FROM b GROUP BY ALL
)
SELECT market_code, order_to_rts_days, fd_packages, tail_fd_packages, total_packages,
       {pct('fd_packages', 'total_packages')} AS fd_ratio_pct,
       {pct('tail_fd_packages', 'fd_packages')} AS tail_share_pct
FROM g
"""
