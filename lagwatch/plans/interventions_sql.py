"""Reference SQL for the work lists and buyer rules."""

from lagwatch.plans.extract_sql import LAGGED_TTS_SQL
from lagwatch.plans.sqltext import MARKETS_IN, pct, signed_pct

# Open packages of the newest snapshots with pickup time, days since pickup and COD flag.
OPEN_PACKAGES_SQL = f"""
WITH f AS (
    SELECT tracking_reference, market_code, bool_or(terminal_delivery_status = 'IN_TRANSIT') AS is_open,
           bool_or(upper(trim(payment_method_type)) = 'COD') AS cod
    FROM fulfillment_core
    WHERE ds = (SELECT max(ds) FROM fulfillment_core) AND market_code IN {MARKETS_IN}
    GROUP BY tracking_reference, market_code
), l AS (
    SELECT tracking_reference, market_code, max(greatest(stage1_tts_ts, stage1_tts_updated_ts)) AS tts_time,
           bool_and(greatest(stage1_delivered_ts, stage2_delivered_ts, stage3_delivered_ts,
                             stage1_delivered_updated_ts) IS NULL) AS undelivered
    FROM logistics_detail
    WHERE ds = (SELECT max(ds) FROM logistics_detail) AND market_code IN {MARKETS_IN}
    GROUP BY tracking_reference, market_code
)
SELECT f.tracking_reference, f.market_code, l.tts_time,
       CAST(DATE '2026-08-10' - CAST(l.tts_time AS DATE) AS INTEGER) AS days_since_tts,
       coalesce(f.cod, false) AS cod
FROM f JOIN l ON f.tracking_reference = l.tracking_reference AND f.market_code = l.market_code
WHERE f.is_open AND l.undelivered
"""

# Open COD packages at least seven days past pickup.
AGED_COD_CONTACTS_SQL = f"""
SELECT tracking_reference, market_code, tts_time, days_since_tts
FROM ({OPEN_PACKAGES_SQL}) o WHERE cod AND days_since_tts >= 7
"""

# Open packages at least three days past pickup, any payment.
INTERVENTION_QUEUE_SQL = f"""
SELECT tracking_reference, market_code, tts_time, days_since_tts, cod
FROM ({OPEN_PACKAGES_SQL}) o WHERE days_since_tts >= 3
"""

# Open packages per market and days since pickup.
OPEN_BACKLOG_AGE_SQL = f"""
SELECT market_code, days_since_tts, count(*) AS packages, count(*) FILTER (WHERE cod) AS cod_packages
FROM ({OPEN_PACKAGES_SQL}) o GROUP BY market_code, days_since_tts
"""

# Failures at exactly six days after pickup by backlog age and on-time flag.
LAG_DAY_DRILLDOWN_SQL = f"""
WITH g AS (
    SELECT market_code, backlog_aging_days_from_handover, is_tts_on_time,
           CAST(count(DISTINCT CASE WHEN outcome = 'Failed' THEN tracking_reference END) AS BIGINT) AS fd_packages,
           CAST(count(DISTINCT tracking_reference) AS BIGINT) AS total_packages
    FROM ({LAGGED_TTS_SQL}) l WHERE lag_days = 6
    GROUP BY market_code, backlog_aging_days_from_handover, is_tts_on_time
)
SELECT *, {pct('fd_packages', 'total_packages')} AS fd_ratio_pct FROM g
"""

# Weekly tail share of failures with week-over-week change and escalation.
WEEKLY_TAIL_MONITOR_SQL = f"""
WITH r AS (
    SELECT *, CAST(date_trunc('week', CAST(CASE outcome WHEN 'Failed' THEN fd_time
                                                    ELSE delivered_time END AS DATE)) AS DATE) AS week
    FROM ({LAGGED_TTS_SQL}) l
), g AS (
    SELECT market_code, week,
           CAST(count(DISTINCT CASE WHEN outcome = 'Failed' THEN tracking_reference END) AS BIGINT) AS fd_packages,
           CAST(count(DISTINCT CASE WHEN outcome = 'Failed' AND bucket = 8 THEN tracking_reference END) AS BIGINT)
               AS tail_fd_packages
    FROM r GROUP BY market_code, week
), c AS (
    SELECT g.*, {pct('g.tail_fd_packages', 'g.fd_packages')} AS tail_share_pct,
           CASE WHEN p.week IS NOT NULL THEN {signed_pct(
               'CAST(g.tail_fd_packages AS HUGEINT) * p.fd_packages - CAST(p.tail_fd_packages AS HUGEINT) * g.fd_packages',
               'CAST(g.fd_packages AS HUGEINT) * p.fd_packages')} END AS change_pp
    FROM g LEFT JOIN g p ON p.market_code = g.market_code AND p.week = g.week - 7
)
SELECT c.market_code, c.week, c.fd_packages, c.tail_fd_packages, c.tail_share_pct, c.change_pp,
       coalesce(c.change_pp > 0 AND p.change_pp > 0, false) AS escalate
FROM c LEFT JOIN c p ON p.market_code = c.market_code AND p.week = c.week - 7
"""

# Buyers whose failed packages with a valid lag were all in the 8+ day tail.
LATE_ONLY_BUYERS_SQL = f"""
SELECT buyer_account_id, market_code, CAST(count(DISTINCT tracking_reference) AS BIGINT) AS failed_packages
FROM ({LAGGED_TTS_SQL}) l
WHERE outcome = 'Failed' AND buyer_account_id IS NOT NULL
GROUP BY buyer_account_id, market_code
HAVING bool_and(bucket = 8)
"""

# Block-list pairs without late-only buyers, with rule count and first listing.
COD_BLOCK_CANDIDATES_SQL = f"""
SELECT b.buyer_account_id, b.market_code, CAST(count(DISTINCT b.rule_code) AS BIGINT) AS rules,
       min(b.listed_at) AS first_listed_at
FROM cod_block_list b
WHERE NOT EXISTS (SELECT 1 FROM ({LATE_ONLY_BUYERS_SQL}) lo
                  WHERE lo.buyer_account_id = b.buyer_account_id AND lo.market_code = b.market_code)
GROUP BY b.buyer_account_id, b.market_code
"""

# Failed, tail-failed and delivered packages per buyer and market.
BUYER_FAILURE_HISTORY_SQL = f"""
SELECT buyer_account_id, market_code,
       CAST(count(DISTINCT CASE WHEN outcome = 'Failed' THEN tracking_reference END) AS BIGINT) AS failed_packages,
       CAST(count(DISTINCT CASE WHEN outcome = 'Failed' AND bucket = 8 THEN tracking_reference END) AS BIGINT)
           AS tail_failed_packages,
       CAST(count(DISTINCT CASE WHEN outcome = 'Delivered' THEN tracking_reference END) AS BIGINT) AS delivered_packages,
       min(CASE WHEN outcome = 'Failed' THEN month END) AS first_failure_month,
       max(CASE WHEN outcome = 'Failed' THEN month END) AS last_failure_month
FROM ({LAGGED_TTS_SQL}) l
WHERE buyer_account_id IS NOT NULL
GROUP BY buyer_account_id, market_code
"""

# Twenty buyers with the most failed packages per market.
TOP_FAILING_BUYERS_SQL = f"""
SELECT market_code, CAST(rank AS INTEGER) AS rank, buyer_account_id, failed_packages, tail_failed_packages
FROM (
    SELECT *, row_number() OVER (PARTITION BY market_code ORDER BY failed_packages DESC, buyer_account_id) AS rank
    FROM ({BUYER_FAILURE_HISTORY_SQL}) h WHERE failed_packages > 0
) r
WHERE rank <= 20
"""

# Block-listed pairs with failures, late-only failures, or no history, per market.
BLOCK_LIST_COVERAGE_SQL = f"""
WITH pairs AS (
    SELECT DISTINCT buyer_account_id, market_code FROM cod_block_list WHERE market_code IS NOT NULL
), h AS ({BUYER_FAILURE_HISTORY_SQL}), lo AS ({LATE_ONLY_BUYERS_SQL})
SELECT p.market_code, CAST(count(*) AS BIGINT) AS listed,
       CAST(count(*) FILTER (WHERE h.failed_packages > 0) AS BIGINT) AS with_failures,
       CAST(count(*) FILTER (WHERE lo.buyer_account_id IS NOT NULL) AS BIGINT) AS late_only,
       CAST(count(*) FILTER (WHERE h.buyer_account_id IS NULL) AS BIGINT) AS unseen
FROM pairs p
LEFT JOIN h ON h.buyer_account_id = p.buyer_account_id AND h.market_code = p.market_code
LEFT JOIN lo ON lo.buyer_account_id = p.buyer_account_id AND lo.market_code = p.market_code
GROUP BY p.market_code
"""

# Block-list coverage per market and rule, with the late-only share of buyers with failures.
BLOCK_RULE_REVIEW_SQL = f"""
WITH pairs AS (
    SELECT DISTINCT buyer_account_id, market_code, rule_code FROM cod_block_list WHERE market_code IS NOT NULL
), h AS ({BUYER_FAILURE_HISTORY_SQL}), lo AS ({LATE_ONLY_BUYERS_SQL}),
g AS (
    SELECT p.market_code, p.rule_code, CAST(count(*) AS BIGINT) AS listed,
           CAST(count(*) FILTER (WHERE h.failed_packages > 0) AS BIGINT) AS with_failures,
           CAST(count(*) FILTER (WHERE lo.buyer_account_id IS NOT NULL) AS BIGINT) AS late_only,
           CAST(count(*) FILTER (WHERE h.buyer_account_id IS NULL) AS BIGINT) AS unseen
    FROM pairs p
    LEFT JOIN h ON h.buyer_account_id = p.buyer_account_id AND h.market_code = p.market_code
    LEFT JOIN lo ON lo.buyer_account_id = p.buyer_account_id AND lo.market_code = p.market_code
    GROUP BY p.market_code, p.rule_code
)
SELECT market_code, rule_code, listed, with_failures, late_only, unseen, {pct('late_only', 'with_failures')} AS late_only_pct
FROM g
"""

# Share delivered within three days of pickup and early versus late failure ratios.
DELIVERY_KPI_SQL = f"""
WITH g AS (
    SELECT month, market_code,
           count(DISTINCT tracking_reference) AS n,
           count(DISTINCT CASE WHEN lag_days <= 3 AND outcome = 'Delivered' THEN tracking_reference END) AS sd_early,
           count(DISTINCT CASE WHEN lag_days <= 3 THEN tracking_reference END) AS early,
           count(DISTINCT CASE WHEN lag_days <= 3 AND outcome = 'Failed' THEN tracking_reference END) AS fd_early,
           count(DISTINCT CASE WHEN lag_days > 3 THEN tracking_reference END) AS late,
           count(DISTINCT CASE WHEN lag_days > 3 AND outcome = 'Failed' THEN tracking_reference END) AS fd_late
    FROM ({LAGGED_TTS_SQL}) l GROUP BY month, market_code
)
SELECT month, market_code, {pct('sd_early', 'n')} AS within_kpi_pct, {pct('fd_early', 'early')} AS early_fd_ratio_pct,
       {pct('fd_late', 'late')} AS late_fd_ratio_pct
FROM g
"""
