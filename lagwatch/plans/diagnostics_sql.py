"""Reference SQL for the diagnostics, built on the summary and monthly overview."""

from lagwatch.plans.distributions_sql import FD_CONCENTRATION_SUMMARY_SQL
from lagwatch.plans.extract_sql import BASE_EXTRACTION_SQL, LAGGED_TTS_SQL
from lagwatch.plans.sqltext import bucket_label, pct, signed_pct

# Summary rows with their bucket number.
SUMMARY_WITH_ORDINAL_SQL = f"""
SELECT *, CASE time_lag_bucket WHEN '1 day' THEN 1 WHEN '8 days and above' THEN 8
          ELSE CAST(substr(time_lag_bucket, 1, 1) AS INTEGER) END AS ord
FROM ({FD_CONCENTRATION_SUMMARY_SQL}) s
"""

# Strict falls of the failure ratio across consecutive present buckets, and
# whether buckets 7 and 8+ both exist and lead every other bucket.
FD_RATIO_TREND_SQL = f"""
WITH l AS (
    SELECT *, lag(fd_packages) OVER w AS pfd, lag(total_packages) OVER w AS ptot,
           max(CASE WHEN ord = 7 THEN fd_packages END) OVER c AS fd7,
           max(CASE WHEN ord = 7 THEN total_packages END) OVER c AS t7,
           max(CASE WHEN ord = 8 THEN fd_packages END) OVER c AS fd8,
           max(CASE WHEN ord = 8 THEN total_packages END) OVER c AS t8
    FROM ({SUMMARY_WITH_ORDINAL_SQL}) s
    WINDOW w AS (PARTITION BY month, market_code ORDER BY ord), c AS (PARTITION BY month, market_code)
), g AS (
    SELECT month, market_code, CAST(count(*) AS INTEGER) AS buckets_present,
           CAST(count(*) FILTER (WHERE pfd IS NOT NULL
                AND CAST(fd_packages AS HUGEINT) * ptot < CAST(pfd AS HUGEINT) * total_packages) AS INTEGER) AS falls,
           max(t7) IS NOT NULL AND max(t8) IS NOT NULL AND bool_and(ord IN (7, 8) OR (
               CAST(fd_packages AS HUGEINT) * t7 < CAST(fd7 AS HUGEINT) * total_packages AND
               CAST(fd_packages AS HUGEINT) * t8 < CAST(fd8 AS HUGEINT) * total_packages)) AS top_two_late
    FROM l GROUP BY month, market_code
)
SELECT month, market_code, buckets_present, falls, falls = 0 AS monotone,
       coalesce(top_two_late, false) AS top_two_late
FROM g
"""

# Buckets of peak successes and failures (ties to the lower bucket) and their gap.
PEAK_SEPARATION_SQL = f"""
WITH s AS (
    SELECT *, max(sd_packages) OVER c AS msd, max(fd_packages) OVER c AS mfd
    FROM ({SUMMARY_WITH_ORDINAL_SQL}) x WINDOW c AS (PARTITION BY month, market_code)
), p AS (
    SELECT month, market_code,
           CAST(min(CASE WHEN msd > 0 AND sd_packages = msd THEN ord END) AS INTEGER) AS sd_peak_bucket,
           CAST(min(CASE WHEN mfd > 0 AND fd_packages = mfd THEN ord END) AS INTEGER) AS fd_peak_bucket
    FROM s GROUP BY month, market_code
)
SELECT month, market_code, sd_peak_bucket, fd_peak_bucket, fd_peak_bucket - sd_peak_bucket AS gap,
       fd_peak_bucket - sd_peak_bucket >= 5 AS separated
FROM p
"""

# Successes inside the 2-3 day window: share of all successes and success rates.
HEALTHY_WINDOW_SHARE_SQL = f"""
WITH g AS (
    SELECT month, market_code,
           CAST(sum(CASE WHEN time_lag_bucket IN ('2 days', '3 days') THEN sd_packages ELSE 0 END) AS BIGINT) AS sd_in,
           CAST(sum(sd_packages) AS BIGINT) AS sd_all,
           CAST(sum(CASE WHEN time_lag_bucket IN ('2 days', '3 days') THEN total_packages ELSE 0 END) AS BIGINT) AS tot_in,
           CAST(sum(CASE WHEN time_lag_bucket NOT IN ('2 days', '3 days') THEN sd_packages ELSE 0 END) AS BIGINT) AS sd_out,
           CAST(sum(CASE WHEN time_lag_bucket NOT IN ('2 days', '3 days') THEN total_packages ELSE 0 END) AS BIGINT) AS tot_out
    FROM ({FD_CONCENTRATION_SUMMARY_SQL}) s GROUP BY month, market_code
)
SELECT month, market_code, {pct('sd_in', 'sd_all')} AS window_sd_share_pct,
       {pct('sd_in', 'tot_in')} AS inside_success_pct, {pct('sd_out', 'tot_out')} AS outside_success_pct
FROM g
"""

# Failures, failure ratio and tail share of failures per month and market.
MONTHLY_FD_OVERVIEW_SQL = f"""
WITH g AS (
    SELECT month, market_code,
           CAST(count(DISTINCT CASE WHEN outcome = 'Failed' THEN tracking_reference END) AS BIGINT) AS fd_packages,
           CAST(count(DISTINCT tracking_reference) AS BIGINT) AS total_packages,
           CAST(count(DISTINCT CASE WHEN outcome = 'Failed' AND bucket = 8 THEN tracking_reference END) AS BIGINT)
               AS tail_fd_packages
    FROM ({LAGGED_TTS_SQL}) l GROUP BY month, market_code
)
SELECT month, market_code, fd_packages, total_packages, tail_fd_packages,
       {pct('fd_packages', 'total_packages')} AS fd_ratio_pct, {pct('tail_fd_packages', 'fd_packages')} AS tail_share_pct
FROM g
"""

# Per market: months first in tail share, tail-share range and failure volume rank.
STRUCTURAL_BACKLOG_SQL = f"""
WITH m AS ({MONTHLY_FD_OVERVIEW_SQL}),
firsts AS (
    SELECT a.market_code, a.month,
           a.fd_packages > 0 AND NOT EXISTS (
               SELECT 1 FROM m b WHERE b.month = a.month AND b.fd_packages > 0
                 AND CAST(b.tail_fd_packages AS HUGEINT) * a.fd_packages
                     > CAST(a.tail_fd_packages AS HUGEINT) * b.fd_packages) AS is_first
    FROM m a
), g AS (
    SELECT m.market_code, CAST(count(*) AS INTEGER) AS months,
           min(tail_share_pct) AS min_tail_share_pct, max(tail_share_pct) AS max_tail_share_pct,
           CAST(count(*) FILTER (WHERE is_first) AS INTEGER) AS months_ranked_first,
           CAST(sum(fd_packages) AS BIGINT) AS fd_volume
    FROM m JOIN firsts f ON m.market_code = f.market_code AND m.month = f.month
    GROUP BY m.market_code
)
SELECT market_code, months, min_tail_share_pct, max_tail_share_pct, months_ranked_first, fd_volume,
       CAST(rank() OVER (ORDER BY fd_volume DESC) AS INTEGER) AS fd_volume_rank,
       months_ranked_first = months AS structural
FROM g
"""

# Month-over-month change of the tail share, flagged at 10 points and ranked.
TAIL_SPIKE_SQL = f"""
WITH m AS ({MONTHLY_FD_OVERVIEW_SQL}),
c AS (
    SELECT cur.market_code, cur.month, prev.tail_share_pct AS previous_tail_share_pct, cur.tail_share_pct,
           CAST(cur.tail_fd_packages AS HUGEINT) * prev.fd_packages
               - CAST(prev.tail_fd_packages AS HUGEINT) * cur.fd_packages AS num,
           CAST(cur.fd_packages AS HUGEINT) * prev.fd_packages AS den
    FROM m cur JOIN m prev ON prev.market_code = cur.market_code
     AND prev.month = strftime(CAST(cur.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
    WHERE cur.fd_packages > 0 AND prev.fd_packages > 0
)
SELECT market_code, month, previous_tail_share_pct, tail_share_pct, {signed_pct('num', 'den')} AS change_pp,
       {signed_pct('num', 'den')} >= 10 AS spike,
       CAST(1 + (SELECT count(*) FROM c c2 WHERE c2.num * c1.den > c1.num * c2.den) AS INTEGER) AS change_rank
FROM c c1
"""

# Markets whose failure ratio falls every baseline month while the tail share stays flat.
MASKED_TAIL_SQL = f"""
WITH m AS (SELECT * FROM ({MONTHLY_FD_OVERVIEW_SQL}) x WHERE month BETWEEN '2026-05' AND '2026-07'),
l AS (
    SELECT *, lag(fd_packages) OVER w AS pfd, lag(total_packages) OVER w AS ptot
    FROM m WINDOW w AS (PARTITION BY market_code ORDER BY month)
), g AS (
    SELECT market_code, CAST(count(*) AS INTEGER) AS months,
           bool_and(pfd IS NULL OR CAST(fd_packages AS HUGEINT) * ptot < CAST(pfd AS HUGEINT) * total_packages)
               AS ratio_falls_every_month,
           arg_max(tail_fd_packages, CAST(tail_fd_packages AS DOUBLE) / fd_packages) FILTER (WHERE fd_packages > 0) AS ht,
           arg_max(fd_packages, CAST(tail_fd_packages AS DOUBLE) / fd_packages) FILTER (WHERE fd_packages > 0) AS hf,
           arg_min(tail_fd_packages, CAST(tail_fd_packages AS DOUBLE) / fd_packages) FILTER (WHERE fd_packages > 0) AS lt,
           arg_min(fd_packages, CAST(tail_fd_packages AS DOUBLE) / fd_packages) FILTER (WHERE fd_packages > 0) AS lf
    FROM l GROUP BY market_code
), r AS (
    SELECT *, {signed_pct('CAST(ht AS HUGEINT) * lf - CAST(lt AS HUGEINT) * hf', 'CAST(hf AS HUGEINT) * lf')}
        AS tail_range_pp
    FROM g WHERE months >= 2
)
SELECT market_code, months, ratio_falls_every_month, tail_range_pp,
       coalesce(ratio_falls_every_month AND tail_range_pp <= 5, false) AS masked
FROM r
"""

# Buckets 2-7 whose failure ratio exceeds 1.5 times both neighbours'.
BUCKET_SPIKE_SQL = f"""
WITH s AS ({SUMMARY_WITH_ORDINAL_SQL})
SELECT b.month, b.market_code, b.time_lag_bucket, b.fd_ratio_pct,
       p.fd_ratio_pct AS prev_fd_ratio_pct, n.fd_ratio_pct AS next_fd_ratio_pct
FROM s b
JOIN s p ON p.month = b.month AND p.market_code = b.market_code AND p.ord = b.ord - 1
JOIN s n ON n.month = b.month AND n.market_code = b.market_code AND n.ord = b.ord + 1
WHERE b.ord BETWEEN 2 AND 7 AND b.total_packages >= 30
  AND 2 * CAST(b.fd_packages AS HUGEINT) * p.total_packages > 3 * CAST(p.fd_packages AS HUGEINT) * b.total_packages
  AND 2 * CAST(b.fd_packages AS HUGEINT) * n.total_packages > 3 * CAST(n.fd_packages AS HUGEINT) * b.total_packages
"""

# First month's failures against the mean of later months per market.
RAMP_UP_MONTH_SQL = f"""
WITH m AS ({MONTHLY_FD_OVERVIEW_SQL}),
g AS (
    SELECT market_code, count(*) AS n, min(month) AS first_month, arg_min(fd_packages, month) AS first_fd,
           sum(fd_packages) AS total
    FROM m GROUP BY market_code HAVING count(*) >= 2
)
SELECT market_code, first_month, CAST(first_fd AS BIGINT) AS first_fd,
       CAST(total - first_fd AS DOUBLE) / (n - 1) AS later_mean_fd,
       CASE WHEN total - first_fd > 0 THEN CAST(first_fd * (n - 1) AS DOUBLE) / (total - first_fd) END AS ratio,
       coalesce(total - first_fd > 0 AND 2 * first_fd * (n - 1) < total - first_fd, false) AS ramp_up
FROM g
"""

# Baseline months pooled: failure ratio and concentrations per market and bucket.
BASELINE_RISK_CURVE_SQL = f"""
WITH p AS (
    SELECT market_code, bucket,
           CAST(count(DISTINCT CASE WHEN outcome = 'Failed' THEN tracking_reference END) AS BIGINT) AS fd_packages,
           CAST(count(DISTINCT CASE WHEN outcome = 'Delivered' THEN tracking_reference END) AS BIGINT) AS sd_packages,
           CAST(count(DISTINCT tracking_reference) AS BIGINT) AS total_packages
    FROM ({LAGGED_TTS_SQL}) l WHERE month BETWEEN '2026-05' AND '2026-07'
    GROUP BY market_code, bucket
)
SELECT market_code, {bucket_label('bucket')} AS time_lag_bucket, fd_packages, sd_packages, total_packages,
       {pct('fd_packages', 'total_packages')} AS fd_ratio_pct,
       {pct('fd_packages', 'CAST(sum(fd_packages) OVER (PARTITION BY market_code) AS BIGINT)')} AS fd_concentration_pct,
       {pct('sd_packages', 'CAST(sum(sd_packages) OVER (PARTITION BY market_code) AS BIGINT)')} AS sd_concentration_pct
FROM p
"""

# Elapsed seconds and floor days between stages per extract row.
STAGE_ELAPSED_TIME_SQL = f"""
WITH b AS (
    SELECT tracking_reference, market_code, outcome, rts_time, tts_time,
           CASE outcome WHEN 'Failed' THEN fd_time WHEN 'Delivered' THEN delivered_time END AS end_time
    FROM ({BASE_EXTRACTION_SQL}) x
), s AS (
    SELECT tracking_reference, market_code, outcome,
           CAST(date_diff('second', rts_time, tts_time) AS BIGINT) AS rts_to_tts_seconds,
           CAST(date_diff('second', tts_time, end_time) AS BIGINT) AS tts_to_outcome_seconds,
           CAST(date_diff('second', rts_time, end_time) AS BIGINT) AS rts_to_outcome_seconds
    FROM b
)
SELECT *, CAST(floor(rts_to_tts_seconds / 86400) AS BIGINT) AS rts_to_tts_days,
       CAST(floor(tts_to_outcome_seconds / 86400) AS BIGINT) AS tts_to_outcome_days,
       CAST(floor(rts_to_outcome_seconds / 86400) AS BIGINT) AS rts_to_outcome_days
FROM s
"""
