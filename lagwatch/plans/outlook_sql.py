"""Reference SQL for the reports that compare periods, scopes and triggers, and for the status history."""

from lagwatch.plans.distributions_sql import FD_CONCENTRATION_SUMMARY_SQL
from lagwatch.plans.extract_sql import BASE_EXTRACTION_SQL, lagged_sql
from lagwatch.plans.interventions_sql import OPEN_PACKAGES_SQL
from lagwatch.plans.sqltext import MARKETS_IN, bucket_label, pct

# Change of the failure ratio from the month before, split by bucket weight and bucket ratio.
FD_RATIO_CHANGE_DRIVERS_SQL = f"""
WITH c AS (
    SELECT market_code, month, time_lag_bucket, fd_packages / total_packages AS r,
           total_packages / sum(total_packages) OVER (PARTITION BY market_code, month) AS w,
           strftime(CAST(month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS next_month
    FROM ({FD_CONCENTRATION_SUMMARY_SQL}) s
), pairs AS (
    SELECT DISTINCT n.market_code, n.month FROM c n JOIN c b ON n.market_code = b.market_code AND n.month = b.next_month
), cells AS (
    SELECT p.market_code, p.month, x.time_lag_bucket, coalesce(n.w, 0) AS w1, coalesce(b.w, 0) AS w0,
           coalesce(n.r, b.r) AS r1, coalesce(b.r, n.r) AS r0
    FROM pairs p CROSS JOIN (SELECT DISTINCT time_lag_bucket FROM c) x
    LEFT JOIN c n ON n.market_code = p.market_code AND n.month = p.month AND n.time_lag_bucket = x.time_lag_bucket
    LEFT JOIN c b ON b.market_code = p.market_code AND b.next_month = p.month AND b.time_lag_bucket = x.time_lag_bucket
    WHERE n.w IS NOT NULL OR b.w IS NOT NULL
)
SELECT market_code, month, round(100 * (sum(w1 * r1) - sum(w0 * r0)), 6) AS change_pp,
       round(100 * sum((w1 - w0) * (r1 + r0) / 2), 6) AS timing_pp,
       round(100 * sum((r1 - r0) * (w1 + w0) / 2), 6) AS failure_pp
FROM cells GROUP BY market_code, month
"""

_SLA_RULE = "AND sla_performance_flag = 'Within' AND order_to_rts_days <= 2"
_UPPER_DAY = " AND fulfillment_date < TIMESTAMP '2026-08-01'"
_LATER_START = BASE_EXTRACTION_SQL.replace("2026-01-01", "2026-04-01")

# The concentration summary with and without the SLA rule, April to July pooled.
SCOPED_LAG_REPORT_SQL = f"""
WITH l AS (
    SELECT 'published' AS scope, * FROM ({lagged_sql(base=_LATER_START)}) a
    UNION ALL SELECT 'any_sla', * FROM ({lagged_sql(base=_LATER_START.replace(_SLA_RULE, ""))}) b
), p AS (
    SELECT scope, market_code, bucket,
           count(DISTINCT CASE WHEN outcome = 'Failed' THEN tracking_reference END) AS fd_packages,
           count(DISTINCT CASE WHEN outcome = 'Delivered' THEN tracking_reference END) AS sd_packages,
           count(DISTINCT tracking_reference) AS total_packages
    FROM l GROUP BY scope, market_code, bucket
)
SELECT scope, market_code, {bucket_label('bucket')} AS time_lag_bucket, fd_packages, sd_packages, total_packages,
       {pct('fd_packages', 'total_packages')} AS fd_ratio_pct,
       {pct('fd_packages', 'CAST(sum(fd_packages) OVER (PARTITION BY scope, market_code) AS BIGINT)')} AS fd_concentration_pct,
       {pct('sd_packages', 'CAST(sum(sd_packages) OVER (PARTITION BY scope, market_code) AS BIGINT)')} AS sd_concentration_pct
FROM p
"""

# Finished and open packages per month, with the failures to expect among the open ones.
COHORT_FAILURE_PROJECTION_SQL = f"""
WITH lags AS ({lagged_sql(base=BASE_EXTRACTION_SQL.replace(_UPPER_DAY, ""))}),
done AS (
    SELECT month, market_code, count(DISTINCT CASE WHEN outcome = 'Failed' THEN tracking_reference END) AS fd,
           count(DISTINCT tracking_reference) AS total
    FROM lags GROUP BY month, market_code
), waiting AS (
    SELECT DISTINCT strftime(f.fulfillment_date, '%Y-%m') AS month, o.market_code, o.tracking_reference, o.days_since_tts AS d
    FROM ({OPEN_PACKAGES_SQL}) o
    JOIN fulfillment_core f ON f.tracking_reference = o.tracking_reference AND f.market_code = o.market_code
    WHERE f.ds = (SELECT max(ds) FROM fulfillment_core) AND f.terminal_delivery_status = 'IN_TRANSIT' {_SLA_RULE}
      AND f.fulfillment_date >= TIMESTAMP '2026-01-01' AND o.days_since_tts >= 0
      AND NOT EXISTS (SELECT 1 FROM lags l WHERE l.tracking_reference = o.tracking_reference AND l.market_code = o.market_code)
), base AS (SELECT * FROM lags WHERE month BETWEEN '2026-05' AND '2026-07'),
days AS (
    SELECT w.market_code, w.d, least(w.d, max(b.lag_days)) AS at
    FROM (SELECT DISTINCT market_code, d FROM waiting) w JOIN base b ON b.market_code = w.market_code GROUP BY w.market_code, w.d
), chances AS (
    SELECT d.market_code, d.d, count(DISTINCT CASE WHEN b.outcome = 'Failed' THEN b.tracking_reference END)
           / count(DISTINCT b.tracking_reference) AS chance
    FROM days d JOIN base b ON b.market_code = d.market_code AND b.lag_days >= d.at GROUP BY d.market_code, d.d
), still AS (
    SELECT w.month, w.market_code, count(*) AS n, sum(c.chance) AS expected
    FROM waiting w LEFT JOIN chances c ON c.market_code = w.market_code AND c.d = w.d GROUP BY w.month, w.market_code
), b AS (
    SELECT coalesce(done.month, still.month) AS month, coalesce(done.market_code, still.market_code) AS market_code,
           coalesce(fd, 0) AS fd, coalesce(total, 0) AS total, coalesce(n, 0) AS n,
           CASE WHEN n IS NULL THEN 0.0 ELSE expected END AS expected
    FROM done FULL JOIN still ON done.month = still.month AND done.market_code = still.market_code
)
SELECT month, market_code, fd AS fd_packages, total AS total_packages, n AS open_packages, CAST(expected AS DOUBLE) AS expected_failures,
       {pct('fd', 'total')} AS fd_ratio_pct, CAST(round(100 * (fd + expected) / (total + n), 2) AS DOUBLE) AS projected_fd_ratio_pct
FROM b
"""

# Every package on every day on which a trigger lists it, counted.
TRIGGER_WORKLOAD_REPLAY_SQL = f"""
WITH f AS (
    SELECT tracking_reference, market_code, bool_or(terminal_delivery_status = 'IN_TRANSIT') AS is_open,
           bool_or(upper(trim(payment_method_type)) = 'COD') AS cod
    FROM fulfillment_core WHERE ds = (SELECT max(ds) FROM fulfillment_core) AND market_code IN {MARKETS_IN} GROUP BY ALL
), l AS (
    SELECT tracking_reference, market_code, max(greatest(stage1_tts_ts, stage1_tts_updated_ts)) AS tts,
           max(greatest(stage1_delivery_failed_ts, stage1_delivery_failed_updated_ts)) AS fd,
           max(greatest(stage1_delivered_ts, stage2_delivered_ts, stage3_delivered_ts, stage1_delivered_updated_ts)) AS sd
    FROM logistics_detail WHERE ds = (SELECT max(ds) FROM logistics_detail) AND market_code IN {MARKETS_IN} GROUP BY ALL
), p AS (
    SELECT *, least(fd, sd) AS ended FROM f JOIN l USING (tracking_reference, market_code)
    WHERE tts IS NOT NULL AND (is_open OR fd IS NOT NULL OR sd IS NOT NULL)
), t AS (
    SELECT 'contact' AS trigger, CAST(tts AS DATE) + 7 AS first_day, * FROM p WHERE cod
    UNION ALL SELECT 'intervene', CAST(tts AS DATE) + 3, * FROM p
), d AS (
    SELECT *, CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP),
           CAST(least(coalesce(CAST(ended AS DATE), DATE '2026-08-10'), DATE '2026-08-10') AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM t
)
SELECT trigger, market_code, day, count(*) AS listed, count(*) FILTER (WHERE day = first_day) AS entered,
       count(*) FILTER (WHERE day = first_day AND ended = fd) AS entered_failed
FROM d GROUP BY trigger, market_code, day
"""

# Runs of successive snapshots in which a package has the same statuses.
PACKAGE_STATUS_HISTORY_SQL = """
WITH s AS (SELECT ds, row_number() OVER (ORDER BY ds) AS at FROM (SELECT DISTINCT ds FROM fulfillment_core) x),
p AS (
    SELECT tracking_reference, market_code, ds,
           coalesce(string_agg(DISTINCT terminal_delivery_status, ',' ORDER BY terminal_delivery_status), '') AS statuses
    FROM fulfillment_core GROUP BY tracking_reference, market_code, ds
), r AS (
    SELECT p.*, s.at - row_number() OVER (PARTITION BY tracking_reference, market_code, statuses ORDER BY ds) AS run FROM p JOIN s USING (ds)
)
SELECT tracking_reference, market_code, statuses, min(ds) AS valid_from, max(ds) AS valid_to,
       max(ds) = (SELECT max(ds) FROM fulfillment_core) AS is_current
FROM r GROUP BY tracking_reference, market_code, statuses, run
"""
