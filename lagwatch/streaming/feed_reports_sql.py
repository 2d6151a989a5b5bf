"""Reference SQL for the feed reports, computed directly over the whole feed."""

from lagwatch.plans.sqltext import bucket_label

_EVENTS = "(SELECT DISTINCT * FROM tracking_updates)"

# Latest time of each stage and distinct events per package.
STREAM_STAGE_TIMES_SQL = f"""
SELECT tracking_reference, market_code,
       max(CASE WHEN stage = 'RTS' THEN event_ts END) AS rts_time,
       max(CASE WHEN stage = 'TTS' THEN event_ts END) AS tts_time,
       max(CASE WHEN stage = 'DELIVERY_FAILED' THEN event_ts END) AS fd_time,
       max(CASE WHEN stage = 'DELIVERED' THEN event_ts END) AS delivered_time,
       CAST(count(DISTINCT event_id) AS BIGINT) AS events
FROM tracking_updates GROUP BY tracking_reference, market_code
"""

# Packages per market, outcome stage and pickup-to-outcome bucket.
STREAM_OUTCOME_LAG_COUNTS_SQL = f"""
WITH s AS ({STREAM_STAGE_TIMES_SQL}),
o AS (
    SELECT market_code, 'DELIVERED' AS stage, CAST(delivered_time AS DATE) - CAST(tts_time AS DATE) AS d FROM s
    UNION ALL
    SELECT market_code, 'DELIVERY_FAILED', CAST(fd_time AS DATE) - CAST(tts_time AS DATE) FROM s
), b AS (SELECT market_code, stage, CASE WHEN d <= 1 THEN 1 WHEN d >= 8 THEN 8 ELSE d END AS bucket FROM o WHERE d >= 0)
SELECT market_code, stage, {bucket_label('bucket')} AS time_lag_bucket, CAST(count(*) AS BIGINT) AS packages
FROM b GROUP BY market_code, stage, bucket
"""

# Every feed event exactly once.
STREAM_DEDUP_UPDATES_SQL = f"SELECT * FROM {_EVENTS} e"

# Late and clock-skewed events per market and stage.
STREAM_LATE_ARRIVAL_AUDIT_SQL = f"""
SELECT market_code, stage, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE received_ts > event_ts + INTERVAL 6 HOUR) AS BIGINT) AS late_events,
       CAST(count(*) FILTER (WHERE received_ts < event_ts) AS BIGINT) AS skewed_events,
       CAST(max(date_diff('second', event_ts, received_ts)) AS BIGINT) AS max_delay_seconds
FROM {_EVENTS} e GROUP BY market_code, stage
"""

# Events per hour, market and stage, with events over a day late left out.
STREAM_HOURLY_STAGE_COUNTS_SQL = f"""
WITH e AS (
    SELECT *, date_trunc('hour', event_ts) AS window_start,
           received_ts <= date_trunc('hour', event_ts) + INTERVAL 25 HOUR AS on_time
    FROM {_EVENTS} x
)
SELECT window_start, market_code, stage, CAST(count(*) FILTER (WHERE on_time) AS BIGINT) AS events,
       CAST(count(DISTINCT CASE WHEN on_time THEN tracking_reference END) AS BIGINT) AS packages,
       CAST(count(*) FILTER (WHERE NOT on_time) AS BIGINT) AS dropped_late
FROM e GROUP BY ALL HAVING count(*) FILTER (WHERE on_time) > 0
"""

# Packages picked up per market in 24-hour windows sliding every six hours.
STREAM_SLIDING_PICKUP_VOLUME_SQL = f"""
WITH e AS (
    SELECT *, unnest([0, 1, 2, 3]) AS k FROM {_EVENTS} x WHERE stage = 'TTS'
), w AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, event_ts) - k * INTERVAL 6 HOUR AS window_start FROM e
)
SELECT window_start, market_code, CAST(count(DISTINCT tracking_reference) AS BIGINT) AS packages,
       CAST(count(*) AS BIGINT) AS events
FROM w GROUP BY window_start, market_code
"""

# Sessions of each package's events split by gaps over 30 minutes.
STREAM_SCAN_SESSIONS_SQL = f"""
WITH e AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY tracking_reference, market_code ORDER BY event_ts) AS prev
    FROM {_EVENTS} x
), s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('second', prev, event_ts) > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY tracking_reference, market_code ORDER BY event_ts
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM e
)
SELECT tracking_reference, market_code, min(event_ts) AS session_start, max(event_ts) AS session_end,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT stage) AS BIGINT) AS stages
FROM s GROUP BY tracking_reference, market_code, session_no
"""

# Packages picked up a week or more before the snapshot day with no outcome.
STREAM_OPEN_PACKAGE_ALERTS_SQL = f"""
SELECT tracking_reference, market_code, tts_time,
       CAST(DATE '2026-08-10' - CAST(tts_time AS DATE) AS INTEGER) AS days_since_tts
FROM ({STREAM_STAGE_TIMES_SQL}) s
WHERE tts_time IS NOT NULL AND fd_time IS NULL AND delivered_time IS NULL
  AND DATE '2026-08-10' - CAST(tts_time AS DATE) >= 7
"""

# Feed events whose package is missing from the newest logistics snapshot.
STREAM_UNMATCHED_UPDATES_SQL = f"""
SELECT market_code, stage, CAST(count(*) AS BIGINT) AS unmatched_events,
       CAST(count(DISTINCT tracking_reference) AS BIGINT) AS unmatched_packages
FROM {_EVENTS} e
WHERE NOT EXISTS (SELECT 1 FROM logistics_detail l WHERE l.ds = (SELECT max(ds) FROM logistics_detail)
                  AND l.tracking_reference = e.tracking_reference AND l.market_code = e.market_code)
GROUP BY market_code, stage
"""

# Delivered and failed packages per market and outcome day.
STREAM_DAILY_OUTCOME_COUNTS_SQL = f"""
WITH s AS ({STREAM_STAGE_TIMES_SQL}),
d AS (
    SELECT market_code, CAST(fd_time AS DATE) AS day, 1 AS f, 0 AS dl FROM s WHERE fd_time IS NOT NULL
    UNION ALL
    SELECT market_code, CAST(delivered_time AS DATE), 0, 1 FROM s WHERE delivered_time IS NOT NULL
)
SELECT market_code, day, CAST(sum(f) AS BIGINT) AS failed_packages, CAST(sum(dl) AS BIGINT) AS delivered_packages
FROM d GROUP BY market_code, day
"""

# Packages paid on delivery that were overdue at some moment, by what the feed had told by then.
STREAM_OVERDUE_CONTACTS_SQL = """
WITH cod AS (
    SELECT DISTINCT tracking_reference, market_code FROM fulfillment_core
    WHERE ds = (SELECT max(ds) FROM fulfillment_core) AND upper(trim(payment_method_type)) = 'COD'
), e AS (SELECT u.* FROM tracking_updates u JOIN cod USING (tracking_reference, market_code)),
ended AS (SELECT tracking_reference, market_code, min(received_ts) AS ended FROM e WHERE stage IN ('DELIVERED', 'DELIVERY_FAILED') GROUP BY ALL),
news AS (SELECT tracking_reference, market_code, received_ts AS r, max(event_ts) AS t FROM e WHERE stage = 'TTS' GROUP BY ALL),
known AS (SELECT *, max(t) OVER w AS m, lead(r) OVER w AS next FROM news WINDOW w AS (PARTITION BY tracking_reference, market_code ORDER BY r)),
moments AS (SELECT *, greatest(r, m + INTERVAL 168 HOURS) AS moment FROM known LEFT JOIN ended USING (tracking_reference, market_code))
SELECT tracking_reference, market_code, min_by(m, moment) AS tts_time, min(moment) AS alert_ts
FROM moments WHERE (next IS NULL OR moment < next) AND (ended IS NULL OR moment < ended) AND moment <= TIMESTAMP '2026-08-10'
GROUP BY tracking_reference, market_code
"""

# Distinct packages with an event of a stage in every run of whole months.
PACKAGE_COUNTS_ANY_RANGE_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS DATE) AS d),
r AS (SELECT a.d AS first_day, last_day(b.d) AS last_day FROM m a JOIN m b ON b.d >= a.d)
SELECT first_day, last_day, market_code, stage, count(DISTINCT tracking_reference) AS packages
FROM r JOIN tracking_updates ON CAST(event_ts AS DATE) BETWEEN first_day AND last_day
GROUP BY first_day, last_day, market_code, stage
"""
