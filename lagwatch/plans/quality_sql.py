"""Reference SQL for the data checks."""

from lagwatch.plans.sqltext import MARKETS_IN, pct

_NEWEST_L = "ds = (SELECT max(ds) FROM logistics_detail)"
_NEWEST_F = "ds = (SELECT max(ds) FROM fulfillment_core)"

# Key problems between the newest snapshots, per market.
PACKAGE_KEY_AUDIT_SQL = f"""
WITH f AS (
    SELECT tracking_reference, market_code,
           bool_or(terminal_delivery_status = 'DELIVERED') AND bool_or(terminal_delivery_status = 'DELIVERY_FAILED')
               AS conflict
    FROM fulfillment_core WHERE {_NEWEST_F} AND market_code IS NOT NULL GROUP BY ALL
), l AS (
    SELECT tracking_reference, market_code, count(*) > 1 AS dup
    FROM logistics_detail WHERE {_NEWEST_L} AND market_code IS NOT NULL GROUP BY ALL
), k AS (
    SELECT coalesce(f.tracking_reference, l.tracking_reference) AS tracking_reference,
           coalesce(f.market_code, l.market_code) AS market_code,
           f.tracking_reference IS NOT NULL AS in_f, l.tracking_reference IS NOT NULL AS in_l,
           coalesce(f.conflict, false) AS conflict, coalesce(l.dup, false) AS dup
    FROM f FULL OUTER JOIN l ON f.tracking_reference = l.tracking_reference AND f.market_code = l.market_code
), s AS (
    SELECT *, count(DISTINCT market_code) OVER (PARTITION BY tracking_reference) > 1 AS shared FROM k
)
SELECT market_code, CAST(count(*) FILTER (WHERE dup) AS BIGINT) AS duplicate_logistics_keys,
       CAST(count(*) FILTER (WHERE conflict) AS BIGINT) AS conflicting_outcome_keys,
       CAST(count(*) FILTER (WHERE shared) AS BIGINT) AS shared_references,
       CAST(count(*) FILTER (WHERE in_f AND NOT in_l) AS BIGINT) AS fulfillment_only_keys,
       CAST(count(*) FILTER (WHERE in_l AND NOT in_f) AS BIGINT) AS logistics_only_keys
FROM s GROUP BY market_code
"""


def _resolved_packages(markets_filter: str) -> str:
    return f"""
    SELECT tracking_reference, market_code,
           max(greatest(stage1_rts_ts, stage1_rts_updated_ts)) AS rts_time,
           max(greatest(stage1_tts_ts, stage1_tts_updated_ts)) AS tts_time,
           max(greatest(stage1_delivery_failed_ts, stage1_delivery_failed_updated_ts)) AS fd_time,
           max(greatest(stage1_delivered_ts, stage2_delivered_ts, stage3_delivered_ts,
                        stage1_delivered_updated_ts)) AS delivered_time,
           max(handover_timestamp) AS handover_timestamp
    FROM logistics_detail WHERE {_NEWEST_L} {markets_filter}
    GROUP BY tracking_reference, market_code
    """


RESOLVED_PACKAGES_SQL = _resolved_packages(f"AND market_code IN {MARKETS_IN}")

# Packages whose resolved journey times are out of order, per market.
STAGE_ORDER_VIOLATIONS_SQL = f"""
SELECT market_code, CAST(count(*) AS BIGINT) AS packages,
       CAST(count(*) FILTER (WHERE rts_time > tts_time) AS BIGINT) AS rts_after_tts,
       CAST(count(*) FILTER (WHERE fd_time < tts_time) AS BIGINT) AS fd_before_tts,
       CAST(count(*) FILTER (WHERE delivered_time < tts_time) AS BIGINT) AS delivered_before_tts,
       CAST(count(*) FILTER (WHERE fd_time IS NOT NULL AND delivered_time IS NOT NULL) AS BIGINT) AS both_outcomes,
       CAST(count(*) FILTER (WHERE tts_time IS NULL) AS BIGINT) AS no_tts
FROM ({RESOLVED_PACKAGES_SQL}) p GROUP BY market_code
"""


def _variant_rows(stage: str, primary: str, updated: str) -> str:
    return f"""
    SELECT market_code, '{stage}' AS stage, CAST(count(*) AS BIGINT) AS rows,
           CAST(count(*) FILTER (WHERE {updated} IS NOT NULL) AS BIGINT) AS with_updated,
           CAST(count(*) FILTER (WHERE {updated} IS NOT NULL AND {primary} IS NULL) AS BIGINT) AS updated_only,
           CAST(count(*) FILTER (WHERE {updated} < {primary}) AS BIGINT) AS updated_older,
           CAST(count(*) FILTER (WHERE {updated} > {primary}) AS BIGINT) AS updated_later
    FROM (SELECT DISTINCT * FROM logistics_detail WHERE {_NEWEST_L}) d GROUP BY market_code
    """


# How updated stage times relate to their primary values, per market and stage.
UPDATED_VARIANT_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        _variant_rows("RTS", "stage1_rts_ts", "stage1_rts_updated_ts"),
        _variant_rows("TTS", "stage1_tts_ts", "stage1_tts_updated_ts"),
        _variant_rows("FAILED", "stage1_delivery_failed_ts", "stage1_delivery_failed_updated_ts"),
        _variant_rows("DELIVERED", "stage1_delivered_ts", "stage1_delivered_updated_ts"),
    ]
)


def _repeats(table: str, by_ds: bool) -> str:
    ds = "ds" if by_ds else "CAST(NULL AS VARCHAR)"
    group = "GROUP BY ds" if by_ds else ""
    return f"""
    SELECT '{table}' AS table_name, {ds} AS ds, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
           CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
    FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) g {group}
    """


# Rows, distinct rows and exact repeats across the four source tables.
DUPLICATE_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        _repeats("fulfillment_core", True),
        _repeats("logistics_detail", True),
        _repeats("tracking_updates", False),
        _repeats("cod_block_list", False),
    ]
)


def _inventory(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, ds, CAST(count(*) AS BIGINT) AS rows,
           CAST(count(DISTINCT (tracking_reference, coalesce(market_code, chr(0)))) AS BIGINT) AS packages,
           ds = (SELECT max(ds) FROM {table}) AS is_latest
    FROM {table} GROUP BY ds
    """


# Snapshots held by each snapshot table.
SNAPSHOT_INVENTORY_SQL = _inventory("fulfillment_core") + "\nUNION ALL\n" + _inventory("logistics_detail")


def _load_counts(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, ds, CAST(count(*) AS BIGINT) AS rows_read,
           CAST(count(*) FILTER (WHERE tracking_reference IS NULL OR trim(tracking_reference) = ''
                                 OR ds IS NULL OR NOT regexp_full_match(ds, '[0-9]{{8}}')
                                 OR market_code IS NULL) AS BIGINT) AS rows_rejected
    FROM {table} GROUP BY ds
    """


# Rows read, rejected and kept per table and snapshot.
SNAPSHOT_LOAD_VALIDATION_SQL = f"""
SELECT table_name, ds, rows_read, rows_rejected, rows_read - rows_rejected AS rows_kept
FROM ({_load_counts('fulfillment_core')} UNION ALL {_load_counts('logistics_detail')}) c
"""

# Packages whose status set differs between the two newest fulfillment snapshots.
SNAPSHOT_STATUS_CHANGES_SQL = """
WITH v AS (
    SELECT max(ds) AS new_ds, (SELECT max(ds) FROM fulfillment_core
                               WHERE ds < (SELECT max(ds) FROM fulfillment_core)) AS old_ds
    FROM fulfillment_core
), s AS (
    SELECT f.tracking_reference, f.market_code, f.ds,
           coalesce(string_agg(DISTINCT f.terminal_delivery_status, ',' ORDER BY f.terminal_delivery_status), '')
               AS statuses
    FROM fulfillment_core f, v WHERE f.ds IN (v.new_ds, v.old_ds)
    GROUP BY f.tracking_reference, f.market_code, f.ds
)
SELECT n.tracking_reference, n.market_code, o.ds AS old_ds, n.ds AS new_ds, o.statuses AS old_statuses,
       n.statuses AS new_statuses
FROM s n JOIN s o ON n.tracking_reference = o.tracking_reference AND n.market_code IS NOT DISTINCT FROM o.market_code
JOIN v ON n.ds = v.new_ds AND o.ds = v.old_ds
WHERE n.statuses <> o.statuses
"""

# Packages handed to the current carrier long after (or before) pickup, per market.
HANDOVER_GAP_AUDIT_SQL = f"""
WITH p AS (SELECT *, date_diff('second', tts_time, handover_timestamp) AS gap_s FROM ({RESOLVED_PACKAGES_SQL}) x)
SELECT market_code,
       CAST(count(*) FILTER (WHERE gap_s IS NOT NULL) AS BIGINT) AS with_handover,
       CAST(count(*) FILTER (WHERE gap_s > 86400) AS BIGINT) AS late_handover,
       CAST(count(*) FILTER (WHERE gap_s < 0) AS BIGINT) AS early_handover,
       CAST(max(floor(gap_s / 3600)) AS BIGINT) AS max_gap_hours
FROM p GROUP BY market_code
"""

# Share of picked-up packages still without an outcome after each day, per market.
DELIVERY_SURVIVAL_CURVE_SQL = f"""
WITH p AS (
    SELECT market_code, least(fd_time, delivered_time) AS end_time, fd_time,
           CASE WHEN least(fd_time, delivered_time) IS NOT NULL
                THEN CAST(least(fd_time, delivered_time) AS DATE) - CAST(tts_time AS DATE)
                ELSE DATE '2026-08-10' - CAST(tts_time AS DATE) END AS d
    FROM ({RESOLVED_PACKAGES_SQL}) x WHERE tts_time IS NOT NULL
), q AS (SELECT * FROM p WHERE d >= 0),
days AS (SELECT market_code, unnest(range(0, max(d) + 1)) AS day FROM q GROUP BY market_code),
c AS (
    SELECT days.market_code, days.day,
           (SELECT count(*) FROM q WHERE q.market_code = days.market_code AND q.d >= days.day) AS at_risk,
           (SELECT count(*) FROM q WHERE q.market_code = days.market_code AND q.d = days.day
                                      AND q.end_time IS NOT NULL) AS ended,
           (SELECT count(*) FROM q WHERE q.market_code = days.market_code AND q.d = days.day
                                      AND q.end_time IS NOT NULL AND q.fd_time = q.end_time) AS failed
    FROM days
), f AS (
    SELECT *, CASE WHEN at_risk > 0 THEN 1.0 - CAST(ended AS DOUBLE) / at_risk ELSE 1.0 END AS factor FROM c
)
SELECT market_code, CAST(day AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk, CAST(ended AS BIGINT) AS ended,
       CAST(failed AS BIGINT) AS failed,
       CASE WHEN sum(CASE WHEN factor <= 0 THEN 1 ELSE 0 END) OVER w > 0 THEN 0.0
            ELSE exp(sum(ln(factor)) OVER w) END AS survival
FROM f WINDOW w AS (PARTITION BY market_code ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _stage_rows(column: str, stage: str, variant: str) -> str:
    return (
        f"SELECT tracking_reference, market_code, '{stage}' AS stage, '{variant}' AS variant, {column} AS stage_ts "
        f"FROM logistics_detail WHERE {_NEWEST_L} AND {column} IS NOT NULL"
    )


# The newest logistics snapshot as one row per recorded stage time.
JOURNEY_STAGE_EVENTS_SQL = "\nUNION\n".join(
    [
        _stage_rows("stage1_rts_ts", "RTS", "primary"),
        _stage_rows("stage1_rts_updated_ts", "RTS", "updated"),
        _stage_rows("stage1_tts_ts", "TTS", "primary"),
        _stage_rows("stage1_tts_updated_ts", "TTS", "updated"),
        _stage_rows("stage1_delivery_failed_ts", "DELIVERY_FAILED", "primary"),
        _stage_rows("stage1_delivery_failed_updated_ts", "DELIVERY_FAILED", "updated"),
        _stage_rows("stage1_delivered_ts", "DELIVERED", "primary"),
        _stage_rows("stage2_delivered_ts", "DELIVERED", "stage2"),
        _stage_rows("stage3_delivered_ts", "DELIVERED", "stage3"),
        _stage_rows("stage1_delivered_updated_ts", "DELIVERED", "updated"),
    ]
)

_ALL_RESOLVED = _resolved_packages("")

# Packages and stages where the feed and the newest snapshot disagree.
FEED_SNAPSHOT_RECONCILIATION_SQL = f"""
WITH feed AS (
    SELECT tracking_reference, market_code, stage, max(event_ts) AS feed_time
    FROM tracking_updates GROUP BY ALL
), p AS ({_ALL_RESOLVED}),
snap AS (
    SELECT tracking_reference, market_code, 'RTS' AS stage, rts_time AS t FROM p WHERE rts_time IS NOT NULL
    UNION ALL SELECT tracking_reference, market_code, 'TTS', tts_time FROM p WHERE tts_time IS NOT NULL
    UNION ALL SELECT tracking_reference, market_code, 'DELIVERY_FAILED', fd_time FROM p WHERE fd_time IS NOT NULL
    UNION ALL SELECT tracking_reference, market_code, 'DELIVERED', delivered_time FROM p WHERE delivered_time IS NOT NULL
)
SELECT coalesce(feed.tracking_reference, snap.tracking_reference) AS tracking_reference,
       coalesce(feed.market_code, snap.market_code) AS market_code, coalesce(feed.stage, snap.stage) AS stage,
       feed.feed_time, snap.t AS snapshot_time
FROM feed FULL OUTER JOIN snap ON feed.tracking_reference = snap.tracking_reference
 AND feed.market_code = snap.market_code AND feed.stage = snap.stage
WHERE feed.feed_time IS DISTINCT FROM snap.t
"""


def _stage_choice_rows(outcome: str, end_variants: str) -> str:
    return f"""
    SELECT tracking_reference, market_code, '{outcome}' AS outcome,
           greatest(stage1_tts_ts, stage1_tts_updated_ts) AS s_late,
           least(stage1_tts_ts, stage1_tts_updated_ts) AS s_early,
           greatest({end_variants}) AS e_late, least({end_variants}) AS e_early
    FROM logistics_detail WHERE {_NEWEST_L} AND market_code IN {MARKETS_IN}"""


# Packages whose transit-day bucket (or tail membership) differs between the
# latest-variant and the earliest-variant reading of the stage times.
STAGE_CHOICE_SENSITIVITY_SQL = f"""
WITH f AS (
    SELECT DISTINCT tracking_reference, market_code, strftime(fulfillment_date, '%Y-%m') AS month,
           CASE terminal_delivery_status WHEN 'DELIVERY_FAILED' THEN 'Failed'
                                         WHEN 'DELIVERED' THEN 'Delivered' END AS outcome
    FROM fulfillment_core
    WHERE {_NEWEST_F} AND market_code IN {MARKETS_IN}
      AND sla_performance_flag = 'Within' AND order_to_rts_days <= 2
      AND terminal_delivery_status IN ('DELIVERY_FAILED', 'DELIVERED')
      AND fulfillment_date >= TIMESTAMP '2026-01-01' AND fulfillment_date < TIMESTAMP '2026-08-01'
), e AS (
    {_stage_choice_rows('Failed', 'stage1_delivery_failed_ts, stage1_delivery_failed_updated_ts')}
    UNION ALL
    {_stage_choice_rows('Delivered', 'stage1_delivered_ts, stage2_delivered_ts, stage3_delivered_ts, stage1_delivered_updated_ts')}
), lags AS (
    SELECT DISTINCT tracking_reference, market_code, outcome,
           CAST(CAST(e_late AS DATE) - CAST(s_late AS DATE) AS INTEGER) AS lag_late,
           CAST(CAST(e_early AS DATE) - CAST(s_early AS DATE) AS INTEGER) AS lag_early
    FROM e
), b AS (
    SELECT *, CASE WHEN lag_late <= 1 THEN 1 WHEN lag_late >= 8 THEN 8 ELSE lag_late END AS b_late,
              CASE WHEN lag_early <= 1 THEN 1 WHEN lag_early >= 8 THEN 8 ELSE lag_early END AS b_early
    FROM lags WHERE lag_late >= 0 AND lag_early >= 0
), p AS (
    SELECT f.month, f.market_code, f.outcome, f.tracking_reference,
           bool_or(b.b_late <> b.b_early) AS changed,
           bool_or((b.b_late = 8) <> (b.b_early = 8)) AS tail_changed
    FROM f JOIN b ON f.tracking_reference = b.tracking_reference AND f.market_code = b.market_code
                 AND f.outcome = b.outcome
    GROUP BY ALL
), c AS (
    SELECT month, market_code, outcome, count(*) AS packages,
           count(*) FILTER (WHERE changed) AS bucket_changed_packages,
           count(*) FILTER (WHERE tail_changed) AS tail_changed_packages
    FROM p GROUP BY ALL
)
SELECT month, market_code, outcome, packages, bucket_changed_packages,
       {pct('bucket_changed_packages', 'packages')} AS bucket_changed_pct,
       tail_changed_packages, {pct('tail_changed_packages', 'packages')} AS tail_changed_pct
FROM c
"""
