"""Reference SQL for the endings by stage."""

from lagwatch.plans.quality_sql import JOURNEY_STAGE_EVENTS_SQL
from lagwatch.plans.sqltext import MARKETS_IN

# Endings of packages by stage passed: counted, and by following the shares of moves for 60 steps.
STAGE_PATH_OUTCOMES_SQL = f"""
WITH RECURSIVE ended AS (
    SELECT tracking_reference AS ref, market_code, bool_or(terminal_delivery_status = 'DELIVERY_FAILED') AS f, bool_or(terminal_delivery_status = 'DELIVERED') AS d,
           bool_or(terminal_delivery_status = 'RETURNED_TO_SELLER') AS r, bool_or(terminal_delivery_status = 'CANCELLED') AS c
    FROM fulfillment_core WHERE ds = (SELECT max(ds) FROM fulfillment_core) AND market_code IN {MARKETS_IN} GROUP BY ALL
), p AS (SELECT ref, market_code, CASE WHEN f THEN 'failed' WHEN d THEN 'delivered' WHEN r THEN 'returned' WHEN c THEN 'cancelled' ELSE 'open' END AS ending FROM ended),
scans AS (
    SELECT tracking_reference AS ref, market_code, stage, variant, max(stage_ts) AS ts,
           CASE stage WHEN 'RTS' THEN 1 WHEN 'TTS' THEN 2 WHEN 'DELIVERY_FAILED' THEN 3 ELSE 4 END AS place
    FROM ({JOURNEY_STAGE_EVENTS_SQL}) j GROUP BY ALL
), ordered AS (
    SELECT ref, market_code, 'ORDERED' AS stage, NULL::TIMESTAMP AS ts, 0 AS place, NULL::VARCHAR AS before FROM p
    UNION ALL SELECT ref, market_code, stage, ts, place, lag(stage) OVER (PARTITION BY ref, market_code ORDER BY ts, place) FROM scans
), steps AS (
    SELECT p.*, stage, lead(stage) OVER (PARTITION BY ref, market_code ORDER BY ts NULLS FIRST, place) AS next
    FROM p JOIN ordered USING (ref, market_code) WHERE before IS DISTINCT FROM stage
), counted AS (SELECT market_code, stage, coalesce(next, ending) AS next, count(*) AS n FROM steps GROUP BY ALL),
moves AS (
    SELECT *, n / sum(n) OVER (PARTITION BY market_code, stage) AS share FROM counted
), walk AS (
    SELECT DISTINCT market_code, stage AS origin, stage AS here, 1.0::DOUBLE AS share, 0 AS step FROM moves
    UNION ALL
    SELECT w.market_code, w.origin, m.next, sum(w.share * m.share), w.step + 1 FROM walk w
    JOIN moves m ON m.market_code = w.market_code AND m.stage = w.here WHERE w.step < 60 GROUP BY w.market_code, w.origin, m.next, w.step
), chances AS (SELECT market_code, origin AS stage, here AS ending, sum(share) AS chance FROM walk GROUP BY ALL),
seen AS (SELECT market_code, stage, ending, count(DISTINCT ref) AS n FROM steps GROUP BY ALL),
every AS (SELECT DISTINCT market_code, stage, unnest(['failed', 'delivered', 'returned', 'cancelled', 'open']) AS ending FROM moves)
SELECT e.market_code, e.stage, e.ending, coalesce(s.n, 0) AS packages, coalesce(m.n, 0) AS ended_here,
       coalesce(s.n, 0) / sum(s.n) OVER (PARTITION BY e.market_code, e.stage) AS observed_share, coalesce(c.chance, 0) AS chance
FROM every e LEFT JOIN seen s USING (market_code, stage, ending) LEFT JOIN chances c USING (market_code, stage, ending)
LEFT JOIN moves m ON m.market_code = e.market_code AND m.stage = e.stage AND m.next = e.ending
"""
