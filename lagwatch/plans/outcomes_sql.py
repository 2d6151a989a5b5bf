"""Reference SQL for the outcome chances by age and the early warning."""

from lagwatch.plans.extract_sql import LAGGED_TTS_SQL
from lagwatch.plans.quality_sql import RESOLVED_PACKAGES_SQL

# Shares failed, delivered and open per day since a stage, and the chance to fail later.
OUTCOME_CHANCES_BY_AGE_SQL = f"""
WITH p AS (
    SELECT 'RTS' AS stage, rts_time AS t0, * FROM ({RESOLVED_PACKAGES_SQL}) a
    UNION ALL SELECT 'TTS', tts_time, * FROM ({RESOLVED_PACKAGES_SQL}) b
), q AS (
    SELECT stage, market_code, least(fd_time, delivered_time) IS NOT NULL AS ended, coalesce(fd_time = least(fd_time, delivered_time), false) AS failed,
           CAST(coalesce(least(fd_time, delivered_time), TIMESTAMP '2026-08-10') AS DATE) - CAST(t0 AS DATE) AS d
    FROM p WHERE t0 IS NOT NULL
), days AS (SELECT stage, market_code, unnest(range(0, max(d) + 1)) AS day FROM q WHERE d >= 0 GROUP BY stage, market_code),
c AS (
    SELECT y.stage, y.market_code, y.day, count(*) FILTER (WHERE q.d >= y.day) AS n,
           count(*) FILTER (WHERE q.d = y.day AND q.ended) AS e, count(*) FILTER (WHERE q.d = y.day AND q.failed) AS f
    FROM days y JOIN q ON q.stage = y.stage AND q.market_code = y.market_code GROUP BY ALL
), s AS (
    SELECT *, (SELECT product(1 - k.e / k.n) FROM c k WHERE k.stage = c.stage AND k.market_code = c.market_code AND k.day <= c.day) AS s,
           coalesce((SELECT product(1 - k.e / k.n) FROM c k WHERE k.stage = c.stage AND k.market_code = c.market_code AND k.day < c.day), 1) AS s0
    FROM c
)
SELECT stage, market_code, CAST(day AS INTEGER) AS day, n AS at_risk, sum(s0 * f / n) OVER w AS failed_share, sum(s0 * (e - f) / n) OVER w AS delivered_share,
       s AS open_share, sum(s0 * f / n) OVER (PARTITION BY stage, market_code ORDER BY day DESC) / s0 AS fails_later_share
FROM s WINDOW w AS (PARTITION BY stage, market_code ORDER BY day)
"""

# Daily late failures in July, scored against those of May and June.
TAIL_EARLY_WARNING_SQL = f"""
WITH RECURSIVE f AS (
    SELECT market_code, CAST(fd_time AS DATE) AS day, count(DISTINCT tracking_reference) AS fd,
           count(DISTINCT CASE WHEN bucket = 8 THEN tracking_reference END) AS tail
    FROM ({LAGGED_TTS_SQL}) l WHERE outcome = 'Failed' GROUP BY ALL
), b AS (SELECT market_code, sum(tail) / sum(fd) AS p0 FROM f WHERE day BETWEEN DATE '2026-05-01' AND DATE '2026-06-30' GROUP BY market_code),
d AS (
    SELECT b.market_code, p0, CAST(g.day AS DATE) AS day, coalesce(fd, 0) AS fd, coalesce(tail, 0) AS tail
    FROM b CROSS JOIN generate_series(TIMESTAMP '2026-07-01', TIMESTAMP '2026-07-31', INTERVAL 1 DAY) g(day)
    LEFT JOIN f ON f.market_code = b.market_code AND f.day = g.day
), r AS (
    SELECT market_code, day, fd, tail, CAST(pow(2, tail) / pow(1 + p0, fd) AS DOUBLE) AS score FROM d WHERE day = DATE '2026-07-01'
    UNION ALL
    SELECT d.market_code, d.day, d.fd, d.tail, (1 + CASE WHEN r.score >= 365 THEN 0 ELSE r.score END) * pow(2, d.tail) / pow(1 + d.p0, d.fd)
    FROM r JOIN d ON d.market_code = r.market_code AND d.day = r.day + 1
)
SELECT market_code, day, fd AS fd_packages, tail AS tail_fd_packages, ln(score) AS log_score, score >= 365 AS alarm FROM r
"""
