"""Reference SQL for the repair of wrong markets."""

# Strays of the newest snapshots, their candidates and the decision.
MARKET_CODE_REPAIR_SQL = """
WITH f AS (
    SELECT tracking_reference AS r, market_code AS m, buyer_account_id AS b FROM fulfillment_core
    WHERE ds = (SELECT max(ds) FROM fulfillment_core) AND market_code IS NOT NULL
), l AS (
    SELECT tracking_reference AS r, market_code AS m, buyer_account_id AS b FROM logistics_detail WHERE ds = (SELECT max(ds) FROM logistics_detail)
), strays AS (SELECT DISTINCT r, m FROM l WHERE (r, m) NOT IN (SELECT (r, m) FROM f)),
free AS (SELECT DISTINCT r, m FROM f WHERE (r, m) NOT IN (SELECT (r, m) FROM l)),
pairs AS (
    SELECT s.r, s.m, c.m AS c FROM strays s JOIN free c ON c.r = s.r
    WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.r = s.r AND l.m = s.m AND l.b IS NOT NULL)
       OR NOT EXISTS (SELECT 1 FROM f WHERE f.r = c.r AND f.m = c.m AND f.b IS NOT NULL)
       OR EXISTS (SELECT 1 FROM l JOIN f ON l.b = f.b WHERE l.r = s.r AND l.m = s.m AND f.r = c.r AND f.m = c.m)
), d AS (
    SELECT s.r, s.m, (SELECT count(*) FROM pairs p WHERE p.r = s.r AND p.m = s.m) AS n,
           (SELECT min(c) FROM pairs p WHERE p.r = s.r AND p.m = s.m) AS c
    FROM strays s
), e AS (SELECT *, n = 1 AND (SELECT count(*) FROM pairs p WHERE p.r = d.r AND p.c = d.c) = 1 AS sure FROM d)
SELECT r AS tracking_reference, m AS market_code, n AS candidates,
       CASE WHEN n = 0 THEN 'unknown' WHEN sure THEN 'repaired' ELSE 'ambiguous' END AS decision, CASE WHEN sure THEN c END AS repaired_market
FROM e
"""
