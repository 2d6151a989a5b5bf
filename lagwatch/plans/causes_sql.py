"""Reference SQL for the comparison of late packages with like ones."""

from lagwatch.plans.extract_sql import LAGGED_TTS_SQL

# Pooled odds ratio of failing when late, per market and kind of comparison.
LATE_FAILURE_ATTRIBUTION_SQL = f"""
WITH p AS (
    SELECT tracking_reference, market_code, max(bucket) = 8 AS late, bool_or(outcome = 'Failed') AS failed, min(month) AS month,
           min(upper(trim(payment_method_type))) AS payment, min(upper(trim(buyer_risk_segment))) AS risk, min(buyer_account_id) AS buyer
    FROM ({LAGGED_TTS_SQL}) l GROUP BY tracking_reference, market_code
), guests AS (
    SELECT market_code, buyer FROM p GROUP BY market_code, buyer
    HAVING count(*) > 0.05 * (SELECT count(*) FROM p a WHERE a.market_code = p.market_code)
), g AS (
    SELECT 'none' AS control, '' AS g, * FROM p
    UNION ALL SELECT 'profile', concat_ws('|', month, coalesce(payment, '-'), coalesce(risk, '-')), * FROM p
    UNION ALL SELECT 'buyer', CAST(buyer AS VARCHAR), * FROM p
    WHERE buyer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM guests x WHERE x.market_code = p.market_code AND x.buyer = p.buyer)
), c AS (
    SELECT market_code, control, g, count(*) AS n, count(*) FILTER (WHERE late AND failed) AS a, count(*) FILTER (WHERE late AND NOT failed) AS b,
           count(*) FILTER (WHERE NOT late AND failed) AS c, count(*) FILTER (WHERE NOT late AND NOT failed) AS d
    FROM g GROUP BY market_code, control, g
)
SELECT market_code, control, CAST(coalesce(sum(n) FILTER (WHERE a + b > 0 AND c + d > 0), 0) AS BIGINT) AS compared_packages,
       CASE WHEN sum(b * c / n) > 0 THEN sum(a * d / n) / sum(b * c / n) END AS odds_ratio
FROM c GROUP BY market_code, control
"""
