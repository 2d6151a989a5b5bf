"""Reference SQL for the lag distributions and concentration summaries."""

from lagwatch.plans.extract_sql import lagged_sql
from lagwatch.plans.sqltext import bucket_label, pct


def lag_distribution_sql(anchor: str) -> str:
    """Distinct packages and share per month, market, outcome and bucket from ``anchor``."""
    return f"""
    WITH counts AS (
        SELECT month, market_code, outcome, bucket,
               count(DISTINCT (tracking_reference, market_code)) AS package_count
        FROM ({lagged_sql(anchor)}) g
        GROUP BY month, market_code, outcome, bucket
    )
    SELECT month, market_code, outcome, {bucket_label('bucket')} AS time_lag_bucket,
           CAST(package_count AS BIGINT) AS package_count,
           {pct('package_count', 'CAST(sum(package_count) OVER (PARTITION BY month, market_code, outcome) AS BIGINT)')}
               AS pct_of_outcome_packages
    FROM counts
    """


def concentration_summary_sql(anchor: str) -> str:
    """Failed, delivered and total packages with ratio and concentrations from ``anchor``."""
    return f"""
    WITH p AS (
        SELECT month, market_code, bucket,
               count(DISTINCT CASE WHEN outcome = 'Failed' THEN tracking_reference END) AS fd_packages,
               count(DISTINCT CASE WHEN outcome = 'Delivered' THEN tracking_reference END) AS sd_packages,
               count(DISTINCT tracking_reference) AS total_packages
        FROM ({lagged_sql(anchor)}) g
        GROUP BY month, market_code, bucket
    )
    SELECT month, market_code, {bucket_label('bucket')} AS time_lag_bucket,
           CAST(fd_packages AS BIGINT) AS fd_packages, CAST(sd_packages AS BIGINT) AS sd_packages,
           CAST(total_packages AS BIGINT) AS total_packages,
           {pct('fd_packages', 'total_packages')} AS fd_ratio_pct,
           {pct('fd_packages', 'CAST(sum(fd_packages) OVER (PARTITION BY month, market_code) AS BIGINT)')}
               AS fd_concentration_pct,
           {pct('sd_packages', 'CAST(sum(sd_packages) OVER (PARTITION BY month, market_code) AS BIGINT)')}
               AS sd_concentration_pct
    FROM p
    """


# Packages and share per bucket measured from ready-to-ship.
RTS_LAG_DISTRIBUTION_SQL = lag_distribution_sql("rts_time")
# Packages and share per bucket measured from pickup.
TTS_LAG_DISTRIBUTION_SQL = lag_distribution_sql("tts_time")
# Concentration summary measured from pickup.
FD_CONCENTRATION_SUMMARY_SQL = concentration_summary_sql("tts_time")
# Concentration summary measured from ready-to-ship.
RTS_FD_CONCENTRATION_SUMMARY_SQL = concentration_summary_sql("rts_time")
