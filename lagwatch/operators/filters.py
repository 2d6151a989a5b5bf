"""Row filters of the analysis scope.

Each filter is a plain predicate, so Catalyst pushes it into the Parquet scan
(``PushedFilters``) and infers the market filter for the other join side.
The ``*_condition`` forms return the predicate itself, so a caller can apply
several in one ``where``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwatch.config import DEFAULT_MARKETS, STATUS_DELIVERED, STATUS_FAILED


def market_condition(markets=DEFAULT_MARKETS, column: str = "market_code") -> Column:
    """Listed markets only (exact match; null never matches)."""
    return F.col(column).isin(list(markets))


def sla_condition(flag: str | None = "Within", max_days: int = 2) -> Column:
    """SLA-compliant rows: the flag exactly equal and order-to-RTS days at most ``max_days``.

    Null days fail; there is no lower bound.  Case and spaces of the flag count.
    A flag of None accepts every row.
    """
    return F.lit(True) if flag is None else (F.col("sla_performance_flag") == flag) & (F.col("order_to_rts_days") <= max_days)


def terminal_condition(statuses=(STATUS_FAILED, STATUS_DELIVERED)) -> Column:
    """Finished packages: failed or delivered."""
    return F.col("terminal_delivery_status").isin(list(statuses))


def date_window_condition(start: dt.date, end: dt.date | None, column: str = "fulfillment_date") -> Column:
    """Times in ``[start, end)``, or all from ``start`` on when ``end`` is None.

    A plain range on the timestamp reaches the Parquet reader as a pushed
    filter; comparing formatted strings would not.  The bounds are cast from
    plain dates, so neither the session's nor the process's time zone moves them.
    """
    after = F.col(column) >= F.lit(start).cast("timestamp_ntz")
    return after if end is None else after & (F.col(column) < F.lit(end).cast("timestamp_ntz"))


def market_filter(df: DataFrame, markets=DEFAULT_MARKETS, column: str = "market_code") -> DataFrame:
    """Keep rows of the listed markets."""
    return df.where(market_condition(markets, column))


def sla_filter(df: DataFrame, flag: str = "Within", max_days: int = 2) -> DataFrame:
    """Keep SLA-compliant rows."""
    return df.where(sla_condition(flag, max_days))


def terminal_filter(df: DataFrame, statuses=(STATUS_FAILED, STATUS_DELIVERED)) -> DataFrame:
    """Keep finished packages."""
    return df.where(terminal_condition(statuses))


def date_window_filter(df: DataFrame, start: dt.date, end: dt.date, column: str = "fulfillment_date") -> DataFrame:
    """Keep times in ``[start, end)``."""
    return df.where(date_window_condition(start, end, column))


def stage_present_filter(df: DataFrame, stage_column: str) -> DataFrame:
    """Drop rows whose start time is missing."""
    return df.where(F.col(stage_column).isNotNull())


def valid_lag_filter(df: DataFrame, lag_column: str = "lag_days") -> DataFrame:
    """Drop null and negative lags."""
    return df.where(F.col(lag_column) >= 0)
