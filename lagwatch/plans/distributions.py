"""Lag distributions and failure-concentration reports.

All of them start from the extract, add the day lag from a stage to the
outcome, drop null and negative lags, and count distinct packages per cell.
Counting runs on integer bucket numbers; labels are attached to the few
aggregated rows at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwatch.config import TAIL_FROM
from lagwatch.functions import bucket_label
from lagwatch.operators import concentration, fd_ratio, outcome_pivot, package_counts, share_of_outcome
from lagwatch.operators.ordering import small_report_order
from lagwatch.plans.extract import lagged

DISTRIBUTION_COLUMNS = (
    "month",
    "market_code",
    "outcome",
    "time_lag_bucket",
    "package_count",
    "pct_of_outcome_packages",
)

SUMMARY_COLUMNS = (
    "month",
    "market_code",
    "time_lag_bucket",
    "fd_packages",
    "sd_packages",
    "total_packages",
    "fd_ratio_pct",
    "fd_concentration_pct",
    "sd_concentration_pct",
)


def lag_distribution(base: DataFrame, anchor: str = "tts_time", ordered: bool = True) -> DataFrame:
    """Distinct packages and their share per month, market, outcome and day bucket.

    The share is of all packages of the same month, market and outcome, summed
    over buckets.  ``anchor`` is ``tts_time`` (picked up) or ``rts_time``
    (ready to ship).
    """
    return lag_distribution_of(lagged(base, anchor), ordered)


def lag_distribution_of(lagged_rows: DataFrame, ordered: bool = True) -> DataFrame:
    """``lag_distribution`` from rows that already carry ``bucket`` (the
    extract after ``lagged``, or ``extract.package_lags``)."""
    by = ["month", "market_code", "outcome", "bucket"]
    counts = package_counts(lagged_rows, by)
    out = share_of_outcome(counts).withColumn("time_lag_bucket", bucket_label("bucket"))
    if ordered:
        out = small_report_order(out, ["month", "market_code", "outcome", "bucket"])
    return out.select(*DISTRIBUTION_COLUMNS)


def rts_lag_distribution(base: DataFrame, ordered: bool = True) -> DataFrame:
    """Lag distribution measured from ready-to-ship."""
    return lag_distribution(base, "rts_time", ordered)


def tts_lag_distribution(base: DataFrame, ordered: bool = True) -> DataFrame:
    """Lag distribution measured from transit-to-shipment (carrier pickup)."""
    return lag_distribution(base, "tts_time", ordered)


def bucket_pivot(lagged_rows: DataFrame, by: Sequence[str], tail: bool = False) -> DataFrame:
    """Failed, delivered and total packages per group, plus ``fd_ratio_pct``."""
    return fd_ratio(outcome_pivot(lagged_rows, by, tail=(F.col("bucket") == TAIL_FROM) if tail else None))


def fd_concentration_summary(
    base: DataFrame, anchor: str = "tts_time", ordered: bool = True, keys: Sequence[str] = ()
) -> DataFrame:
    """Per month, market and bucket: failed, delivered and total packages, the
    failure ratio, and each bucket's share of the month's failures and successes.

    ``keys`` adds leading grouping columns (such as the snapshot value) so
    several independent summaries come out of one pass.
    """
    return fd_concentration_of(lagged(base, anchor), ordered, keys)


def fd_concentration_of(lagged_rows: DataFrame, ordered: bool = True, keys: Sequence[str] = ()) -> DataFrame:
    """``fd_concentration_summary`` from rows that already carry ``bucket``."""
    cell = [*keys, "month", "market_code"]
    pivot = bucket_pivot(lagged_rows, [*cell, "bucket"])
    out = concentration(pivot, by=cell).withColumn("time_lag_bucket", bucket_label("bucket"))
    if ordered:
        out = small_report_order(out, [*cell, "bucket"])
    return out.select(*keys, *SUMMARY_COLUMNS)


def rts_fd_concentration_summary(base: DataFrame, ordered: bool = True) -> DataFrame:
    """The concentration summary measured from ready-to-ship."""
    return fd_concentration_summary(base, "rts_time", ordered)
