"""DataFrame-to-DataFrame building blocks: filters, the package join,
distinct-package aggregation, share windows and report ordering."""

from lagwatch.operators.aggregations import outcome_pivot, package_counts, package_flags
from lagwatch.operators.filters import (
    date_window_filter,
    market_filter,
    sla_filter,
    stage_present_filter,
    terminal_filter,
    valid_lag_filter,
)
from lagwatch.operators.joins import package_join
from lagwatch.operators.windows import concentration, fd_concentration, fd_ratio, sd_concentration, share_of_outcome

__all__ = [
    "concentration",
    "fd_concentration",
    "fd_ratio",
    "sd_concentration",
    "date_window_filter",
    "market_filter",
    "outcome_pivot",
    "package_counts",
    "package_flags",
    "package_join",
    "share_of_outcome",
    "sla_filter",
    "stage_present_filter",
    "terminal_filter",
    "valid_lag_filter",
]
