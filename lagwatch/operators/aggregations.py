"""Distinct-package counting.

Several distinct counts over the same rows would make Catalyst add an
``Expand`` that multiplies every row.  Instead rows are first reduced to one
row per package and group with boolean flags (a partial aggregate that also
absorbs repeated rows before the shuffle), then the flags are counted.  The
first step is keyed by the package, so it reuses the partitioning of the
package join and adds no exchange of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwatch.config import OUTCOME_DELIVERED, OUTCOME_FAILED, PACKAGE_KEY


def package_flags(df: DataFrame, by: Sequence[str], flags: Mapping[str, Column]) -> DataFrame:
    """One row per group and package with ``bool_or`` of each flag over its rows."""
    keys = list(dict.fromkeys([*by, *PACKAGE_KEY]))
    return df.groupBy(*keys).agg(*[F.bool_or(c).alias(name) for name, c in flags.items()])


def count_flags(flagged: DataFrame, by: Sequence[str], counts: Mapping[str, str | None]) -> DataFrame:
    """Count packages per group; a ``None`` flag counts every package."""
    aggs = [
        (F.count(F.lit(1)) if flag is None else F.count_if(F.col(flag))).alias(name)
        for name, flag in counts.items()
    ]
    return flagged.groupBy(*by).agg(*aggs)


def package_counts(df: DataFrame, by: Sequence[str], name: str = "package_count") -> DataFrame:
    """Exact distinct packages per group; repeated rows count once."""
    keys = list(dict.fromkeys([*by, *PACKAGE_KEY]))
    return df.select(*keys).distinct().groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def outcome_pivot(df: DataFrame, by: Sequence[str], tail: Column | None = None) -> DataFrame:
    """Failed, delivered and total distinct packages per group side by side.

    A package with both outcomes in a group counts in each outcome and once in
    the total.  With ``tail`` given, ``tail_fd_packages`` counts packages with
    a failed row for which ``tail`` holds.
    """
    failed = F.col("outcome") == OUTCOME_FAILED
    flags = {"_fd": failed, "_sd": F.col("outcome") == OUTCOME_DELIVERED}
    counts: dict[str, str | None] = {"fd_packages": "_fd", "sd_packages": "_sd", "total_packages": None}
    if tail is not None:
        flags["_tail"] = failed & tail
        counts["tail_fd_packages"] = "_tail"
    return count_flags(package_flags(df, by, flags), by, counts)
