"""Share-of-total windows, run on aggregated rows only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagwatch.functions import safe_pct


def share_of_outcome(
    counts: DataFrame,
    by: Sequence[str] = ("month", "market_code", "outcome"),
    count_column: str = "package_count",
    name: str = "pct_of_outcome_packages",
) -> DataFrame:
    """Each row's percentage of the summed counts of its group (whole-group frame)."""
    w = Window.partitionBy(*by)
    return (
        counts.withColumn("_group_total", F.sum(count_column).over(w))
        .withColumn(name, safe_pct(F.col(count_column), F.col("_group_total")))
        .drop("_group_total")
    )


def concentration(
    pivot: DataFrame,
    by: Sequence[str] = ("month", "market_code"),
    columns: Sequence[tuple[str, str]] = (
        ("fd_packages", "fd_concentration_pct"),
        ("sd_packages", "sd_concentration_pct"),
    ),
) -> DataFrame:
    """Each bucket's share of an outcome's packages within its group; null when the group has none.

    Equal window specifications share one window node, so both shares cost a
    single exchange of the (small) aggregated rows.
    """
    w = Window.partitionBy(*by)
    totals = [(source, name, f"_total_{i}") for i, (source, name) in enumerate(columns)]
    out = pivot.withColumns({tmp: F.sum(source).over(w) for source, _, tmp in totals})
    out = out.withColumns({name: safe_pct(F.col(source), F.col(tmp)) for source, name, tmp in totals})
    return out.drop(*[tmp for _, _, tmp in totals])


def fd_concentration(pivot: DataFrame, by: Sequence[str] = ("month", "market_code")) -> DataFrame:
    """Each bucket's share of its group's failed packages."""
    return concentration(pivot, by, [("fd_packages", "fd_concentration_pct")])


def sd_concentration(pivot: DataFrame, by: Sequence[str] = ("month", "market_code")) -> DataFrame:
    """Each bucket's share of its group's delivered packages."""
    return concentration(pivot, by, [("sd_packages", "sd_concentration_pct")])


def fd_ratio(pivot: DataFrame) -> DataFrame:
    """Add ``fd_ratio_pct``: the share of a bucket's packages that failed."""
    return pivot.withColumn("fd_ratio_pct", safe_pct("fd_packages", "total_packages"))
