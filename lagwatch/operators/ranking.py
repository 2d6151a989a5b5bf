"""Exact rankings that never put a whole group into one task.

A ``row_number`` over ``partitionBy(market)`` sorts every row of a market in a
single task.  Two exact alternatives:

* ``top_k``: keep the best ``k`` rows of each hash slice of a group, then
  rank only those candidates.  The top ``k`` of a group is always among the
  top ``k`` of its slices, so the result is exact.
* ``dense_order_rank``: for a full ranking by a score in [0, 1], count rows
  per fine score bin (a small table), turn the counts into offsets, and number
  rows only within their bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 64
SCORE_BINS = 1 << 20


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    slice_on: Sequence[str],
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), with their position."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in slice_on]), F.lit(SLICES))
    sliced = df.withColumn("_slice", salt)
    local = sliced.withColumn("_local", F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order)))
    candidates = local.where(F.col("_local") <= k).drop("_local", "_slice")
    ranked = candidates.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_name) <= k)


def score_rank(df: DataFrame, group: Sequence[str], score: str, tiebreak: Sequence[str], rank_name: str) -> DataFrame:
    """Position of every row within its group by ``score`` descending (then ``tiebreak``).

    ``score`` must lie in [0, 1].  Rows are numbered inside fine score bins;
    each bin's offset is the number of rows in higher bins of the group.
    """
    binned = df.withColumn("_bin", F.least(F.floor(F.col(score) * F.lit(SCORE_BINS)), F.lit(SCORE_BINS - 1)))
    counts = binned.groupBy(*group, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy(*group).orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(higher), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*group, "_bin").orderBy(F.desc(score), *tiebreak)
    numbered = binned.join(offsets, [*group, "_bin"]).withColumn(
        rank_name, (F.col("_offset") + F.row_number().over(inner)).cast("long")
    )
    return numbered.drop("_bin", "_offset")
