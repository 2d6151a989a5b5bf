"""Approximate and sampled reports for dashboards over very large snapshots.

Distinct counts use mergeable HLL sketches (exact while a sketch is still in
its small coupon mode, a few percent relative error beyond); quantiles use
Spark's Greenwald-Khanna ``percentile_approx``; sampling keeps or drops whole
packages by a seeded hash of the key.  All of them aggregate map-side, so no
group ever needs all its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwatch.config import OUTCOME_FAILED, PACKAGE_KEY
from lagwatch.operators.aggregations import count_flags, package_flags

_KEY = list(PACKAGE_KEY)

# log2 of the number of HLL buckets: about 0.8% relative standard error.
HLL_LG_K = 14


def _approx_distinct(col) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(HLL_LG_K))).cast("double")


def approx_distinct_packages(base: DataFrame) -> DataFrame:
    """Approximate distinct packages per month, market and outcome."""
    key = F.concat_ws("\x1f", *[F.col(c) for c in _KEY])
    return base.groupBy("month", "market_code", "outcome").agg(_approx_distinct(key).alias("approx_packages"))


def approx_buyer_reach(base: DataFrame) -> DataFrame:
    """Approximate distinct buyers with a failed delivery per month and market."""
    rows = base.where((F.col("outcome") == OUTCOME_FAILED) & F.col("buyer_account_id").isNotNull())
    return rows.groupBy("month", "market_code").agg(_approx_distinct(F.col("buyer_account_id")).alias("approx_buyers"))


def approx_lag_quantiles(lagged_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of pickup-to-outcome days, each
    package once per outcome; ``packages`` is exact."""
    keys = ["month", "market_code", "outcome"]
    per_pkg = lagged_rows.groupBy(*keys, *_KEY).agg(F.min("lag_days").alias("lag_days"))
    q = F.percentile_approx("lag_days", [0.5, 0.9], accuracy)
    out = per_pkg.groupBy(*keys).agg(F.count(F.lit(1)).alias("packages"), q.alias("_q"))
    return out.select(
        *keys, "packages", F.col("_q")[0].cast("int").alias("p50_days"), F.col("_q")[1].cast("int").alias("p90_days")
    )


def sampled_fd_ratio(base: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Failure ratio per month and market estimated from a package sample.

    A package is kept with probability ``fraction`` by a seeded 64-bit hash of
    its key, so all its rows stay together and the choice does not depend on
    its values.  Every cell of the full input gets a row.
    """
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in _KEY]), F.lit(buckets))
    sampled = h < F.lit(int(fraction * buckets))
    flags = package_flags(
        base, ["month"], {"_s": sampled, "_sf": sampled & (F.col("outcome") == OUTCOME_FAILED)}
    )
    counts = count_flags(flags, ["month", "market_code"], {"sampled_packages": "_s", "_sampled_failed": "_sf"})
    return counts.select(
        "month",
        "market_code",
        "sampled_packages",
        F.when(F.col("sampled_packages") > 0, F.col("_sampled_failed") * 100.0 / F.col("sampled_packages")).alias(
            "est_fd_ratio_pct"
        ),
    )
