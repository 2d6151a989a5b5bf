"""Why packages fail: lateness against the kind of order, and the segments behind a spike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagwatch.config import OUTCOME_FAILED, PACKAGE_KEY, TAIL_FROM
from lagwatch.functions import clean_text

_KEY = list(PACKAGE_KEY)


def late_failure_attribution(lagged_rows: DataFrame, guest_share: float = 0.05) -> DataFrame:
    """Odds of failing when late against when not, among all packages, like orders, and orders of one buyer.

    If lateness itself makes packages fail, the odds ratio stays high within
    groups of like orders and of the same buyer.  Groups are pooled by weights
    that fit small ones (Mantel-Haenszel).  Accounts with more than
    ``guest_share`` of a market's packages are shared by guests and tell nothing
    about one buyer.
    """

    def normal(column: str):
        return F.upper(clean_text(column))

    packages = lagged_rows.groupBy(*_KEY).agg(
        F.bool_or(F.col("bucket") == TAIL_FROM).alias("late"),
        F.bool_or(F.col("outcome") == OUTCOME_FAILED).alias("failed"),
        F.struct(F.min("month"), F.min(normal("payment_method_type")), F.min(normal("buyer_risk_segment"))).alias("profile"),
        F.min("buyer_account_id").alias("buyer"),
    )
    # Counts per profile and buyer serve all three comparisons.
    cells = {"a": (True, True), "b": (True, False), "c": (False, True), "d": (False, False)}
    counts = packages.groupBy("market_code", "profile", "buyer").agg(
        *[F.count_if((F.col("late") == late) & (F.col("failed") == failed)).alias(c) for c, (late, failed) in cells.items()]
    )
    n = F.col("a") + F.col("b") + F.col("c") + F.col("d")
    sizes = counts.groupBy("market_code", "buyer").agg(F.sum(n).alias("n"))
    totals = sizes.groupBy("market_code").agg(F.sum("n").alias("all"))
    guests = sizes.where("buyer is not null").join(totals, "market_code").where(F.col("n") > guest_share * F.col("all")).select("market_code", "buyer")

    sums = [F.sum(c).alias(c) for c in cells]
    groups = [
        counts.groupBy("market_code", F.lit("none").alias("control")).agg(*sums),
        counts.groupBy("market_code", F.lit("profile").alias("control"), "profile").agg(*sums).drop("profile"),
        counts.where("buyer is not null")
        .join(guests, ["market_code", "buyer"], "left_anti")
        .groupBy("market_code", F.lit("buyer").alias("control"), "buyer")
        .agg(*sums)
        .drop("buyer"),
    ]
    every = groups[0].unionByName(groups[1]).unionByName(groups[2])
    mixed = (F.col("a") + F.col("b") > 0) & (F.col("c") + F.col("d") > 0)
    return every.groupBy("market_code", "control").agg(
        F.sum(F.when(mixed, n).otherwise(0)).alias("compared_packages"),
        F.try_divide(F.sum(F.col("a") * F.col("d") / n), F.sum(F.col("b") * F.col("c") / n)).alias("odds_ratio"),
    )


ATTRIBUTES = ("market_code", "category", "payment", "risk")


def chance_of_as_many(failed: int, drawn: int, all_failed: int, everyone: int) -> float:
    """Chance that ``drawn`` packages taken at random hold ``failed`` failures or more.

    Starts from the chance of exactly as many and follows the ratios between
    neighbours, away from the middle, until they add nothing.
    """
    lowest, highest = max(0, drawn + all_failed - everyone), min(drawn, all_failed)
    if failed <= lowest:
        return 1.0

    def log_choose(n: int, k: int) -> float:
        return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)

    upwards = failed * everyone >= drawn * all_failed
    k = failed if upwards else failed - 1
    term = np.exp(log_choose(all_failed, k) + log_choose(everyone - all_failed, drawn - k) - log_choose(everyone, drawn))
    total = term
    while term > total * 1e-18 and (k < highest if upwards else k > lowest):
        if upwards:
            term *= (all_failed - k) * (drawn - k) / ((k + 1) * (everyone - all_failed - drawn + k + 1))
            k += 1
        else:
            term *= k * (everyone - all_failed - drawn + k) / ((all_failed - k + 1) * (drawn - k + 1))
            k -= 1
        total += term
    return float(min(1.0, total if upwards else 1 - total))


def _log_factorial(n: int) -> np.longdouble:
    """log(n!) to the precision of long doubles: a sum for small n, Stirling's series beyond."""
    if n < 64:
        return np.log(np.arange(1, n + 1, dtype=np.longdouble)).sum()
    x = np.longdouble(n + 1)
    half_log_tau = np.log(2 * np.longdouble("3.14159265358979323846")) / 2
    return (x - 0.5) * np.log(x) - x + half_log_tau + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)


def spike_segment_search(lagged_rows: DataFrame, day: int = 6, false_share: float = 0.05) -> DataFrame:
    """Segments of market, category, payment and risk in which packages that ended on ``day`` failed more often.

    A segment sets some of the four attributes.  It must stand out from every
    wider segment that leaves one of them open, so a narrow segment is not
    reported for what a wider one explains.  Of the reported segments at most
    ``false_share`` are expected to be chance.
    """

    def normal(column: str):
        return F.coalesce(F.lower(clean_text(column)), F.lit(""))

    rows = lagged_rows.where(F.col("lag_days") == day).select(
        *_KEY,
        (F.col("outcome") == OUTCOME_FAILED).alias("failed"),
        normal("category_level2_name").alias("category"),
        normal("payment_method_type").alias("payment"),
        normal("buyer_risk_segment").alias("risk"),
    )
    # Whether a package failed doesn't depend on which of its rows lies in a segment.
    ever = rows.groupBy(*_KEY).agg(F.bool_or("failed").alias("failed"), F.collect_set(F.struct(*ATTRIBUTES[1:])).alias("kinds"))
    kinds = ever.select("tracking_reference", "market_code", "failed", F.inline("kinds"))
    masks = F.explode(F.array(*[F.lit(m) for m in range(1 << len(ATTRIBUTES))])).alias("mask")

    def chosen(mask: str) -> list:
        return [F.when(F.expr(f"{mask} & {1 << i} > 0"), F.col(a)).alias(a) for i, a in enumerate(ATTRIBUTES)]

    spread = kinds.select("tracking_reference", F.col("market_code").alias("home"), "failed", *ATTRIBUTES, masks)
    spread = spread.select("tracking_reference", "home", "failed", "mask", *chosen("mask"))
    each = spread.groupBy("mask", *ATTRIBUTES, "tracking_reference", "home").agg(F.first("failed").alias("failed"))
    segments = each.groupBy("mask", *ATTRIBUTES).agg(F.count("*").alias("packages"), F.count_if("failed").alias("failed_packages"))

    # Each segment meets its parents: the segments with one of its attributes left open.
    bits = F.filter(F.array(*[F.lit(1 << i) for i in range(len(ATTRIBUTES))]), lambda bit: F.col("mask").bitwiseAND(bit) > 0)
    up = segments.where("mask > 0").select("*", F.explode(bits).alias("opened")).withColumn("parent", F.expr("mask ^ opened"))
    key = F.concat_ws("\x00", *[F.coalesce(a, F.lit("")) for a in ATTRIBUTES])
    up = up.withColumn("of", F.concat_ws("\x00", *[F.coalesce(c, F.lit("")) for c in chosen("parent")]))
    parents = segments.select(F.col("mask").alias("parent"), key.alias("of"), F.col("packages").alias("everyone"), F.col("failed_packages").alias("all_failed"))

    def chances(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series([chance_of_as_many(*map(int, counts)) for counts in zip(*columns, strict=True)], dtype=float)

    chance = F.pandas_udf(chances, "double")("failed_packages", "packages", "all_failed", "everyone")
    tested = up.join(parents, ["parent", "of"]).withColumn("chance", chance)
    tested = tested.groupBy(*ATTRIBUTES, "mask", "packages", "failed_packages").agg(F.max("chance").alias("p_value"))

    # Only p-values up to the share can matter, and equal ones count as one row.
    number = segments.where("mask > 0").agg(F.count("*").alias("m"))
    steps = tested.where(F.col("p_value") <= false_share).groupBy("p_value").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.orderBy("p_value"))
    steps = steps.withColumn("q", F.col("p_value") * number.scalar() / upto)
    steps = steps.select("p_value", F.min("q").over(Window.orderBy(F.desc("p_value"))).alias("q_value"))
    return tested.join(steps.where(F.col("q_value") <= false_share), "p_value").select(
        *ATTRIBUTES, "packages", "failed_packages", "p_value", "q_value"
    )
