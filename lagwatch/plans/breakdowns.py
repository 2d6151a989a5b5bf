"""Failure ratios split by payment, risk segment, category, on-time flags and
pickup weekday; roll-ups; percentiles; and funnel and scope summaries.

Every count is of distinct packages (tracking reference and market) and goes
through the per-package flag step of ``outcome_pivot``, so repeated rows and
conflicting item rows never inflate a count.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagwatch.config import DEFAULT_SCOPE, OUTCOME_DELIVERED, OUTCOME_FAILED, PACKAGE_KEY, Scope
from lagwatch.functions import (
    bucket_label,
    bucket_ordinal,
    classify_outcome,
    clean_text,
    cohort_month,
    day_lag,
    exact_fraction,
    label_ordinal,
    normalized_payment,
    outcome_end,
    safe_pct,
)
from lagwatch.operators import (
    concentration,
    date_window_filter,
    market_filter,
    outcome_pivot,
    package_counts,
    terminal_filter,
)
from lagwatch.operators.aggregations import count_flags, package_flags
from lagwatch.operators.filters import terminal_condition
from lagwatch.operators.ranking import top_k
from lagwatch.plans.distributions import bucket_pivot
from lagwatch.plans.extract import logistics_base
from lagwatch.sources import latest_snapshot



def fd_concentration_by_payment(lagged_rows: DataFrame) -> DataFrame:
    """Failures, ratio and concentration per month, market, normalised payment type and bucket."""
    rows = lagged_rows.withColumn("payment", normalized_payment())
    keys = ["month", "market_code", "payment", "bucket"]
    pivot = bucket_pivot(rows, keys)
    out = concentration(
        pivot, by=["month", "market_code", "payment"], columns=[("fd_packages", "fd_concentration_pct")]
    )
    return out.select(
        "month",
        "market_code",
        "payment",
        bucket_label("bucket").alias("time_lag_bucket"),
        "fd_packages",
        "sd_packages",
        "total_packages",
        "fd_ratio_pct",
        "fd_concentration_pct",
    )


def fd_ratio_by_risk_segment(lagged_rows: DataFrame) -> DataFrame:
    """Failure ratio per month, market, buyer risk segment and bucket."""
    pivot = bucket_pivot(lagged_rows, ["month", "market_code", "buyer_risk_segment", "bucket"])
    return pivot.select(
        "month",
        "market_code",
        "buyer_risk_segment",
        bucket_label("bucket").alias("time_lag_bucket"),
        "fd_packages",
        "sd_packages",
        "total_packages",
        "fd_ratio_pct",
    )


def _ratio_and_tail(rows: DataFrame, keys: list[str]) -> DataFrame:
    pivot = bucket_pivot(rows, keys, tail=True)
    return pivot.withColumn("tail_share_pct", safe_pct("tail_fd_packages", "fd_packages"))


def category_fd_ratio(lagged_rows: DataFrame) -> DataFrame:
    """Per market and product category (trimmed, lower-cased), all months pooled:
    failures, tail failures, total packages, failure ratio and tail share."""
    rows = lagged_rows.withColumn("category", F.lower(clean_text("category_level2_name")))
    out = _ratio_and_tail(rows, ["market_code", "category"])
    return out.select(
        "market_code", "category", "fd_packages", "tail_fd_packages", "total_packages", "fd_ratio_pct", "tail_share_pct"
    )


def top_tail_categories(categories: DataFrame, min_failures: int = 30, k: int = 5) -> DataFrame:
    """Per market, the ``k`` categories with the highest tail share among those
    with at least ``min_failures`` failed packages."""
    c = categories.where(F.col("fd_packages") >= min_failures).withColumn(
        "_share", exact_fraction("tail_fd_packages", "fd_packages")
    )
    ranked = top_k(
        c,
        ["market_code"],
        [F.desc("_share"), F.desc("fd_packages"), F.asc_nulls_last("category")],
        k,
        slice_on=["category"],
    )
    return ranked.select(
        "market_code", F.col("rank").cast("int"), "category", "fd_packages", "tail_share_pct"
    )


def payment_fd_overview(lagged_rows: DataFrame) -> DataFrame:
    """Per month, market and normalised payment type: failures, tail failures,
    total, failure ratio and tail share."""
    rows = lagged_rows.withColumn("payment", normalized_payment())
    out = _ratio_and_tail(rows, ["month", "market_code", "payment"])
    return out.select(
        "month",
        "market_code",
        "payment",
        "fd_packages",
        "tail_fd_packages",
        "total_packages",
        "fd_ratio_pct",
        "tail_share_pct",
    )


def tail_share_by_pickup_weekday(lagged_rows: DataFrame) -> DataFrame:
    """Per market and weekday of pickup (1 = Monday): failures, tail share and failure ratio."""
    rows = lagged_rows.withColumn("weekday", ((F.dayofweek(F.to_date("tts_time")) + 5) % 7 + 1).cast("int"))
    out = _ratio_and_tail(rows, ["market_code", "weekday"])
    return out.select(
        "market_code", "weekday", "fd_packages", "tail_fd_packages", "total_packages", "fd_ratio_pct", "tail_share_pct"
    )


def fd_concentration_rollup(lagged_rows: DataFrame) -> DataFrame:
    """Per bucket at three levels, each counted from packages rather than
    summed from finer rows: month and market, month across markets, and overall."""
    failed = F.col("outcome") == OUTCOME_FAILED
    flags = {"_fd": failed, "_sd": F.col("outcome") == OUTCOME_DELIVERED}
    counts = {"fd_packages": "_fd", "sd_packages": "_sd", "total_packages": None}
    by_month = package_flags(lagged_rows, ["month", "bucket"], flags)
    overall = package_flags(lagged_rows, ["bucket"], flags)
    levels = [
        count_flags(by_month, ["month", "market_code", "bucket"], counts).withColumn("level", F.lit("month_market")),
        count_flags(by_month, ["month", "bucket"], counts)
        .withColumn("market_code", F.lit(None).cast("string"))
        .withColumn("level", F.lit("month")),
        count_flags(overall, ["bucket"], counts)
        .withColumn("month", F.lit(None).cast("string"))
        .withColumn("market_code", F.lit(None).cast("string"))
        .withColumn("level", F.lit("all")),
    ]
    cols = ["level", "month", "market_code", "bucket", "fd_packages", "sd_packages", "total_packages"]
    out = levels[0].select(*cols).unionByName(levels[1].select(*cols)).unionByName(levels[2].select(*cols))
    return out.select(
        "level",
        "month",
        "market_code",
        bucket_label("bucket").alias("time_lag_bucket"),
        "fd_packages",
        "sd_packages",
        "total_packages",
        safe_pct("fd_packages", "total_packages").alias("fd_ratio_pct"),
    )


def on_time_flag_outcomes(base: DataFrame) -> DataFrame:
    """Failure ratio of finished packages per market and logistics on-time flags (no lag filter)."""
    keys = ["market_code", "is_rts_on_time", "is_tts_on_time"]
    pivot = outcome_pivot(base, keys)
    return pivot.select(
        *keys, "fd_packages", "total_packages", safe_pct("fd_packages", "total_packages").alias("fd_ratio_pct")
    )


def lag_percentiles(lagged_rows: DataFrame) -> DataFrame:
    """Nearest-rank median and 90th percentile of pickup-to-outcome days per
    month, market and outcome, each package counted once per outcome.

    Packages are first reduced to one lag each, then to one row per distinct
    lag value with its package count, so the ranking window sees at most a few
    dozen rows per group however many packages there are.
    """
    keys = ["month", "market_code", "outcome"]
    per_pkg = lagged_rows.groupBy(*keys, *PACKAGE_KEY).agg(F.min("lag_days").alias("lag_days"))
    per_value = per_pkg.groupBy(*keys, "lag_days").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys)
    ordered = w.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = per_value.withColumns({"_cum": F.sum("_n").over(ordered), "_total": F.sum("_n").over(w)})
    return v.groupBy(*keys).agg(
        F.max("_total").alias("packages"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("lag_days"))).cast("int").alias("p50_days"),
        F.min(F.when(F.col("_cum") * 10 >= F.col("_total") * 9, F.col("lag_days"))).cast("int").alias("p90_days"),
        F.max("lag_days").cast("int").alias("max_days"),
    )


def conflicting_outcome_packages(base: DataFrame) -> DataFrame:
    """Packages of the extract with both failed and delivered rows, and how many of each."""
    counts = base.groupBy(*PACKAGE_KEY).agg(
        F.count_if(F.col("outcome") == OUTCOME_FAILED).alias("failed_rows"),
        F.count_if(F.col("outcome") == OUTCOME_DELIVERED).alias("delivered_rows"),
    )
    return counts.where((F.col("failed_rows") > 0) & (F.col("delivered_rows") > 0))


def lag_exclusion_audit(base: DataFrame, anchor: str = "tts_time") -> DataFrame:
    """Packages per month, market, outcome and reason: kept by the lag
    distribution, or dropped for a missing start, a missing end or a negative lag."""
    end = outcome_end()
    reason = (
        F.when(F.col(anchor).isNull(), "missing_start")
        .when(end.isNull(), "missing_end")
        .when(day_lag(end, anchor) < 0, "negative_lag")
        .otherwise("kept")
    )
    return package_counts(base.withColumn("reason", reason), ["month", "market_code", "outcome", "reason"], "packages")


def _scoped_fulfillment(fulfillment: DataFrame, scope: Scope) -> DataFrame:
    f = market_filter(latest_snapshot(fulfillment), scope.markets)
    return date_window_filter(f, scope.start, scope.end).withColumn("month", cohort_month("fulfillment_date"))


def sla_compliance_summary(fulfillment: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Finished packages per month and market in the newest snapshot, and how many pass the SLA rule."""
    f = terminal_filter(_scoped_fulfillment(fulfillment, scope), scope.terminal_statuses)
    passing = (F.col("sla_performance_flag") == scope.sla_flag) & (
        F.col("order_to_rts_days") <= scope.max_order_to_rts_days
    )
    flags = package_flags(f, ["month"], {"_sla": F.coalesce(passing, F.lit(False))})
    counts = count_flags(flags, ["month", "market_code"], {"packages": None, "sla_packages": "_sla"})
    return counts.withColumn("sla_pct", safe_pct("sla_packages", "packages"))


def status_mix_by_month(fulfillment: DataFrame) -> DataFrame:
    """Item rows and distinct packages per month, market and status in the newest snapshot."""
    f = latest_snapshot(fulfillment).withColumn("month", cohort_month("fulfillment_date"))
    keys = ["month", "market_code", "terminal_delivery_status"]
    per_pkg = f.groupBy(*keys, "tracking_reference").agg(F.count(F.lit(1)).alias("_rows"))
    return per_pkg.groupBy(*keys).agg(
        F.sum("_rows").cast("long").alias("item_rows"), F.count(F.lit(1)).alias("packages")
    )


def split_outcome_orders(fulfillment: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Orders of the scoped newest snapshot whose packages ended differently:
    some delivered, some failed, at least two packages."""
    f = _scoped_fulfillment(fulfillment, scope).where(F.col("order_reference").isNotNull())
    flags = package_flags(
        f,
        ["order_reference"],
        {
            "_f": F.col("terminal_delivery_status") == "DELIVERY_FAILED",
            "_d": F.col("terminal_delivery_status") == "DELIVERED",
        },
    )
    counts = count_flags(
        flags, ["order_reference"], {"packages": None, "failed_packages": "_f", "delivered_packages": "_d"}
    )
    return counts.where(
        (F.col("failed_packages") >= 1) & (F.col("delivered_packages") >= 1) & (F.col("packages") >= 2)
    )


def cohort_funnel(fulfillment: DataFrame, logistics: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Packages per month and market surviving each step from fulfillment to a
    valid pickup lag: all, SLA-compliant, finished, matched to logistics, valid lag.

    Each table is read once and reduced to one row per package; the join and
    the flags per package reuse that partitioning.
    """
    sla = (F.col("sla_performance_flag") == scope.sla_flag) & (
        F.col("order_to_rts_days") <= scope.max_order_to_rts_days
    )
    finished = sla & terminal_condition(scope.terminal_statuses)
    item = F.struct(
        "month",
        sla.alias("sla"),
        finished.alias("finished"),
        F.when(finished, classify_outcome("terminal_delivery_status")).alias("outcome"),
    )
    f = _scoped_fulfillment(fulfillment, scope).groupBy(*PACKAGE_KEY).agg(F.collect_set(item).alias("_items"))
    stages = logistics_base(logistics, scope)
    lg = stages.groupBy(*PACKAGE_KEY).agg(
        F.count(F.lit(1)).alias("_found"),
        F.bool_or(day_lag("fd_time", "tts_time") >= 0).alias("_failed_lag"),
        F.bool_or(day_lag("delivered_time", "tts_time") >= 0).alias("_delivered_lag"),
    )
    joined = f.join(lg, list(PACKAGE_KEY), "left").select("*", F.inline("_items"))
    lag = ((F.col("outcome") == OUTCOME_FAILED) & F.col("_failed_lag")) | (
        (F.col("outcome") == OUTCOME_DELIVERED) & F.col("_delivered_lag")
    )
    steps = {"_sla": F.col("sla"), "_fin": F.col("finished"), "_match": F.col("finished") & F.col("_found").isNotNull(), "_lag": lag}
    return count_flags(
        package_flags(joined, ["month"], {n: F.coalesce(c, F.lit(False)) for n, c in steps.items()}),
        ["month", "market_code"],
        {"fulfilled": None, "sla_ok": "_sla", "finished": "_fin", "matched": "_match", "valid_lag": "_lag"},
    )


def fd_ratio_confidence_interval(summary: DataFrame, z: float = 1.959964) -> DataFrame:
    """95% Wilson score interval of each bucket's failure ratio (unrounded fractions)."""
    n = F.col("total_packages").cast("double")
    p = F.col("fd_packages").cast("double") / n
    z2 = F.lit(z * z)
    denom = F.lit(1.0) + z2 / n
    centre = (p + z2 / (F.lit(2.0) * n)) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (F.lit(4.0) * n * n)) / denom
    return summary.select(
        "month",
        "market_code",
        "time_lag_bucket",
        "fd_packages",
        "total_packages",
        p.alias("fd_ratio"),
        (centre - half).alias("ci_low"),
        (centre + half).alias("ci_high"),
    )


def monotone_fd_curve(curve: DataFrame) -> DataFrame:
    """Closest non-decreasing failure-ratio curve per market (weighted isotonic regression).

    Each market's group holds at most eight bucket rows, so the pandas fit per
    group is bounded whatever the data volume.  The fit is defined inside the
    function so it travels to the Python workers by value.
    """
    def isotonic(pdf: pd.DataFrame) -> pd.DataFrame:
        """Weighted pool-adjacent-violators fit for one market (at most eight buckets)."""
        pdf = pdf.sort_values("_ord")
        blocks: list[list[float]] = []  # [weighted mean, weight, bucket count]
        for r, w in zip(pdf["observed_ratio"], pdf["_w"]):
            blocks.append([float(r), float(w), 1])
            while len(blocks) > 1 and blocks[-2][0] > blocks[-1][0]:
                m2, w2, c2 = blocks.pop()
                m1, w1, c1 = blocks.pop()
                blocks.append([(m1 * w1 + m2 * w2) / (w1 + w2), w1 + w2, c1 + c2])
        fitted = [m for m, _, c in blocks for _ in range(c)]
        return pd.DataFrame(
            {
                "market_code": pdf["market_code"].to_numpy(),
                "time_lag_bucket": pdf["time_lag_bucket"].to_numpy(),
                "observed_ratio": pdf["observed_ratio"].to_numpy(),
                "fitted_ratio": fitted,
            }
        )

    rows = curve.select(
        "market_code",
        "time_lag_bucket",
        label_ordinal("time_lag_bucket").alias("_ord"),
        (F.col("fd_packages") / F.col("total_packages")).alias("observed_ratio"),
        F.col("total_packages").cast("double").alias("_w"),
    )
    return rows.groupBy("market_code").applyInPandas(
        isotonic, "market_code string, time_lag_bucket string, observed_ratio double, fitted_ratio double"
    )


def tail_share_changepoint(weekly: DataFrame) -> DataFrame:
    """Per market, the week where the weekly tail-share series best splits into
    two levels (least total squared deviation, each side two weeks or more)."""
    x = weekly.where(F.col("tail_share_pct").isNotNull()).select(
        "market_code", "week", (F.col("tail_fd_packages") / F.col("fd_packages")).alias("_x")
    )
    w = Window.partitionBy("market_code")
    run = w.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumns(
        {
            "_k": F.row_number().over(w.orderBy("week")),
            "_n": F.count(F.lit(1)).over(w),
            "_s_before": F.coalesce(F.sum("_x").over(run), F.lit(0.0)),
            "_q_before": F.coalesce(F.sum(F.col("_x") * F.col("_x")).over(run), F.lit(0.0)),
            "_s_all": F.sum("_x").over(w),
            "_q_all": F.sum(F.col("_x") * F.col("_x")).over(w),
        }
    )
    m1 = F.col("_k") - 1
    m2 = F.col("_n") - m1
    s2 = F.col("_s_all") - F.col("_s_before")
    q2 = F.col("_q_all") - F.col("_q_before")
    cost = (F.col("_q_before") - F.col("_s_before") * F.col("_s_before") / m1) + (q2 - s2 * s2 / m2)
    splits = x.where((F.col("_n") >= 4) & (F.col("_k") >= 3) & (F.col("_k") <= F.col("_n") - 1)).select(
        "market_code",
        "week",
        (F.col("_s_before") / m1).alias("mean_before"),
        (s2 / m2).alias("mean_after"),
        F.greatest(cost, F.lit(0.0)).alias("cost"),
    )
    # Costs that differ only by rounding are ties, which go to the earliest week.
    best = splits.groupBy("market_code").agg(
        F.min_by(F.struct("week", "mean_before", "mean_after", "cost"), F.struct(F.round("cost", 12), "week")).alias("b")
    )
    return best.select(
        "market_code",
        F.col("b.week").alias("change_week"),
        F.col("b.mean_before").alias("mean_before"),
        F.col("b.mean_after").alias("mean_after"),
        F.col("b.cost").alias("cost"),
    )


def pickup_delay_distribution(base: DataFrame) -> DataFrame:
    """Days from ready-to-ship to carrier pickup per month, market and day bucket.

    The wait before pickup is the part of the RTS-measured lag that the
    carrier does not own; comparing it with the pickup-to-outcome
    distribution separates seller-side from carrier-side delay.  Packages
    count once per bucket; null and negative delays are left out.
    """
    rows = base.withColumn("lag_days", day_lag("tts_time", "rts_time")).where(F.col("lag_days") >= 0)
    rows = rows.withColumn("bucket", bucket_ordinal("lag_days"))
    counts = package_counts(rows, ["month", "market_code", "bucket"])
    w = Window.partitionBy("month", "market_code")
    out = counts.withColumn("_all", F.sum("package_count").over(w))
    return out.select(
        "month",
        "market_code",
        bucket_label("bucket").alias("time_lag_bucket"),
        "package_count",
        safe_pct("package_count", "_all").alias("pct_of_packages"),
    )


def backlog_age_fd_ratio(lagged_rows: DataFrame) -> DataFrame:
    """Failures, tail failures and failure ratio per market and carrier backlog
    age (days with the current carrier), all months pooled."""
    out = _ratio_and_tail(lagged_rows, ["market_code", "backlog_aging_days_from_handover"])
    return out.select(
        "market_code",
        "backlog_aging_days_from_handover",
        "fd_packages",
        "tail_fd_packages",
        "total_packages",
        "fd_ratio_pct",
        "tail_share_pct",
    )


def pickup_wait_expression():
    """Bucket number (1..8) of the calendar days from ready-to-ship to carrier
    pickup on a resolved logistics row; null when either time is missing or
    the pickup precedes ready-to-ship."""
    wait = day_lag("tts_time", "rts_time")
    return F.when(wait >= 0, bucket_ordinal(wait))


def fd_ratio_by_pickup_wait(lagged_rows: DataFrame) -> DataFrame:
    """Per market and pickup-wait bucket, all months pooled: failures, tail
    failures, total packages, failure ratio and tail share.

    Rows need ``pickup_wait`` (see ``pickup_wait_expression``); rows without a
    known wait are left out.  It tells whether packages that waited long for
    the carrier also fail more often after pickup.
    """
    rows = lagged_rows.where(F.col("pickup_wait").isNotNull())
    out = _ratio_and_tail(rows, ["market_code", "pickup_wait"])
    return out.select(
        "market_code",
        bucket_label("pickup_wait").alias("pickup_wait_bucket"),
        "fd_packages",
        "tail_fd_packages",
        "total_packages",
        "fd_ratio_pct",
        "tail_share_pct",
    )


# Handover classes of a logistics row, from the carrier handover time relative to pickup.
HANDOVER_CLASSES = ("no_handover", "before_pickup", "within_24h", "over_24h_after")


def handover_timing_expression():
    """Class of a resolved logistics row's carrier handover relative to its
    pickup (``tts_time``); a handover more than a day after pickup marks a
    re-handover to another carrier."""
    handover, pickup = F.col("handover_timestamp"), F.col("tts_time")
    return (
        F.when(handover.isNull(), F.lit(HANDOVER_CLASSES[0]))
        .when(handover < pickup, F.lit(HANDOVER_CLASSES[1]))
        .when(handover > pickup + F.expr("INTERVAL 24 HOURS"), F.lit(HANDOVER_CLASSES[3]))
        .otherwise(F.lit(HANDOVER_CLASSES[2]))
    )


def handover_timing_fd_ratio(lagged_rows: DataFrame) -> DataFrame:
    """Per market and handover class, all months pooled: failures, tail
    failures, total packages, failure ratio and tail share.

    Rows need ``handover_timing`` (see ``handover_timing_expression``).  It
    tells whether packages re-handed to a carrier after pickup fail more often
    or later than those handed over once.
    """
    out = _ratio_and_tail(lagged_rows, ["market_code", "handover_timing"])
    return out.select(
        "market_code",
        "handover_timing",
        "fd_packages",
        "tail_fd_packages",
        "total_packages",
        "fd_ratio_pct",
        "tail_share_pct",
    )


def fd_ratio_by_seller_prep(lagged_rows: DataFrame) -> DataFrame:
    """Per market and seller preparation days (order to ready-to-ship), all
    months pooled: failures, tail failures, total packages, failure ratio and
    tail share.

    The SLA scope already bounds preparation at two days; this tells whether
    the slower end of that range still carries more failures after pickup.
    Rows need ``order_to_rts_days``.
    """
    out = _ratio_and_tail(lagged_rows, ["market_code", "order_to_rts_days"])
    return out.select(
        "market_code",
        "order_to_rts_days",
        "fd_packages",
        "tail_fd_packages",
        "total_packages",
        "fd_ratio_pct",
        "tail_share_pct",
    )
