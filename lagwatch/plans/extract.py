"""The joined package extract and the relations derived from it.

``base_extraction`` is the shared foundation of every lag report: the newest
fulfillment and logistics snapshots, scoped and joined on the package key,
with each journey stage resolved to its latest timestamp.  ``lagged`` adds the
day lag from a stage to the outcome and its bucket.  ``open_packages`` is the
unfinished counterpart used by the work lists.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwatch.config import DEFAULT_SCOPE, OUTCOME_DELIVERED, OUTCOME_FAILED, PACKAGE_KEY, Scope
from lagwatch.functions import (
    bucket_label,
    bucket_ordinal,
    classify_outcome,
    cohort_month,
    day_lag,
    normalized_payment,
    outcome_end,
    stage_time,
)
from lagwatch.operators import market_filter, package_join, valid_lag_filter
from lagwatch.operators.filters import (
    date_window_condition,
    market_condition,
    sla_condition,
    terminal_condition,
)
from lagwatch.sources import latest_snapshot
from lagwatch.sources.tables import snapshot_condition

EXTRACT_COLUMNS = (
    "tracking_reference",
    "market_code",
    "buyer_account_id",
    "month",
    "fulfillment_date",
    "outcome",
    "payment_method_type",
    "buyer_risk_segment",
    "category_level2_name",
    "rts_time",
    "tts_time",
    "fd_time",
    "delivered_time",
    "is_tts_on_time",
    "is_rts_on_time",
    "backlog_aging_days_from_handover",
    "handover_timestamp",
)


def fulfillment_base(fulfillment: DataFrame, scope: Scope = DEFAULT_SCOPE, at: str | None = None) -> DataFrame:
    """Scoped finished packages of one fulfillment snapshot, with month and outcome."""
    keep = (
        snapshot_condition(fulfillment, at=at)
        & market_condition(scope.markets)
        & sla_condition(scope.sla_flag, scope.max_order_to_rts_days)
        & terminal_condition(scope.terminal_statuses)
        & date_window_condition(scope.start, scope.end)
    )
    return fulfillment.where(keep).select(
        "tracking_reference",
        "market_code",
        "buyer_account_id",
        cohort_month("fulfillment_date").alias("month"),
        "fulfillment_date",
        classify_outcome("terminal_delivery_status").alias("outcome"),
        "payment_method_type",
        "buyer_risk_segment",
        "category_level2_name",
        "order_to_rts_days",
    )


def resolved_stages(logistics: DataFrame) -> DataFrame:
    """Logistics rows with each stage resolved to its latest variant."""
    return logistics.select(
        "tracking_reference",
        "market_code",
        stage_time("rts").alias("rts_time"),
        stage_time("tts").alias("tts_time"),
        stage_time("fd").alias("fd_time"),
        stage_time("delivered").alias("delivered_time"),
        "is_tts_on_time",
        "is_rts_on_time",
        "backlog_aging_days_from_handover",
        "handover_timestamp",
    )


def logistics_base(logistics: DataFrame, scope: Scope = DEFAULT_SCOPE, at: str | None = None) -> DataFrame:
    """Scoped rows of one logistics snapshot with resolved stage times."""
    return resolved_stages(logistics.where(snapshot_condition(logistics, at=at) & market_condition(scope.markets)))


def base_extraction(
    fulfillment: DataFrame,
    logistics: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    fulfillment_ds: str | None = None,
    logistics_ds: str | None = None,
) -> DataFrame:
    """One row per joined (fulfillment row, logistics row) pair of scoped finished packages.

    Each table resolves its own newest snapshot unless a value is pinned.
    Nothing is deduplicated; identity columns and descriptors come from
    fulfillment, flags and carrier backlog from logistics.
    """
    f = fulfillment_base(fulfillment, scope, fulfillment_ds)
    lg = logistics_base(logistics, scope, logistics_ds)
    return package_join(f, lg).select(*EXTRACT_COLUMNS)


def snapshot_history_extract(
    fulfillment: DataFrame, logistics: DataFrame, snapshots: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """The extract of several snapshots at once, each joined to the logistics
    copy with the same ``ds`` value (kept as a leading ``ds`` column).

    ``snapshots`` is a one-column DataFrame of the ``ds`` values wanted; the
    rows of each value equal ``base_extraction`` pinned to that value for both
    tables, and one pass over the data serves all of them.
    """
    keep = (
        market_condition(scope.markets)
        & sla_condition(scope.sla_flag, scope.max_order_to_rts_days)
        & terminal_condition(scope.terminal_statuses)
        & date_window_condition(scope.start, scope.end)
    )
    f = fulfillment.join(snapshots, "ds", "left_semi").where(keep).select(
        "ds",
        "tracking_reference",
        "market_code",
        "buyer_account_id",
        cohort_month("fulfillment_date").alias("month"),
        "fulfillment_date",
        classify_outcome("terminal_delivery_status").alias("outcome"),
        "payment_method_type",
        "buyer_risk_segment",
        "category_level2_name",
    )
    lg = market_filter(logistics.join(snapshots, "ds", "left_semi"), scope.markets)
    lg = lg.select(
        "ds",
        "tracking_reference",
        "market_code",
        stage_time("rts").alias("rts_time"),
        stage_time("tts").alias("tts_time"),
        stage_time("fd").alias("fd_time"),
        stage_time("delivered").alias("delivered_time"),
        "is_tts_on_time",
        "is_rts_on_time",
        "backlog_aging_days_from_handover",
        "handover_timestamp",
    )
    return f.join(lg, ["ds", *PACKAGE_KEY]).select("ds", *EXTRACT_COLUMNS)


def with_lag(base: DataFrame, anchor: str = "tts_time") -> DataFrame:
    """Add ``lag_days`` from ``anchor`` to the outcome's own end time, without filtering."""
    return base.withColumn("lag_days", day_lag(outcome_end(), anchor))


def lagged(base: DataFrame, anchor: str = "tts_time") -> DataFrame:
    """Extract rows with a valid (non-null, non-negative) lag and its bucket.

    Adds ``lag_days``, ``bucket`` (1..8) and ``time_lag_bucket`` (its label).
    """
    df = valid_lag_filter(with_lag(base, anchor))
    return df.withColumn("bucket", bucket_ordinal("lag_days")).withColumn(
        "time_lag_bucket", bucket_label("bucket")
    )


def package_lags(
    fulfillment: DataFrame,
    logistics: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    anchor: str = "tts_time",
    fulfillment_cols: Sequence[str] = (),
    logistics_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """The distinct rows of ``lagged(base_extraction(...))`` projected to what a
    counting report needs, built without pairing every row of a key.

    Counting reports only ask which (month, outcome, lag) combinations a
    package has, so each side is reduced to one row per package before the
    join: fulfillment to its distinct (month, outcome, ``fulfillment_cols``)
    and logistics to its distinct (outcome, lag, ``logistics_cols``), where
    every logistics row yields one candidate end per outcome (failure time for
    ``Failed``, delivery time for ``Delivered``, never the other).  The
    reductions are aggregates combined map-side before their shuffle, so
    repeated rows collapse early.  The join and everything counted per package
    afterwards reuse the partitioning of these two shuffles.

    ``logistics_cols`` maps output names to expressions over a resolved
    logistics row plus ``outcome`` and ``outcome_time``.  Columns: the package
    key, ``month``, ``outcome``, the requested columns, ``lag_days``,
    ``bucket`` and ``time_lag_bucket``.
    """
    cohort = ["month", "outcome", *fulfillment_cols]
    return cohort_lags(fulfillment_base(fulfillment, scope), cohort, logistics, scope, anchor, logistics_cols)


def cohort_lags(
    finished: DataFrame,
    cohort: Sequence[str],
    logistics: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    anchor: str = "tts_time",
    logistics_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``package_lags`` for any rows of finished packages; ``cohort`` names their columns to keep, ``outcome`` among them."""
    extra = dict(logistics_cols or {})
    f = finished.groupBy(*PACKAGE_KEY).agg(F.collect_set(F.struct(*cohort)).alias("_cohorts"))
    ends = F.array(
        F.struct(F.lit(OUTCOME_FAILED).alias("outcome"), F.col("fd_time").alias("outcome_time")),
        F.struct(F.lit(OUTCOME_DELIVERED).alias("outcome"), F.col("delivered_time").alias("outcome_time")),
    )
    stages = logistics_base(logistics, scope)
    per_end = stages.select("*", F.inline(ends)).withColumn("lag_days", day_lag("outcome_time", anchor))
    end = F.struct(F.col("outcome").alias("_ended"), *[c.alias(n) for n, c in extra.items()], "lag_days")
    lg = valid_lag_filter(per_end).groupBy(*PACKAGE_KEY).agg(F.collect_set(end).alias("_ends"))
    cohorts = f.join(lg, list(PACKAGE_KEY)).select(*PACKAGE_KEY, "_ends", F.inline("_cohorts"))
    matching = F.filter("_ends", lambda e: e["_ended"] == F.col("outcome"))
    joined = cohorts.select(*PACKAGE_KEY, *cohort, F.inline(matching)).drop("_ended")
    return joined.withColumn("bucket", bucket_ordinal("lag_days")).withColumn(
        "time_lag_bucket", bucket_label("bucket")
    )


def paid_on_delivery(fulfillment: DataFrame) -> DataFrame:
    """Keys of the packages with a cash-on-delivery row in the newest fulfillment snapshot, all markets."""
    return latest_snapshot(fulfillment).where(normalized_payment() == "COD").select(*PACKAGE_KEY).distinct()


def open_packages(fulfillment: DataFrame, logistics: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Unfinished packages of the newest snapshots, one row per package.

    A package is open when a fulfillment row has an open status and it has
    logistics rows of which none carries any delivery time.  No SLA or date
    filter applies.  Columns: key, ``tts_time`` (latest TTS variant over its
    logistics rows), ``days_since_tts`` (calendar days to ``scope.as_of``) and
    ``cod`` (some fulfillment row paid cash on delivery).
    """
    f = market_filter(latest_snapshot(fulfillment), scope.markets)
    f_pkg = (
        f.groupBy(*PACKAGE_KEY)
        .agg(
            F.bool_or(F.col("terminal_delivery_status").isin(list(scope.open_statuses))).alias("_open"),
            F.bool_or(normalized_payment() == "COD").alias("cod"),
        )
        .where("_open")
    )
    lg = market_filter(latest_snapshot(logistics), scope.markets)
    l_pkg = (
        lg.groupBy(*PACKAGE_KEY)
        .agg(
            F.max(stage_time("tts")).alias("tts_time"),
            F.bool_and(stage_time("delivered").isNull()).alias("_undelivered"),
        )
        .where("_undelivered")
    )
    return f_pkg.join(l_pkg, list(PACKAGE_KEY)).select(
        *PACKAGE_KEY,
        "tts_time",
        day_lag(F.lit(scope.as_of), "tts_time").alias("days_since_tts"),
        F.coalesce(F.col("cod"), F.lit(False)).alias("cod"),
    )
