"""Work lists and buyer rules that turn the lag analysis into action.

Open packages past a transit-day threshold become contact or intervention
queues; buyers whose failures all came after late delivery are taken off
cash-on-delivery block candidates, because their failures reflect logistics
rather than intent.  Buyer aggregations go through a per-package step first,
so a buyer account holding a large share of rows (a shared guest account) is
spread over many tasks before its final, already-reduced aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagwatch.config import OUTCOME_DELIVERED, OUTCOME_FAILED, PACKAGE_KEY, TAIL_FROM
from lagwatch.functions import monday_of, outcome_end, pct_point_change, safe_pct
from lagwatch.operators import outcome_pivot
from lagwatch.operators.aggregations import count_flags, package_flags
from lagwatch.operators.ranking import top_k


def aged_cod_contacts(open_pkgs: DataFrame, days: int = 7) -> DataFrame:
    """Open cash-on-delivery packages at least ``days`` calendar days past pickup."""
    return open_pkgs.where(F.col("cod") & (F.col("days_since_tts") >= days)).select(
        *PACKAGE_KEY, "tts_time", "days_since_tts"
    )


def intervention_queue(open_pkgs: DataFrame, days: int = 3) -> DataFrame:
    """Open packages of any payment type at least ``days`` calendar days past pickup."""
    return open_pkgs.where(F.col("days_since_tts") >= days).select(
        *PACKAGE_KEY, "tts_time", "days_since_tts", "cod"
    )


def open_backlog_age(open_pkgs: DataFrame) -> DataFrame:
    """Open packages and open cash-on-delivery packages per market and days since pickup."""
    return open_pkgs.groupBy("market_code", "days_since_tts").agg(
        F.count(F.lit(1)).alias("packages"), F.count_if("cod").alias("cod_packages")
    )


def lag_day_drilldown(
    lagged_rows: DataFrame,
    day: int = 6,
    market: str | None = None,
    by=("backlog_aging_days_from_handover", "is_tts_on_time"),
) -> DataFrame:
    """Failures and ratio of packages at exactly ``day`` days after pickup,
    split by market and the given columns (nulls are groups of their own)."""
    rows = lagged_rows.where(F.col("lag_days") == day)
    if market is not None:
        rows = rows.where(F.col("market_code") == market)
    keys = ["market_code", *by]
    pivot = outcome_pivot(rows, keys)
    return pivot.select(
        *keys, "fd_packages", "total_packages", safe_pct("fd_packages", "total_packages").alias("fd_ratio_pct")
    )


def weekly_tail_monitor(lagged_rows: DataFrame, market: str | None = None) -> DataFrame:
    """Tail share of failures per market and outcome week (weeks start on
    Monday), its change from the week before, and an escalation flag after two
    consecutive rises."""
    rows = lagged_rows.withColumn("week", monday_of(outcome_end()))
    if market is not None:
        rows = rows.where(F.col("market_code") == market)
    pivot = outcome_pivot(rows, ["market_code", "week"], tail=F.col("bucket") == TAIL_FROM)
    w = Window.partitionBy("market_code").orderBy("week")
    p = pivot.withColumns(
        {
            "tail_share_pct": safe_pct("tail_fd_packages", "fd_packages"),
            "_pweek": F.lag("week").over(w),
            "_ptail": F.lag("tail_fd_packages").over(w),
            "_pfd": F.lag("fd_packages").over(w),
        }
    )
    adjacent = F.date_diff(F.col("week"), F.col("_pweek")) == 7
    p = p.withColumn(
        "change_pp",
        F.when(adjacent, pct_point_change("tail_fd_packages", "fd_packages", "_ptail", "_pfd")),
    )
    p = p.withColumn("_pchange", F.when(adjacent, F.lag("change_pp").over(w)))
    escalate = F.coalesce((F.col("change_pp") > 0) & (F.col("_pchange") > 0), F.lit(False))
    return p.select(
        "market_code",
        "week",
        "fd_packages",
        "tail_fd_packages",
        "tail_share_pct",
        "change_pp",
        escalate.alias("escalate"),
    )


def _failure_history(lagged_rows: DataFrame) -> DataFrame:
    """``buyer_failure_history`` with ``early_failed_packages``, those that failed before the tail.

    Months are numbers until the end: text has no fixed width, and its minimum
    would turn every step into a sort.
    """
    rows = lagged_rows.where(F.col("buyer_account_id").isNotNull())
    month = F.replace("month", F.lit("-"), F.lit("")).cast("int")
    failed = F.col("outcome") == OUTCOME_FAILED
    per_pkg = rows.groupBy("buyer_account_id", *PACKAGE_KEY).agg(
        F.bool_or(failed).alias("_f"),
        F.bool_or(failed & (F.col("bucket") == TAIL_FROM)).alias("_t"),
        F.bool_or(failed & (F.col("bucket") != TAIL_FROM)).alias("_e"),
        F.bool_or(F.col("outcome") == OUTCOME_DELIVERED).alias("_d"),
        F.min(F.when(failed, month)).alias("_first"),
        F.max(F.when(failed, month)).alias("_last"),
    )
    history = per_pkg.groupBy("buyer_account_id", "market_code").agg(
        F.count_if("_f").alias("failed_packages"),
        F.count_if("_t").alias("tail_failed_packages"),
        F.count_if("_d").alias("delivered_packages"),
        F.min("_first").alias("first_failure_month"),
        F.max("_last").alias("last_failure_month"),
        F.count_if("_e").alias("early_failed_packages"),
    )
    as_text = lambda c: F.when(F.col(c).isNotNull(), F.format_string("%04d-%02d", F.floor(F.col(c) / 100), F.col(c) % 100))
    return history.withColumns({c: as_text(c) for c in ("first_failure_month", "last_failure_month")})


def buyer_failure_history(lagged_rows: DataFrame) -> DataFrame:
    """Per buyer and market: failed, tail-failed and delivered packages and the
    first and last month with a failure."""
    return _failure_history(lagged_rows).drop("early_failed_packages")


def top_failing_buyers(history: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` buyers with the most failed packages per market (ties by buyer id)."""
    ranked = top_k(
        history.where(F.col("failed_packages") > 0),
        ["market_code"],
        [F.desc("failed_packages"), F.asc("buyer_account_id")],
        k,
        slice_on=["buyer_account_id"],
    )
    return ranked.select(
        "market_code", F.col("rank").cast("int"), "buyer_account_id", "failed_packages", "tail_failed_packages"
    )


def late_only_buyers(lagged_rows: DataFrame) -> DataFrame:
    """Buyers, per market, whose every failed row with a valid lag is in the 8+ day tail."""
    rows = lagged_rows.where((F.col("outcome") == OUTCOME_FAILED) & F.col("buyer_account_id").isNotNull())
    flags = package_flags(rows, ["buyer_account_id"], {"_early": F.col("bucket") != TAIL_FROM})
    per_buyer = count_flags(
        flags, ["buyer_account_id", "market_code"], {"failed_packages": None, "_early_packages": "_early"}
    )
    return per_buyer.where(F.col("_early_packages") == 0).select(
        "buyer_account_id", "market_code", "failed_packages"
    )


def cod_block_candidates(block_list: DataFrame, late_only: DataFrame) -> DataFrame:
    """Block-list pairs (buyer, market) left after removing late-only buyers,
    with the number of listing rules and the first listing time."""
    pairs = block_list.groupBy("buyer_account_id", "market_code").agg(
        F.count_distinct("rule_code").alias("rules"), F.min("listed_at").alias("first_listed_at")
    )
    return pairs.join(late_only, ["buyer_account_id", "market_code"], "left_anti").select(
        "buyer_account_id", "market_code", "rules", "first_listed_at"
    )


def block_list_coverage(block_list: DataFrame, lagged_rows: DataFrame, by=()) -> DataFrame:
    """Per market (and any extra block-list columns in ``by``): listed buyers,
    those with failures, those whose failures were all late, and those not
    seen in the extract at all."""
    pairs = (
        block_list.where(F.col("market_code").isNotNull())
        .select("buyer_account_id", "market_code", *by)
        .distinct()
    )
    failed = F.col("failed_packages") > 0
    h = _failure_history(lagged_rows).select(
        "buyer_account_id",
        "market_code",
        F.lit(True).alias("_seen"),
        failed.alias("_failed"),
        (failed & (F.col("early_failed_packages") == 0)).alias("_late"),
    )
    joined = pairs.join(h, ["buyer_account_id", "market_code"], "left")
    return joined.groupBy("market_code", *by).agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.coalesce("_failed", F.lit(False))).alias("with_failures"),
        F.count_if(F.coalesce("_late", F.lit(False))).alias("late_only"),
        F.count_if(F.col("_seen").isNull()).alias("unseen"),
    )


def block_rule_review(block_list: DataFrame, lagged_rows: DataFrame) -> DataFrame:
    """Per market and block rule: coverage counts and the share of listed
    buyers with failures whose failures were all late deliveries.

    A rule with a high late-only share blocks buyers for what logistics did,
    so it is the first to revisit.  A buyer listed under several rules counts
    under each.
    """
    coverage = block_list_coverage(block_list, lagged_rows, by=("rule_code",))
    return coverage.withColumn("late_only_pct", safe_pct("late_only", "with_failures"))


def delivery_kpi(lagged_rows: DataFrame, days: int = 3) -> DataFrame:
    """Per cell: share of packages delivered within ``days`` of pickup, and the
    failure ratio of packages up to versus after that day."""
    early = F.col("lag_days") <= days
    failed = F.col("outcome") == OUTCOME_FAILED
    flags = package_flags(
        lagged_rows,
        ["month"],
        {
            "_sd_early": early & (F.col("outcome") == OUTCOME_DELIVERED),
            "_early": early,
            "_fd_early": early & failed,
            "_late": ~early,
            "_fd_late": ~early & failed,
        },
    )
    counts = count_flags(
        flags,
        ["month", "market_code"],
        {
            "_n": None,
            "_n_sd_early": "_sd_early",
            "_n_early": "_early",
            "_n_fd_early": "_fd_early",
            "_n_late": "_late",
            "_n_fd_late": "_fd_late",
        },
    )
    return counts.select(
        "month",
        "market_code",
        safe_pct("_n_sd_early", "_n").alias("within_kpi_pct"),
        safe_pct("_n_fd_early", "_n_early").alias("early_fd_ratio_pct"),
        safe_pct("_n_fd_late", "_n_late").alias("late_fd_ratio_pct"),
    )
