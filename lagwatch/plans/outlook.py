"""Reports that compare periods, scopes and triggers, and project open months."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagwatch.config import DEFAULT_SCOPE, OUTCOME_FAILED, PACKAGE_KEY, Scope
from lagwatch.functions import bucket_label, classify_outcome, normalized_payment, safe_pct, stage_time
from lagwatch.operators import concentration, market_filter
from lagwatch.operators.filters import date_window_condition, market_condition, sla_condition, terminal_condition
from lagwatch.plans import diagnostics, extract
from lagwatch.plans.distributions import SUMMARY_COLUMNS, bucket_pivot
from lagwatch.sources import latest_snapshot

_KEY = list(PACKAGE_KEY)


def findings_recheck(summary: DataFrame, monthly: DataFrame) -> DataFrame:
    """One verdict per finding (A to G) and market of ``monthly``.

    A finding that speaks of every month fails on a month without a verdict, and
    a market without a row in a finding's report does not show that finding.
    """

    def every_month(report: DataFrame, flag: str) -> DataFrame:
        return report.groupBy("market_code").agg(F.bool_and(F.coalesce(flag, F.lit(False))).alias("shown"))

    trend = diagnostics.fd_ratio_trend(summary).withColumn("both", F.col("monotone") & F.col("top_two_late"))
    shown = {
        "A": every_month(trend, "both"),
        "B": every_month(diagnostics.peak_separation(summary), "separated"),
        "C": diagnostics.structural_backlog(monthly).select("market_code", F.col("structural").alias("shown")),
        "D": diagnostics.tail_spike(monthly).groupBy("market_code").agg(F.bool_or("spike").alias("shown")),
        "E": diagnostics.masked_tail(monthly).select("market_code", F.col("masked").alias("shown")),
        "F": diagnostics.bucket_spike(summary).select("market_code", F.lit(True).alias("shown")),
        "G": diagnostics.ramp_up_month(monthly).select("market_code", F.col("ramp_up").alias("shown")),
    }
    # Every finding starts as not shown in every market.
    verdicts = monthly.select(F.explode(F.array(*map(F.lit, shown))).alias("finding"), "market_code", F.lit(False).alias("shown"))
    for finding, rows in shown.items():
        verdicts = verdicts.unionByName(rows.withColumn("finding", F.lit(finding)))
    return verdicts.groupBy("finding", "market_code").agg(F.bool_or("shown").alias("holds"))


def fd_ratio_change_drivers(summary: DataFrame) -> DataFrame:
    """Each market's change of the failure ratio from the month before, split into
    a shift between buckets (timing) and a change within buckets (failure)."""
    month = Window.partitionBy("market_code", "month")
    following = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    cells = summary.select(
        "market_code",
        "time_lag_bucket",
        (F.col("total_packages") / F.sum("total_packages").over(month)).alias("w"),
        (F.col("fd_packages") / F.col("total_packages")).alias("r"),
        F.array(F.struct("month", F.lit(True).alias("now")), F.struct(following.alias("month"), F.lit(False).alias("now"))).alias("roles"),
    )
    # A month's cells serve twice: as its own and as those before the following month.
    roles = cells.select("market_code", "time_lag_bucket", "w", "r", F.inline("roles"))
    sides = {f"{c}{i}": F.max(F.when(F.col("now") == bool(i), F.col(c))) for c in "wr" for i in (0, 1)}
    both = roles.groupBy("market_code", "month", "time_lag_bucket").agg(*[v.alias(k) for k, v in sides.items()])
    w0, w1 = (F.coalesce(c, F.lit(0.0)) for c in ("w0", "w1"))
    r0, r1 = F.coalesce("r0", "r1"), F.coalesce("r1", "r0")
    out = both.groupBy("market_code", "month").agg(
        F.round(100 * (F.sum(w1 * r1) - F.sum(w0 * r0)), 6).alias("change_pp"),
        F.round(100 * F.sum((w1 - w0) * (r1 + r0) / 2), 6).alias("timing_pp"),
        F.round(100 * F.sum((r1 - r0) * (w1 + w0) / 2), 6).alias("failure_pp"),
        (F.count("w0") * F.count("w1")).alias("_both"),
    )
    return out.where("_both > 0").drop("_both")


def scoped_lag_report(fulfillment: DataFrame, logistics: DataFrame, scopes: Mapping[str, Scope]) -> DataFrame:
    """Failure concentration per named scope, market and bucket, all months of a scope pooled.

    The tables are read and joined once; a fulfillment row carries the names of
    all scopes that it belongs to.
    """
    names = [
        F.when(market_condition(s.markets) & sla_condition(s.sla_flag, s.max_order_to_rts_days) & date_window_condition(s.start, s.end), name)
        for name, s in scopes.items()
    ]
    markets = tuple(sorted({m for s in scopes.values() for m in s.markets}))
    finished = latest_snapshot(fulfillment).where(market_condition(markets) & terminal_condition())
    rows = finished.select(
        *_KEY, classify_outcome("terminal_delivery_status").alias("outcome"), F.explode(F.array_compact(F.array(*names))).alias("scope")
    )
    lags = extract.cohort_lags(rows, ["scope", "outcome"], logistics, replace(DEFAULT_SCOPE, markets=markets))
    cell = ["scope", "market_code"]
    out = concentration(bucket_pivot(lags, [*cell, "bucket"]), by=cell).withColumn("time_lag_bucket", bucket_label("bucket"))
    return out.select("scope", *[c for c in SUMMARY_COLUMNS if c != "month"])


def cohort_failure_projection(fulfillment: DataFrame, logistics: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failure ratio per month and market, now and with the failures to expect among open packages.

    An open package fails with the chance of baseline packages that took at
    least as many days as it has been under way.
    """
    scope = replace(scope, end=None)
    lags = extract.package_lags(fulfillment, logistics, scope)
    finished = bucket_pivot(lags, ["month", "market_code"]).select("month", "market_code", "fd_packages", "total_packages")

    waiting = extract.open_packages(fulfillment, logistics, scope).where("days_since_tts >= 0").join(lags, _KEY, "left_anti")
    cohorts = extract.fulfillment_base(fulfillment, replace(scope, terminal_statuses=scope.open_statuses))
    waiting = waiting.join(cohorts.select(*_KEY, "month").distinct(), _KEY)
    waiting = waiting.groupBy("month", "market_code", F.col("days_since_tts").alias("day")).agg(F.count("*").alias("open"))

    longest = lags.where(F.col("month").between(*scope.baseline_months)).groupBy(*_KEY).agg(
        F.max("lag_days").alias("any"), F.max(F.when(F.col("outcome") == OUTCOME_FAILED, F.col("lag_days"))).alias("failed")
    )
    ends = F.array(
        F.struct(F.col("any").alias("day"), F.lit(1).alias("ended"), F.lit(0).alias("failures")),
        F.struct(F.col("failed").alias("day"), F.lit(0).alias("ended"), F.lit(1).alias("failures")),
    )
    curve = longest.select("market_code", F.inline(ends)).where("day is not null")
    curve = curve.groupBy("market_code", "day").agg(F.sum("ended").alias("ended"), F.sum("failures").alias("failures"))

    # One row per market and day at most (and month, for open packages), so a market's window stays small.
    days = curve.unionByName(waiting, allowMissingColumns=True)
    last = F.max(F.when(F.col("ended") > 0, F.col("day"))).over(Window.partitionBy("market_code"))
    from_day_on = Window.partitionBy("market_code").orderBy(F.desc("at"))
    chance = F.try_divide(F.sum("failures").over(from_day_on), F.sum("ended").over(from_day_on))
    expected = days.withColumn("at", F.least("day", last)).withColumn("chance", chance).where("open is not null")
    expected = expected.groupBy("month", "market_code").agg(
        F.sum("open").alias("open_packages"), F.sum(F.col("open") * F.col("chance")).alias("expected_failures")
    )

    both = finished.join(expected, ["month", "market_code"], "full")
    both = both.withColumn("expected_failures", F.when(F.col("open_packages").isNull(), 0.0).otherwise(F.col("expected_failures")))
    both = both.fillna(0, ["fd_packages", "total_packages", "open_packages"])
    projected = 100 * (F.col("fd_packages") + F.col("expected_failures")) / (F.col("total_packages") + F.col("open_packages"))
    return both.select(
        "month",
        "market_code",
        "fd_packages",
        "total_packages",
        "open_packages",
        "expected_failures",
        safe_pct("fd_packages", "total_packages").alias("fd_ratio_pct"),
        F.round(projected, 2).alias("projected_fd_ratio_pct"),
    )


class Trigger(NamedTuple):
    """Lists packages from ``after_days`` days past pickup on."""

    name: str
    after_days: int
    cod_only: bool


TRIGGERS = (Trigger("contact", 7, True), Trigger("intervene", 3, False))


def listed_packages(
    fulfillment: DataFrame, logistics: DataFrame, scope: Scope = DEFAULT_SCOPE, triggers: Sequence[Trigger] = TRIGGERS
) -> DataFrame:
    """Per trigger and package that it lists: the ``first`` and ``last`` day listed, whether it ``ended`` and ``failed``."""
    paid = market_filter(latest_snapshot(fulfillment), scope.markets).groupBy(*_KEY).agg(
        F.bool_or(F.col("terminal_delivery_status").isin(list(scope.open_statuses))).alias("open"),
        F.bool_or(normalized_payment() == "COD").alias("cod"),
    )
    stages = market_filter(latest_snapshot(logistics), scope.markets).groupBy(*_KEY).agg(
        *[F.max(stage_time(s)).alias(s) for s in ("tts", "fd", "delivered")]
    )
    ended = F.least("fd", "delivered")
    packages = paid.join(stages.where("tts is not null").withColumn("ended", ended), _KEY).where("ended is not null or open")
    listing = F.array(
        *[
            F.struct(F.lit(t.name).alias("trigger"), F.date_add(F.to_date("tts"), t.after_days).alias("first"), F.lit(t.cod_only).alias("cod_only"))
            for t in triggers
        ]
    )
    listed = packages.select(
        *_KEY,
        "cod",
        F.least(F.to_date("ended"), F.lit(scope.as_of)).alias("last"),
        F.col("ended").isNotNull().alias("ended"),
        F.coalesce(F.col("ended") == F.col("fd"), F.lit(False)).alias("failed"),
        F.inline(listing),
    )
    return listed.where("first <= last and (cod or not cod_only)").select("trigger", *_KEY, "first", "last", "ended", "failed")


def trigger_workload_replay(
    fulfillment: DataFrame, logistics: DataFrame, scope: Scope = DEFAULT_SCOPE, triggers: Sequence[Trigger] = TRIGGERS
) -> DataFrame:
    """Per trigger, market and past day: packages listed, newly listed, and newly listed ones that later failed.

    Packages with the same first and last listed day are counted together
    before their days are spelled out.
    """
    listed = listed_packages(fulfillment, logistics, scope, triggers)
    spans = listed.groupBy("trigger", "market_code", "first", "last", "failed").agg(F.count("*").alias("n"))
    each = spans.select("*", F.explode(F.sequence("first", "last")).alias("day"))
    entered = F.col("day") == F.col("first")
    return each.groupBy("trigger", "market_code", "day").agg(
        F.sum("n").alias("listed"),
        F.sum(F.when(entered, F.col("n")).otherwise(0)).alias("entered"),
        F.sum(F.when(entered & F.col("failed"), F.col("n")).otherwise(0)).alias("entered_failed"),
    )
