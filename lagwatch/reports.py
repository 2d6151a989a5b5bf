"""Runnable reports: each function takes a Spark session and the folder that
holds the input tables and returns the report as a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
``lagwatch.plans`` and works on DataFrames, so it can equally be fed from
catalog tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwatch.config import DEFAULT_SCOPE, Scope
from lagwatch.plans import (
    approximate,
    breakdowns,
    capacity,
    causes,
    diagnostics,
    distributions,
    extract,
    interventions,
    jobs,
    market_repair,
    models,
    outcomes,
    outlook,
    quality,
    stage_paths,
)
from lagwatch.sources import load_tables
from lagwatch.sources.tables import table_path
from lagwatch.streaming import daily_index, feed_reports, overdue
from lagwatch.streaming.feed import FeedTables, feed_location
from lagwatch.workdir import job_folder


def _base(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = load_tables(spark, root)
    return extract.base_extraction(t.fulfillment, t.logistics, scope)


def base_extraction(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Joined extract of scoped finished packages with resolved stage times, stored by month for later analyses."""
    t = load_tables(spark, root)
    folder = job_folder(spark, "base_extraction", root, repr(scope))
    return jobs.write_run(extract.base_extraction(t.fulfillment, t.logistics, scope), folder, "month")


def _lagged(
    spark: SparkSession,
    root: str,
    fulfillment_cols: tuple[str, ...] = (),
    logistics_cols: tuple[str, ...] = (),
    anchor: str = "tts_time",
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Distinct per-package lag rows carrying only the columns a report reads.

    Counting reports use this instead of the row-level extract: both sides are
    reduced to distinct values before the package join, so repeated rows of a
    key are never paired with each other (see ``extract.package_lags``).
    """
    t = load_tables(spark, root)
    return extract.package_lags(
        t.fulfillment,
        t.logistics,
        scope,
        anchor=anchor,
        fulfillment_cols=fulfillment_cols,
        logistics_cols={c: F.col(c) for c in logistics_cols},
    )


def _with_outcome_time(
    spark: SparkSession, root: str, fulfillment_cols: tuple[str, ...] = (), scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Lag rows that also carry the outcome's own end time (as ``fd_time`` or
    ``delivered_time``, whichever the outcome reads)."""
    t = load_tables(spark, root)
    end = F.col("outcome_time")
    return extract.package_lags(
        t.fulfillment,
        t.logistics,
        scope,
        fulfillment_cols=fulfillment_cols,
        logistics_cols={"fd_time": end, "delivered_time": end},
    )


def rts_lag_distribution(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Packages and share per month, market, outcome and bucket from ready-to-ship."""
    return distributions.lag_distribution_of(_lagged(spark, root, anchor="rts_time", scope=scope))


def tts_lag_distribution(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Packages and share per month, market, outcome and bucket from pickup."""
    return distributions.lag_distribution_of(_lagged(spark, root, scope=scope))


def fd_concentration_summary(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failure ratio and outcome concentrations per month, market and pickup-lag bucket."""
    return distributions.fd_concentration_of(_lagged(spark, root, scope=scope))


def rts_fd_concentration_summary(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The concentration summary measured from ready-to-ship."""
    return distributions.fd_concentration_of(_lagged(spark, root, anchor="rts_time", scope=scope))


def _tables(spark: SparkSession, root: str):
    return load_tables(spark, root)


def _summary(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return distributions.fd_concentration_of(_lagged(spark, root, scope=scope), ordered=False)


def _monthly(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return diagnostics.monthly_fd_overview(_lagged(spark, root, scope=scope))


def _open(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    t = _tables(spark, root)
    return extract.open_packages(t.fulfillment, t.logistics, scope)


# Diagnostics of the analysis findings.


def fd_ratio_trend(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Does the failure ratio rise with transit days, and do the two latest buckets lead?"""
    return diagnostics.fd_ratio_trend(_summary(spark, root, scope=scope))


def peak_separation(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Buckets where successes and failures peak, and the gap between them."""
    return diagnostics.peak_separation(_summary(spark, root, scope=scope))


def healthy_window_share(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Share of successes in the 2-3 day window and success rates inside versus outside it."""
    return diagnostics.healthy_window_share(_summary(spark, root, scope=scope))


def monthly_fd_overview(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failures, failure ratio and tail share of failures per month and market."""
    return _monthly(spark, root, scope=scope)


def structural_backlog(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Which market persistently carries the highest tail share of failures."""
    return diagnostics.structural_backlog(_monthly(spark, root, scope=scope))


def tail_spike(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Month-over-month jumps in each market's tail share of failures."""
    return diagnostics.tail_spike(_monthly(spark, root, scope=scope))


def masked_tail(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Markets whose failure ratio improves while the tail share stays flat."""
    return diagnostics.masked_tail(_monthly(spark, root, scope=scope))


def bucket_spike(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Day buckets whose failure ratio spikes against both neighbours."""
    return diagnostics.bucket_spike(_summary(spark, root, scope=scope))


def ramp_up_month(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Markets whose first month is an unrepresentative ramp-up."""
    return diagnostics.ramp_up_month(_monthly(spark, root, scope=scope))


def baseline_risk_curve(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failure ratio and concentrations per market and bucket over the baseline months."""
    return diagnostics.baseline_risk_curve(_lagged(spark, root, scope=scope))


def stage_elapsed_time(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Elapsed seconds and days between journey stages per extract row."""
    return diagnostics.stage_elapsed_time(_base(spark, root, scope=scope))


def monotone_fd_curve(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Closest non-decreasing failure-ratio curve per market over the baseline."""
    return breakdowns.monotone_fd_curve(diagnostics.baseline_risk_curve(_lagged(spark, root, scope=scope)))


def fd_ratio_confidence_interval(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Wilson score interval of every bucket's failure ratio."""
    return breakdowns.fd_ratio_confidence_interval(_summary(spark, root, scope=scope))


def tail_share_changepoint(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Week where each market's weekly tail share best splits into two levels."""
    return breakdowns.tail_share_changepoint(interventions.weekly_tail_monitor(_with_outcome_time(spark, root, scope=scope)))


def findings_recheck(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Whether each of the seven findings of the analysis still holds, per market."""
    return outlook.findings_recheck(_summary(spark, root, scope=scope), _monthly(spark, root, scope=scope))


def fd_ratio_change_drivers(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Monthly change of the failure ratio, split into slower delivery and more failures at equal age."""
    return outlook.fd_ratio_change_drivers(_summary(spark, root, scope=scope))


def cohort_failure_projection(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failure ratio per month and market once today's open packages have ended, too."""
    t = _tables(spark, root)
    return outlook.cohort_failure_projection(t.fulfillment, t.logistics, scope)


def outcome_chances_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a package still open after a number of days since ready-to-ship or pickup fails."""
    return outcomes.outcome_chances_by_age(_tables(spark, root).logistics)


def stage_path_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Chance of each ending for packages at each stage, and the stage after which they are lost."""
    t = _tables(spark, root)
    return stage_paths.stage_path_outcomes(t.fulfillment, t.logistics)


def late_failure_attribution(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Whether late packages fail because they are late or because of who ordered them."""
    columns = ("buyer_account_id", "payment_method_type", "buyer_risk_segment")
    return causes.late_failure_attribution(_lagged(spark, root, columns, scope=scope))


def spike_segment_search(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE, day: int = 6) -> DataFrame:
    """Segments behind the failure spike on one day after pickup, tested against chance."""
    columns = ("category_level2_name", "payment_method_type", "buyer_risk_segment")
    return causes.spike_segment_search(_lagged(spark, root, columns, scope=scope), day)


SPRING_TO_SUMMER = Scope(start=dt.date(2026, 4, 1), end=dt.date(2026, 8, 1))
COMPARED_SCOPES = {"published": SPRING_TO_SUMMER, "any_sla": replace(SPRING_TO_SUMMER, sla_flag=None)}


def scoped_lag_report(spark: SparkSession, root: str, scopes: Mapping[str, Scope] = COMPARED_SCOPES) -> DataFrame:
    """The concentration summary for several named scopes side by side."""
    t = _tables(spark, root)
    return outlook.scoped_lag_report(t.fulfillment, t.logistics, scopes)


# Work lists and buyer rules.


def trigger_workload_replay(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """How many packages each proposed trigger would have listed on every past day."""
    t = _tables(spark, root)
    return outlook.trigger_workload_replay(t.fulfillment, t.logistics, scope)


def contact_capacity_replay(
    spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE, capacities: Sequence[int] = (1, 10, 100, 1000)
) -> DataFrame:
    """Which packages of the contact list would have been reached in time with so many contacts a day."""
    t = _tables(spark, root)
    contact = [trigger for trigger in outlook.TRIGGERS if trigger.name == "contact"]
    return capacity.contact_capacity_replay(outlook.listed_packages(t.fulfillment, t.logistics, scope, contact), capacities)


def tail_early_warning(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Daily alarm per market once late failures have become more common."""
    return outcomes.tail_early_warning(outcomes.daily_failures(_with_outcome_time(spark, root, scope=scope)))


def aged_cod_contacts(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Open cash-on-delivery packages a week or more past pickup, for buyer contact."""
    return interventions.aged_cod_contacts(_open(spark, root, scope=scope))


def intervention_queue(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Open packages three days or more past pickup, for operational intervention."""
    return interventions.intervention_queue(_open(spark, root, scope=scope))


def open_backlog_age(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Open packages per market by days since pickup."""
    return interventions.open_backlog_age(_open(spark, root, scope=scope))


def lag_day_drilldown(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failures at exactly six days after pickup, by carrier backlog age and on-time flag."""
    return interventions.lag_day_drilldown(
        _lagged(spark, root, logistics_cols=("backlog_aging_days_from_handover", "is_tts_on_time"), scope=scope)
    )


def weekly_tail_monitor(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Weekly tail share of failures per market with an escalation flag."""
    return interventions.weekly_tail_monitor(_with_outcome_time(spark, root, scope=scope))


def late_only_buyers(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Buyers whose failures all followed late delivery."""
    return interventions.late_only_buyers(_lagged(spark, root, ("buyer_account_id",), scope=scope))


def cod_block_candidates(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Block-list candidates after removing late-only buyers."""
    t = _tables(spark, root)
    late = interventions.late_only_buyers(_lagged(spark, root, ("buyer_account_id",), scope=scope))
    return interventions.cod_block_candidates(t.block_list, late)


def delivery_kpi(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Share delivered within three days of pickup and early versus late failure ratios."""
    return interventions.delivery_kpi(_lagged(spark, root, scope=scope))


def buyer_failure_history(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failed, tail-failed and delivered packages per buyer and market."""
    return interventions.buyer_failure_history(_lagged(spark, root, ("buyer_account_id",), scope=scope))


def top_failing_buyers(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The twenty buyers with the most failed packages in each market."""
    return interventions.top_failing_buyers(interventions.buyer_failure_history(_lagged(spark, root, ("buyer_account_id",), scope=scope)))


def block_list_coverage(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """How many block-listed buyers have failures, late-only failures or no history."""
    t = _tables(spark, root)
    return interventions.block_list_coverage(t.block_list, _lagged(spark, root, ("buyer_account_id",), scope=scope))


def block_rule_review(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per market and block rule, coverage counts and the share of failing listed buyers who only failed late."""
    t = _tables(spark, root)
    return interventions.block_rule_review(t.block_list, _lagged(spark, root, ("buyer_account_id",), scope=scope))


# Breakdowns and scope summaries.


def fd_concentration_by_payment(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failure ratio and concentration per payment type and bucket."""
    return breakdowns.fd_concentration_by_payment(_lagged(spark, root, ("payment_method_type",), scope=scope))


def fd_ratio_by_risk_segment(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failure ratio per buyer risk segment and bucket."""
    return breakdowns.fd_ratio_by_risk_segment(_lagged(spark, root, ("buyer_risk_segment",), scope=scope))


def category_fd_ratio(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failures, tail failures and failure ratio per market and product category."""
    return breakdowns.category_fd_ratio(_lagged(spark, root, ("category_level2_name",), scope=scope))


def top_tail_categories(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Per market, the five categories with the highest tail share of failures."""
    return breakdowns.top_tail_categories(breakdowns.category_fd_ratio(_lagged(spark, root, ("category_level2_name",), scope=scope)))


def fd_concentration_rollup(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failure counts and ratio per bucket by month and market, by month, and overall."""
    return breakdowns.fd_concentration_rollup(_lagged(spark, root, scope=scope))


def pickup_delay_distribution(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Days from ready-to-ship to carrier pickup per month, market and bucket."""
    return breakdowns.pickup_delay_distribution(_base(spark, root, scope=scope))


def backlog_age_fd_ratio(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failure ratio and tail share per market and carrier backlog age."""
    return breakdowns.backlog_age_fd_ratio(
        _lagged(spark, root, logistics_cols=("backlog_aging_days_from_handover",), scope=scope)
    )


def fd_ratio_by_pickup_wait(spark: SparkSession, root: str) -> DataFrame:
    """Failure ratio and tail share per market and wait from ready-to-ship to pickup."""
    t = load_tables(spark, root)
    rows = extract.package_lags(
        t.fulfillment, t.logistics, logistics_cols={"pickup_wait": breakdowns.pickup_wait_expression()}
    )
    return breakdowns.fd_ratio_by_pickup_wait(rows)


def handover_timing_fd_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Failure ratio and tail share per market and carrier handover timing."""
    t = load_tables(spark, root)
    rows = extract.package_lags(
        t.fulfillment, t.logistics, logistics_cols={"handover_timing": breakdowns.handover_timing_expression()}
    )
    return breakdowns.handover_timing_fd_ratio(rows)


def fd_ratio_by_seller_prep(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failure ratio and tail share per market and seller preparation days."""
    return breakdowns.fd_ratio_by_seller_prep(_lagged(spark, root, fulfillment_cols=("order_to_rts_days",), scope=scope))


def on_time_flag_outcomes(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failure ratio by the logistics on-time flags."""
    return breakdowns.on_time_flag_outcomes(_base(spark, root, scope=scope))


def payment_fd_overview(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failures, failure ratio and tail share per month, market and payment type."""
    return breakdowns.payment_fd_overview(_lagged(spark, root, ("payment_method_type",), scope=scope))


def tail_share_by_pickup_weekday(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failures and tail share per market and weekday of pickup."""
    return breakdowns.tail_share_by_pickup_weekday(_lagged(spark, root, logistics_cols=("tts_time",), scope=scope))


def lag_percentiles(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Median and 90th percentile of pickup-to-outcome days."""
    return breakdowns.lag_percentiles(_lagged(spark, root, scope=scope))


def conflicting_outcome_packages(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Packages of the extract with both failed and delivered rows."""
    return breakdowns.conflicting_outcome_packages(_base(spark, root, scope=scope))


def lag_exclusion_audit(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Packages kept by the lag distribution or dropped, with the reason."""
    return breakdowns.lag_exclusion_audit(_base(spark, root, scope=scope))


def sla_compliance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Finished packages per month and market and how many pass the SLA rule."""
    return breakdowns.sla_compliance_summary(_tables(spark, root).fulfillment)


def status_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows and packages per month, market and status in the newest snapshot."""
    return breakdowns.status_mix_by_month(_tables(spark, root).fulfillment)


def split_outcome_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose packages ended differently."""
    return breakdowns.split_outcome_orders(_tables(spark, root).fulfillment)


def cohort_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Packages surviving each step from fulfillment to a valid pickup lag."""
    t = _tables(spark, root)
    return breakdowns.cohort_funnel(t.fulfillment, t.logistics)


# Data checks.


def package_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Key problems between the newest snapshots, per market."""
    t = _tables(spark, root)
    return quality.package_key_audit(t.fulfillment, t.logistics)


def market_code_repair(spark: SparkSession, root: str) -> DataFrame:
    """Logistics packages under a wrong market, and the market that they belong to; writes the repaired snapshot."""
    t = _tables(spark, root)
    return market_repair.repair_logistics_markets(t.fulfillment, t.logistics, job_folder(spark, "market_repair", root)).decisions


def stage_order_violations(spark: SparkSession, root: str) -> DataFrame:
    """Packages whose resolved journey times are out of order, per market."""
    return quality.stage_order_violations(_tables(spark, root).logistics)


def updated_variant_audit(spark: SparkSession, root: str) -> DataFrame:
    """How updated stage times relate to their primary values, per market and stage."""
    return quality.updated_variant_audit(_tables(spark, root).logistics)


def stage_choice_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Packages whose transit-day bucket depends on reading stages at their latest variant."""
    t = _tables(spark, root)
    return quality.stage_choice_sensitivity(t.fulfillment, t.logistics)


def duplicate_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and exact repeats across the four source tables."""
    t = _tables(spark, root)
    return quality.duplicate_row_audit(t.fulfillment, t.logistics, t.tracking, t.block_list)


def snapshot_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots held by each snapshot table."""
    t = _tables(spark, root)
    return quality.snapshot_inventory(t.fulfillment, t.logistics)


def snapshot_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Packages whose statuses changed between the two newest fulfillment snapshots."""
    return quality.snapshot_status_changes(_tables(spark, root).fulfillment)


def handover_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Packages handed to the current carrier more than a day after pickup."""
    return quality.handover_gap_audit(_tables(spark, root).logistics)


def delivery_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of picked-up packages still without an outcome after each day."""
    return quality.delivery_survival_curve(_tables(spark, root).logistics)


def journey_stage_events(spark: SparkSession, root: str) -> DataFrame:
    """The newest logistics snapshot as one row per recorded stage time, written for reuse."""
    return jobs.write_journey_stage_events(spark, root, job_folder(spark, "journey_stage_events", root))


def feed_snapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Packages and stages where the feed and the newest snapshot disagree."""
    t = _tables(spark, root)
    return quality.feed_snapshot_reconciliation(t.tracking, t.logistics)


# Approximate reports.


def approx_distinct_packages(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Approximate distinct packages per month, market and outcome."""
    return approximate.approx_distinct_packages(_base(spark, root, scope=scope))


def approx_lag_quantiles(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Approximate median and 90th percentile of pickup-to-outcome days."""
    return approximate.approx_lag_quantiles(_lagged(spark, root, scope=scope))


def approx_buyer_reach(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Approximate distinct buyers with a failed delivery per month and market."""
    return approximate.approx_buyer_reach(_base(spark, root, scope=scope))


def sampled_fd_ratio(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failure ratio per month and market from a ten percent package sample."""
    return approximate.sampled_fd_ratio(_base(spark, root, scope=scope))


# Scheduled jobs that write tables under the session's checkpoint folder.


def daily_lag_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and store the extract and three lag reports for the newest snapshots."""
    return jobs.daily_lag_report_refresh(spark, root, job_folder(spark, "daily_lag_reports", root))


def snapshot_load_validation(spark: SparkSession, root: str, redo: bool = False) -> DataFrame:
    """Load both snapshot tables, quarantine unusable rows and count what was kept."""
    return jobs.snapshot_load_validation(spark, root, job_folder(spark, "snapshot_load", root), redo)


def package_state_merge(spark: SparkSession, root: str, redo: bool = False) -> DataFrame:
    """Current logistics state per package, folding in only snapshots not applied before."""
    return jobs.package_state_merge(spark, root, job_folder(spark, "package_state", root), redo)


def package_status_history(spark: SparkSession, root: str, redo: bool = False) -> DataFrame:
    """Since when and until when each package had which fulfillment statuses."""
    return jobs.package_status_history(spark, root, job_folder(spark, "package_status_history", root), redo)


def fd_concentration_history(spark: SparkSession, root: str, redo: bool = False) -> DataFrame:
    """Concentration summary of every snapshot present in both tables."""
    return jobs.fd_concentration_history(spark, root, job_folder(spark, "fd_concentration_history", root), redo)


def pinned_snapshot_extract(
    spark: SparkSession, root: str, fulfillment_ds: str = "20260809", logistics_ds: str = "20260809"
) -> DataFrame:
    """The extract rebuilt from pinned snapshot values."""
    return jobs.pinned_snapshot_extract(spark, root, fulfillment_ds, logistics_ds)


# Tracking feed, consumed incrementally with Structured Streaming.


def _feed(spark: SparkSession, root: str) -> FeedTables:
    return FeedTables(spark, *feed_location(spark, table_path(root, "tracking_updates")))


def stream_stage_times(spark: SparkSession, root: str) -> DataFrame:
    """Latest time of each stage per package from the tracking feed."""
    return _feed(spark, root).package_state()


def stream_outcome_lag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Packages per market, outcome stage and pickup-to-outcome bucket from the feed."""
    return feed_reports.outcome_lag_counts(_feed(spark, root).package_state())


def stream_dedup_updates(spark: SparkSession, root: str) -> DataFrame:
    """The tracking feed with each event exactly once."""
    return _feed(spark, root).events()


def stream_late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    """Late and clock-skewed feed events per market and stage."""
    return feed_reports.late_arrival_audit(_feed(spark, root).events())


def stream_hourly_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Feed events per market, stage and hour, leaving out events over a day late."""
    return feed_reports.hourly_stage_counts(_feed(spark, root).events())


def stream_sliding_pickup_volume(spark: SparkSession, root: str) -> DataFrame:
    """Packages picked up per market in 24-hour windows sliding every six hours."""
    return feed_reports.sliding_pickup_volume(_feed(spark, root).events())


def stream_scan_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each package's feed events grouped into sessions split by 30-minute gaps."""
    return feed_reports.scan_sessions(_feed(spark, root).events())


def stream_open_package_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Packages picked up a week or more ago with no outcome event yet."""
    return feed_reports.open_package_alerts(_feed(spark, root).package_state())


def stream_overdue_contacts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per cash-on-delivery package, at the moment it is in transit for seven days without a known outcome."""
    return overdue.overdue_contacts(_feed(spark, root), extract.paid_on_delivery(_tables(spark, root).fulfillment))


def package_counts_any_range(
    spark: SparkSession, root: str, ranges: Sequence[tuple[dt.date, dt.date]] = daily_index.RUNS_OF_MONTHS
) -> DataFrame:
    """Distinct packages per stage and market in each date range, from a stored index of the feed."""
    return daily_index.package_counts(daily_index.updated_index(_feed(spark, root)), ranges)


def stream_unmatched_updates(spark: SparkSession, root: str) -> DataFrame:
    """Feed events whose package is missing from the newest logistics snapshot."""
    return feed_reports.unmatched_updates(_feed(spark, root).events(), _tables(spark, root).logistics)


def stream_daily_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Delivered and failed packages per market and outcome day from the feed."""
    return feed_reports.daily_outcome_counts(_feed(spark, root).package_state())


# Models and forecasts built on the lagged extract.


def _model_rows(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    return _lagged(
        spark,
        root,
        ("payment_method_type", "buyer_risk_segment", "category_level2_name"),
        ("is_rts_on_time", "is_tts_on_time"),
        scope=scope,
    )


def fd_risk_model(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Train the failure-risk model and report train and held-out quality."""
    return models.fd_risk_model(_model_rows(spark, root, scope=scope))


def open_package_fail_scores(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Failure probability of each open package, ranked within its market."""
    t = _tables(spark, root)
    return models.open_package_fail_scores(
        _model_rows(spark, root, scope=scope), t.fulfillment, t.logistics, extract.open_packages(t.fulfillment, t.logistics, scope)
    )


def buyer_failure_segments(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Buyer segments by failure history for block-rule review."""
    return models.buyer_failure_segments(_lagged(spark, root, ("buyer_account_id", "payment_method_type"), scope=scope), _tables(spark, root).block_list)


def tail_share_forecast(spark: SparkSession, root: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Next week's tail share of failures per market."""
    return models.tail_share_forecast(interventions.weekly_tail_monitor(_with_outcome_time(spark, root, scope=scope)))
