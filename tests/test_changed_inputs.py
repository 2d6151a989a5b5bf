"""Inputs that grow, move or change between runs, and rules at their exact limits.

All rows here are made up for the tests.
"""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lagwatch import reports
from lagwatch.config import DEFAULT_SCOPE
from lagwatch.plans import breakdowns, extract
from lagwatch.sources import load_tables, read_table
from lagwatch.streaming import feed_reports
from lagwatch.streaming.feed import FeedTables, feed_location
from tests.compare import spark_rows

FEED_REPORTS = [n for n in dir(reports) if n.startswith("stream_")]


@pytest.fixture(scope="module")
def feed_as_folder(spark, sf_small, tmp_path_factory):
    """The same tables with the feed stored as a folder of part files."""
    root = str(tmp_path_factory.mktemp("folder-feed"))
    read_table(spark, sf_small, "tracking_updates").repartition(3).write.parquet(f"{root}/tracking_updates.parquet")
    for name in ("fulfillment_core", "logistics_detail"):
        os.symlink(f"{sf_small}/{name}.parquet", f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", FEED_REPORTS)
def test_feed_reports_read_one_file_and_a_folder_alike(spark, sf_small, feed_as_folder, name):
    report = getattr(reports, name)
    expected = spark_rows(report(spark, sf_small))
    assert expected
    assert spark_rows(report(spark, feed_as_folder)) == expected


def test_a_part_file_added_later_adds_only_its_events(spark, sf_small, tmp_path):
    feed = read_table(spark, sf_small, "tracking_updates")
    path = str(tmp_path / "tracking_updates.parquet")
    feed.where("event_id % 2 = 0").write.parquet(path)
    first = FeedTables(spark, *feed_location(spark, path)).events().count()
    feed.where("event_id % 2 = 1 or event_id % 10 = 0").write.mode("append").parquet(path)
    events = FeedTables(spark, *feed_location(spark, path)).events()
    assert first == feed.where("event_id % 2 = 0").select("event_id").distinct().count()
    assert events.count() == feed.select("event_id").distinct().count()


@pytest.fixture
def snapshots(spark, sf_small, tmp_path):
    for name in ("fulfillment_core", "logistics_detail"):
        read_table(spark, sf_small, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def _extra(spark, root, ds, count):
    table = read_table(spark, root, "logistics_detail")
    name = F.concat(F.lit("NEW-"), F.monotonically_increasing_id().cast("string"))
    return table.limit(count).withColumns({"tracking_reference": name, "ds": F.lit(ds)}).select(table.columns)


def test_snapshots_that_grow_are_noticed(spark, snapshots):
    before = {r["ds"]: r for r in reports.snapshot_load_validation(spark, snapshots).where("table_name = 'logistics_detail'").collect()}
    packages = reports.package_state_merge(spark, snapshots).count()
    schema = read_table(spark, snapshots, "logistics_detail").schema
    more = spark.createDataFrame(_extra(spark, snapshots, "20260810", 40).collect(), schema)
    more.write.mode("append").parquet(f"{snapshots}/logistics_detail.parquet")
    after = {r["ds"]: r for r in reports.snapshot_load_validation(spark, snapshots).where("table_name = 'logistics_detail'").collect()}
    assert after["20260810"]["rows_read"] == before["20260810"]["rows_read"] + 40
    assert reports.package_state_merge(spark, snapshots).count() == packages + 40


def test_a_blank_snapshot_value_is_counted_as_rejected(spark, snapshots):
    schema = read_table(spark, snapshots, "logistics_detail").schema
    blank = spark.createDataFrame(_extra(spark, snapshots, "", 5).collect(), schema)
    blank.write.mode("append").parquet(f"{snapshots}/logistics_detail.parquet")
    rows = reports.snapshot_load_validation(spark, snapshots).where("ds = ''").collect()
    assert [(r["rows_read"], r["rows_rejected"], r["rows_kept"]) for r in rows] == [(5, 5, 0)]


@pytest.mark.parametrize("zone", ["Asia/Singapore", "America/New_York"])
def test_the_date_window_does_not_move_with_the_time_zone(spark, dataset, zone):
    t = load_tables(spark, dataset)
    count = extract.base_extraction(t.fulfillment, t.logistics).count()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert extract.base_extraction(t.fulfillment, t.logistics).count() == count
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_the_extract_is_stored_by_month(spark, sf_small):
    first = reports.base_extraction(spark, sf_small).count()
    again = reports.base_extraction(spark, sf_small)
    assert again.count() == first
    folder = os.path.dirname(os.path.dirname(again.inputFiles()[0]))
    month = again.first()["month"]
    assert spark.read.parquet(f"{folder}/month={month}").count() == again.where(F.col("month") == month).count()


def test_reports_take_scope_and_snapshots(spark, dataset):
    one = replace(DEFAULT_SCOPE, markets=("MARKET_2",))
    assert {r["market_code"] for r in reports.monthly_fd_overview(spark, dataset, scope=one).collect()} == {"MARKET_2"}
    later = replace(DEFAULT_SCOPE, as_of=DEFAULT_SCOPE.as_of + dt.timedelta(days=30))
    assert reports.intervention_queue(spark, dataset, scope=later).count() > reports.intervention_queue(spark, dataset).count()
    newest = reports.pinned_snapshot_extract(spark, dataset, "20260810", "20260810")
    assert newest.count() == reports.base_extraction(spark, dataset).count()


@pytest.mark.parametrize(
    ("report", "most"),
    [(reports.fd_concentration_summary, 4), (reports.cohort_funnel, 3), (reports.buyer_failure_history, 3), (reports.block_list_coverage, 5)],
    ids=lambda value: getattr(value, "__name__", str(value)),
)
def test_reports_shuffle_no_more_than_needed(spark, sf_small, report, most):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = report(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") <= most


def test_equal_weeks_split_at_the_earliest(spark):
    weeks = [(f"2026-05-{4 + 7 * i:02}" if i < 4 else f"2026-06-{7 * (i - 4) + 1:02}") for i in range(6)]
    weekly = spark.createDataFrame([("M", w, 1, 3, 33.33) for w in weeks], "market_code string, week string, tail_fd_packages long, fd_packages long, tail_share_pct double")
    row = breakdowns.tail_share_changepoint(weekly.withColumn("week", F.to_date("week"))).first()
    assert str(row["change_week"]) == weeks[2]
    assert row["cost"] >= 0


def test_a_fraction_of_a_second_over_the_limit_is_late(spark):
    event = dt.datetime(2026, 5, 1, 12)
    rows = [(1, "A", "M", "TTS", "primary", event, event + dt.timedelta(hours=6, milliseconds=ms)) for ms in (0, 500)]
    schema = "event_id long, tracking_reference string, market_code string, stage string, variant string, event_ts timestamp_ntz, received_ts timestamp_ntz"
    assert feed_reports.late_arrival_audit(spark.createDataFrame(rows, schema)).first()["late_events"] == 1
    scans = [(i, "A", "M", "TTS", "primary", t, t) for i, t in enumerate([event, event + dt.timedelta(minutes=30, milliseconds=1)])]
    assert feed_reports.scan_sessions(spark.createDataFrame(scans, schema)).count() == 2
