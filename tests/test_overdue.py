"""Overdue alerts against reference SQL, and over restarts, late news and silence."""

from __future__ import annotations

import datetime as dt
import random

from lagwatch import reports
from lagwatch.sources.schemas import TRACKING_SCHEMA
from lagwatch.streaming import feed_reports_sql as q
from lagwatch.streaming.feed import FeedTables
from lagwatch.streaming.overdue import overdue_contacts, overdue_waits
from tests.compare import assert_matches_sql, spark_rows


def test_alerts_match_reference_sql(spark, dataset):
    assert_matches_sql(reports.stream_overdue_contacts(spark, dataset), q.STREAM_OVERDUE_CONTACTS_SQL, dataset)


def day(n: float) -> dt.datetime:
    return dt.datetime(2026, 7, 1) + dt.timedelta(days=n)


def test_each_package_is_alerted_once_across_restarts(spark, tmp_path):
    """Packages made up for the test; the feed arrives in three parts."""
    feed = str(tmp_path / "feed")
    packages = spark.createDataFrame([(r, "M") for r in "abcdefgh"], "tracking_reference string, market_code string")

    def arrive(*events):
        rows = [(n, ref, "M", stage, "primary", day(happened), day(received)) for n, (ref, stage, happened, received) in enumerate(events)]
        spark.createDataFrame(rows, TRACKING_SCHEMA).coalesce(1).write.mode("append").parquet(feed)

    def alerts(until: float):
        return spark_rows(overdue_contacts(FeedTables(spark, feed, "*.parquet"), packages, day(until), lateness=dt.timedelta(hours=1)))

    def alert(ref: str, picked_up: float, moment: float):
        return (ref, "M", day(picked_up), day(moment))

    arrive(("a", "TTS", 0, 0), ("b", "TTS", 1, 1), ("c", "TTS", 0, 0), ("c", "DELIVERED", 3, 3), ("x", "TTS", 0, 0), ("h", "RTS", 0, 0))
    assert alerts(6) == []
    # "a" is never heard of again; "b" got a later pickup, "d" is known too late to be in time.
    arrive(("b", "TTS", 4, 6.5), ("d", "TTS", -3, 6.5), ("e", "TTS", 0, 6.2), ("e", "DELIVERED", 5, 9))
    first = [alert("a", 0, 7), alert("d", -3, 6.5), alert("e", 0, 7)]
    assert alerts(8) == first
    assert alerts(8) == first  # nothing new
    arrive(("a", "TTS", 8, 8.5), ("e", "TTS", 9, 9), ("g", "DELIVERY_FAILED", 8.1, 9), ("g", "TTS", 1, 9.5), ("f", "TTS", 9, 9), ("f", "TTS", 9, 9))
    assert alerts(30) == sorted([*first, alert("b", 4, 11), alert("f", 9, 16)])
    assert alerts(7.5) == first


def test_waits_need_no_python_step_and_are_exact_to_the_microsecond(spark, tmp_path):
    """Events of made-up packages a few microseconds around the limit, against a search over all moments."""
    rng = random.Random(8)
    tick, limit = dt.timedelta(microseconds=1), dt.timedelta(hours=1)
    rows, expected = [], []
    for n in range(300):
        news = [(rng.choice(["TTS", "TTS", "DELIVERED"]), rng.randint(-3, 8), rng.randint(0, 9)) for _ in range(rng.randint(1, 5))]
        rows += [(len(rows) + i, f"p{n}", "M", stage, "primary", day(0) - limit + at * tick, day(0) + seen * tick) for i, (stage, at, seen) in enumerate(news)]
        for now in range(20):
            picked_up = [at for stage, at, seen in news if stage == "TTS" and seen <= now]
            if picked_up and max(picked_up) <= now and not any(stage != "TTS" and seen <= now for stage, _, seen in news):
                expected.append((f"p{n}", "M", day(0) - limit + max(picked_up) * tick, day(0) + now * tick))
                break
    feed = str(tmp_path / "feed")
    spark.createDataFrame(rows, TRACKING_SCHEMA).write.parquet(feed)
    packages = spark.createDataFrame([(f"p{n}", "M") for n in range(300)], "tracking_reference string, market_code string")
    tables = FeedTables(spark, feed, "*.parquet")
    assert spark_rows(overdue_contacts(tables, packages, day(1), hours=1)) == sorted(expected)
    waits = overdue_waits(tables.stream(), packages, 1, dt.timedelta(days=1))
    assert "Pandas" not in waits._jdf.queryExecution().analyzed().toString()
