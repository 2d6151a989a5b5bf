"""Reports over the tables the feed streams keep current.

``events`` holds each feed event once; ``state`` holds one row per package
with its latest stage times (see ``lagwatch.streaming.feed``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagwatch.config import PACKAGE_KEY
from lagwatch.functions import bucket_label, bucket_ordinal, day_lag
from lagwatch.sources import latest_snapshot

_KEY = list(PACKAGE_KEY)
_EPOCH = dt.datetime(1970, 1, 1)


def outcome_lag_counts(state: DataFrame) -> DataFrame:
    """Packages per market, outcome stage and pickup-to-outcome day bucket;
    a package with both outcomes counts under each."""
    outcomes = state.select(
        *_KEY,
        "tts_time",
        F.inline(
            F.array(
                F.struct(F.lit("DELIVERED").alias("stage"), F.col("delivered_time").alias("t")),
                F.struct(F.lit("DELIVERY_FAILED").alias("stage"), F.col("fd_time").alias("t")),
            )
        ),
    )
    lagged = outcomes.withColumn("lag_days", day_lag("t", "tts_time")).where(F.col("lag_days") >= 0)
    counts = lagged.groupBy("market_code", "stage", bucket_ordinal("lag_days").alias("bucket")).agg(
        F.count(F.lit(1)).alias("packages")
    )
    return counts.select("market_code", "stage", bucket_label("bucket").alias("time_lag_bucket"), "packages")


def late_arrival_audit(events: DataFrame, late_after_hours: int = 6) -> DataFrame:
    """Per market and stage: events, events received more than the given hours
    after they happened, events stamped after their arrival, and the largest delay."""
    delay = F.timestamp_diff("SECOND", F.col("event_ts"), F.col("received_ts"))
    return events.groupBy("market_code", "stage").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("received_ts") > F.col("event_ts") + F.expr(f"INTERVAL {late_after_hours} HOURS")).alias("late_events"),
        F.count_if(F.col("received_ts") < F.col("event_ts")).alias("skewed_events"),
        F.max(delay).cast("long").alias("max_delay_seconds"),
    )


def hourly_stage_counts(events: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Events and packages per hour of event time, market and stage, leaving out
    events received more than ``lateness_hours`` after their hour closed (counted
    separately as ``dropped_late``)."""
    w = F.window("event_ts", "1 hour")
    e = events.select(*_KEY, "stage", "event_id", "received_ts", w.alias("w"))
    on_time = F.col("received_ts") <= F.col("w.end") + F.expr(f"INTERVAL {lateness_hours} HOURS")
    per_pkg = e.groupBy(F.col("w.start").alias("window_start"), *_KEY, "stage").agg(
        F.count_if(on_time).alias("_on"), F.count_if(~on_time).alias("_late")
    )
    out = per_pkg.groupBy("window_start", "market_code", "stage").agg(
        F.sum("_on").cast("long").alias("events"),
        F.count_if(F.col("_on") > 0).alias("packages"),
        F.sum("_late").cast("long").alias("dropped_late"),
    )
    return out.where(F.col("events") > 0)


def sliding_pickup_volume(events: DataFrame, size_hours: int = 24, slide_hours: int = 6) -> DataFrame:
    """Packages and pickup events per market in sliding windows over pickup time."""
    tts = events.where(F.col("stage") == "TTS")
    w = F.window("event_ts", f"{size_hours} hours", f"{slide_hours} hours")
    per_pkg = tts.groupBy(w.start.alias("window_start"), *_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_pkg.groupBy("window_start", "market_code").agg(
        F.count(F.lit(1)).alias("packages"), F.sum("_n").cast("long").alias("events")
    )


def scan_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each package's events separated by gaps longer than ``gap_minutes``.

    A package's timeline is cut into gap-wide slots, so no task ever holds a
    whole package: the previous event of each event is found within its slot
    or from the slot before (if that slot is empty the gap is necessarily
    longer).  Only the per-slot summaries - bounded by time span, not by event
    volume - are scanned per package to carry a session across slots.
    """
    gap_s = gap_minutes * 60
    e = events.select(
        *_KEY,
        "event_id",
        "stage",
        "event_ts",
        F.floor(F.timestamp_diff("SECOND", F.lit(_EPOCH), F.col("event_ts")) / F.lit(gap_s)).alias("slot"),
    )
    slot_w = Window.partitionBy(*_KEY, "slot").orderBy("event_ts")
    slot_last = e.groupBy(*_KEY, "slot").agg(F.max("event_ts").alias("_slot_last"))
    prev_slot = slot_last.select(*_KEY, (F.col("slot") + 1).alias("slot"), F.col("_slot_last").alias("_prev_slot_last"))
    e = e.join(prev_slot, [*_KEY, "slot"], "left")
    prev = F.coalesce(F.lag("event_ts").over(slot_w), F.col("_prev_slot_last"))
    e = e.withColumn("_prev", prev)
    starts = F.col("_prev").isNull() | (F.col("event_ts") > F.col("_prev") + F.expr(f"INTERVAL {gap_minutes} MINUTES"))
    e = e.withColumn("_start", F.when(starts, F.col("event_ts")))
    running = slot_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = e.withColumn("_start_in_slot", F.max("_start").over(running))
    # Carry the last session start of earlier slots, one summary row per slot.
    summary = e.groupBy(*_KEY, "slot").agg(F.max("_start").alias("_last_start"))
    carry_w = Window.partitionBy(*_KEY).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carried", F.max("_last_start").over(carry_w)).select(*_KEY, "slot", "_carried")
    e = e.join(summary, [*_KEY, "slot"]).withColumn(
        "session_start", F.coalesce(F.col("_start_in_slot"), F.col("_carried"))
    )
    return e.groupBy(*_KEY, "session_start").agg(
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("stage").alias("stages"),
    ).select(*_KEY, "session_start", "session_end", "events", "stages")


def open_package_alerts(state: DataFrame, as_of: dt.date = dt.date(2026, 8, 10), days: int = 7) -> DataFrame:
    """Packages picked up at least ``days`` before ``as_of`` with no outcome event yet."""
    since = day_lag(F.lit(as_of), "tts_time")
    return state.where(
        F.col("tts_time").isNotNull()
        & F.col("delivered_time").isNull()
        & F.col("fd_time").isNull()
        & (since >= days)
    ).select(*_KEY, "tts_time", since.alias("days_since_tts"))


def unmatched_updates(events: DataFrame, logistics: DataFrame) -> DataFrame:
    """Per market and stage, feed events whose package has no row in the newest logistics snapshot.

    Events are first reduced per package and stage (map-side), so a single
    test label holding a large share of the feed is one row by the time the
    anti-join shuffles on the package key.
    """
    keys = latest_snapshot(logistics).select(*_KEY)
    per_pkg = events.groupBy("market_code", "stage", "tracking_reference").agg(F.count(F.lit(1)).alias("_n"))
    unmatched = per_pkg.join(keys, _KEY, "left_anti")
    return unmatched.groupBy("market_code", "stage").agg(
        F.sum("_n").cast("long").alias("unmatched_events"), F.count(F.lit(1)).alias("unmatched_packages")
    )


def daily_outcome_counts(state: DataFrame) -> DataFrame:
    """Failed and delivered packages per market and calendar day of the outcome."""
    days = state.select(
        "market_code",
        F.inline(
            F.array(
                F.struct(F.to_date("fd_time").alias("day"), F.lit(1).alias("_f"), F.lit(0).alias("_d")),
                F.struct(F.to_date("delivered_time").alias("day"), F.lit(0).alias("_f"), F.lit(1).alias("_d")),
            )
        ),
    ).where(F.col("day").isNotNull())
    return days.groupBy("market_code", "day").agg(
        F.sum("_f").cast("long").alias("failed_packages"), F.sum("_d").cast("long").alias("delivered_packages")
    )
