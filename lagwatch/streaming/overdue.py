"""Alerts for packages in transit for too long, raised by session windows over the tracking feed.

Time in this stream is the time at which events were received, since an alert
can rest on what was known at its moment only.  News of a pickup opens a wait,
which ends once that pickup is so many hours ago.  News of a later pickup within
the wait prolongs it, and an outcome known by its end makes it last forever.
These are session windows: waits that touch are one, and the first of a package
that comes to an end is its alert.  It is raised when the stream's watermark has
passed that end, whether or not the package is heard of again.  A clock, streamed
beside the feed, moves the watermark on when the feed is silent.

Open waits are part of the stream's checkpointed state.  Each batch writes its
alerts to a folder of its own, without the packages that earlier batches alerted,
and a batch repeated after a stop replaces its folder.  So a restart neither
loses nor repeats an alert.  State stays for every package with a known outcome,
as one row.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwatch.config import PACKAGE_KEY
from lagwatch.sources.schemas import TRACKING_SCHEMA
from lagwatch.streaming.feed import FeedTables, entries_of, feed_stream, run_to_end

_KEY = list(PACKAGE_KEY)
_HOUR = 3_600_000_000
_EPOCH = dt.datetime(1970, 1, 1)
#: Microseconds that no watermark outlives, about 30,000 years.
_FOREVER = 950_000_000_000_000_000
#: Ways that the events of one reference are dealt out on before those without a package are dropped.
_SPREAD = 8

ALERTS = "tracking_reference string, market_code string, tts_time timestamp_ntz, alert_ts timestamp_ntz"


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH), F.col(time))


def _time(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.lit(_EPOCH)).cast("timestamp_ntz")


def overdue_waits(feed: DataFrame, packages: DataFrame, hours: int, lateness: dt.timedelta) -> DataFrame:
    """Streaming waits (package, ``tts_time``, ``alert_ts``) that ended without a known outcome.

    ``packages`` is a table of package keys, each once.  A package picked up
    again after an alert can have further waits.

    A window needs some length and has no part in its end, but a wait can be
    over at once and includes its last moment.  So the stream's time is twice
    the real one: a wait ends at the odd number after its last moment.
    """
    pickup = (F.col("stage") == "TTS") & F.col("event_ts").isNotNull()
    rows = feed.where(pickup | F.col("stage").isin("DELIVERED", "DELIVERY_FAILED")).select(
        *_KEY,
        _micros("received_ts").alias("received"),
        F.when(pickup, _micros("event_ts")).alias("picked_up"),
        # A carrier's test label can hold a large part of all events, and no package matches it.
        F.pmod(F.xxhash64("received_ts", "event_ts"), F.lit(_SPREAD)).alias("way"),
    )
    timed = rows.withColumn("arrived", F.timestamp_micros(2 * F.col("received"))).withWatermark("arrived", f"{2 * lateness.total_seconds()} seconds")
    # The clock's own row moves the watermark and matches no package.
    ways = packages.select(*_KEY, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SPREAD - 1).cast("long"))).alias("way"))
    known = timed.join(ways, [*_KEY, "way"])
    still = F.greatest(F.lit(0), F.col("picked_up") + hours * _HOUR - F.col("received"))
    length = F.when(F.col("picked_up").isNull(), F.lit(_FOREVER)).otherwise(2 * still + 1)
    wait = F.session_window("arrived", F.make_interval(secs=(length / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")))
    waits = known.groupBy(*_KEY, wait.alias("wait")).agg(F.max("picked_up").alias("picked_up"))
    return waits.select(*_KEY, _time(F.col("picked_up")).alias("tts_time"), _time(F.shiftright(F.unix_micros("wait.end"), 1)).alias("alert_ts"))


def write_alerts(waits: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Keep the first wait of each package in a Parquet table with a folder per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = batch.groupBy(*_KEY).agg(F.min_by("tts_time", "alert_ts").alias("tts_time"), F.min("alert_ts").alias("alert_ts"))
        earlier = [n for n, _ in entries_of(spark, table_dir) if n.startswith("batch_id=") and int(n.removeprefix("batch_id=")) < batch_id]
        if earlier:
            alerted = spark.read.schema(ALERTS).parquet(*[os.path.join(table_dir, n) for n in earlier])
            first = first.join(alerted, _KEY, "left_anti")
        first.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch_id={batch_id}"))

    run_to_end(waits.writeStream.outputMode("append").foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))


def set_clock(spark: SparkSession, folder: str, now: dt.datetime) -> None:
    """Tell a stream of ``folder`` that it is ``now``; times before the last one told change nothing."""
    told = spark.read.schema(TRACKING_SCHEMA).parquet(folder).agg(F.max("received_ts")).first()[0] if entries_of(spark, folder) else None
    if told is None or told < now:
        tick = {"tracking_reference": "", "market_code": "", "stage": "TTS", "event_ts": now, "received_ts": now}
        spark.createDataFrame([tick], TRACKING_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def overdue_contacts(
    feed: FeedTables,
    packages: DataFrame,
    as_of: dt.datetime = dt.datetime(2026, 8, 10),
    hours: int = 168,
    lateness: dt.timedelta = dt.timedelta(days=1),
) -> DataFrame:
    """One alert per package that was in transit for ``hours`` without a known outcome at a moment up to ``as_of``.

    Consumes what has arrived in the feed since the last call and returns all
    alerts so far.  An event may be read up to ``lateness`` after later ones;
    with a call, everything received up to its ``as_of`` has to have arrived.
    """
    checkpoint, alerts, clock = feed.paths("overdue_waits_checkpoint", "overdue_wait_alerts", "overdue_waits_clock")
    set_clock(feed.spark, clock, as_of + lateness + dt.timedelta(seconds=1))
    events = feed.stream().unionByName(feed_stream(feed.spark, clock))
    write_alerts(overdue_waits(events, packages, hours, lateness), alerts, checkpoint)
    return feed.spark.read.schema(ALERTS).parquet(alerts).where(F.col("alert_ts") <= F.lit(as_of)).select(*_KEY, "tts_time", "alert_ts")
