"""A daily index of the feed that counts distinct packages over any date range.

Every package gets a number once, in the order of the days on which packages
were first seen.  For each market, stage and day the index holds the packages
with an event as bitmaps over these numbers.  Bitmaps of several days unite
without looking at events again, so the distinct packages of any range are the
bits set in the union of its days.

New events only add to the index: numbers for packages not seen before, and
bitmaps for the days that they fall on, however long ago.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwatch.config import PACKAGE_KEY
from lagwatch.streaming.feed import FeedTables, entries_of, run_to_end

_KEY = list(PACKAGE_KEY)
NUMBERS = "tracking_reference string, market_code string, number bigint, batch_id bigint"
INDEX = "market_code string, stage string, day date, bucket bigint, packages binary, batch_id bigint"

_MONTHS = [dt.date(2026, m, 1) for m in range(1, 9)]
#: Every run of whole months from January to July 2026, as first and last day.
RUNS_OF_MONTHS = tuple(
    (first, after - dt.timedelta(days=1)) for i, first in enumerate(_MONTHS) for after in _MONTHS[i + 1 :]
)


def add_events(events: DataFrame, batch_id: int, numbers_dir: str, index_dir: str) -> None:
    """Add a batch of feed events to the index; adding the same batch again replaces it."""
    spark = events.sparkSession
    seen = events.select(*_KEY, "stage", F.to_date("event_ts").alias("day")).distinct()
    numbers = spark.read.schema(NUMBERS)
    if batch_id == 0:  # an empty batch before the first, so that there is a table to look in
        spark.createDataFrame([], NUMBERS).drop("batch_id").write.mode("overwrite").parquet(os.path.join(numbers_dir, "batch_id=-1"))
    earlier = numbers.parquet(numbers_dir).where(F.col("batch_id") < batch_id)
    new = seen.groupBy(*_KEY).agg(F.min("day").alias("day")).join(earlier, _KEY, "left_anti")
    # Generated ids count up within a partition, and partitions are 2^33 apart.
    last = earlier.agg(F.max("number")).first()[0]
    start = 0 if last is None else ((last >> 33) + 1) << 33
    in_order = new.repartitionByRange("market_code", "day", "tracking_reference").sortWithinPartitions("market_code", "day", "tracking_reference")
    numbered = in_order.select(*_KEY, (F.monotonically_increasing_id() + start).alias("number"))
    numbered.write.mode("overwrite").parquet(os.path.join(numbers_dir, f"batch_id={batch_id}"))

    known = numbers.parquet(numbers_dir).where(F.col("batch_id") <= batch_id)
    placed = seen.join(known, _KEY).select(
        "market_code", "stage", "day", F.bitmap_bucket_number("number").alias("bucket"), F.bitmap_bit_position("number").alias("bit")
    )
    bitmaps = placed.groupBy("market_code", "stage", "day", "bucket").agg(F.bitmap_construct_agg("bit").alias("packages"))
    bitmaps.write.mode("overwrite").parquet(os.path.join(index_dir, f"batch_id={batch_id}"))


def updated_index(feed: FeedTables) -> DataFrame:
    """The stored index, after adding the events that have arrived since the last call."""
    checkpoint, numbers, index = feed.paths("index_checkpoint", "index_numbers", "index_days")
    writer = feed.stream().writeStream.foreachBatch(lambda batch, batch_id: add_events(batch, batch_id, numbers, index))
    run_to_end(writer.option("checkpointLocation", checkpoint))
    if not entries_of(feed.spark, index):
        return feed.spark.createDataFrame([], INDEX)
    return feed.spark.read.schema(INDEX).parquet(index)


def package_counts(index: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Distinct packages per range (first and last day included), market and stage, from the index alone.

    Overlapping ranges share their work: days between two neighbouring borders
    are united once, and each range unites the stretches that it consists of.
    """
    spark = index.sparkSession
    borders = sorted({day for first, last in ranges for day in (first, last + dt.timedelta(days=1))})
    parts = [(first, last, start) for first, last in set(ranges) for start in borders if first <= start <= last]
    stretches = spark.createDataFrame(list(zip(borders, borders[1:], strict=False)), "start date, next date")
    days = stretches.select("start", F.explode(F.sequence("start", F.date_sub("next", 1))).alias("day"))
    by = ["market_code", "stage", "bucket"]
    united = index.join(days, "day").groupBy("start", *by).agg(F.bitmap_or_agg("packages").alias("packages"))
    of_range = united.join(spark.createDataFrame(parts, "first_day date, last_day date, start date"), "start")
    of_range = of_range.groupBy("first_day", "last_day", *by).agg(F.bitmap_count(F.bitmap_or_agg("packages")).alias("n"))
    return of_range.groupBy("first_day", "last_day", "market_code", "stage").agg(F.sum("n").alias("packages"))
