"""Counts from the daily index against counting the events of each range."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq

from lagwatch import reports
from lagwatch.streaming import daily_index
from lagwatch.streaming import feed_reports_sql as q
from lagwatch.streaming.feed import FeedTables
from tests.compare import assert_matches_sql, spark_rows
from tests.conftest import data_root


def test_runs_of_months_match_reference_sql(spark, dataset):
    assert_matches_sql(reports.package_counts_any_range(spark, dataset), q.PACKAGE_COUNTS_ANY_RANGE_SQL, dataset)


def test_random_ranges_after_each_part_of_the_feed(spark, tmp_path):
    events = pq.read_table(os.path.join(data_root(), "odd", "tracking_updates.parquet")).slice(0, 6000)
    order = list(range(events.num_rows))
    random.Random(1).shuffle(order)  # late events of every day come with every part
    rng = random.Random(5)
    feed = FeedTables(spark, str(tmp_path), "*.parquet")
    for part in range(3):
        pq.write_table(events.take(order[part * 2000 : (part + 1) * 2000]), tmp_path / f"{part}.parquet")
        starts = [dt.date(2025, 11, 20) + dt.timedelta(days=rng.randint(0, 250)) for _ in range(12)]
        ranges = [(day, day + dt.timedelta(days=rng.choice([0, 1, 6, 30, 90]))) for day in starts]
        found = spark_rows(daily_index.package_counts(daily_index.updated_index(feed), [*ranges, ranges[0]]))
        seen = [(e["event_ts"].date(), e["market_code"], e["stage"], e["tracking_reference"]) for e in events.take(order[: (part + 1) * 2000]).to_pylist()]
        expected = set()
        for first, last in ranges:
            inside = {(m, s, r) for day, m, s, r in seen if first <= day <= last}
            expected |= {(first, last, m, s, sum((m, s) == p[:2] for p in inside)) for m, s in {p[:2] for p in inside}}
        assert found == sorted(expected)
    index = spark.read.parquet(feed.paths("index_checkpoint", "index_days")[1])
    assert sorted(r[0] for r in index.select("batch_id").distinct().collect()) == [0, 1, 2]
