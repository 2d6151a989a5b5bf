"""Feed streams resume from their checkpoints without loss or double counting."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from lagwatch.streaming import feed_reports
from lagwatch.streaming.feed import FeedTables
from lagwatch.streaming import feed_reports_sql as q
from tests.compare import assert_matches_sql, spark_rows
from tests.conftest import data_root


def _split_feed(src: str, dest: str, parts: int) -> list[str]:
    """Write the feed as several arrival files, in arrival order."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_restart_with_new_files_equals_one_pass(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _split_feed(os.path.join(folder, "tracking_updates.parquet"), str(staged), 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    feed = FeedTables(spark, str(landing), "part-*.parquet")

    os.link(paths[0], landing / os.path.basename(paths[0]))
    os.link(paths[1], landing / os.path.basename(paths[1]))
    early_alerts = {(r[0], r[1]) for r in feed_reports.open_package_alerts(feed.package_state()).collect()}
    feed.events().count()

    for p in paths[2:]:
        os.link(p, landing / os.path.basename(p))
    # The later files are picked up once; a rerun with nothing new changes nothing.
    assert_matches_sql(feed.package_state(), q.STREAM_STAGE_TIMES_SQL, folder)
    assert_matches_sql(feed.events(), q.STREAM_DEDUP_UPDATES_SQL, folder)
    assert spark_rows(feed.events()) == spark_rows(feed.events())
    final_alerts = feed_reports.open_package_alerts(feed.package_state())
    assert_matches_sql(final_alerts, q.STREAM_OPEN_PACKAGE_ALERTS_SQL, folder)
    assert early_alerts


@pytest.mark.parametrize("name", ["tracking_updates.parquet", "tracking +%41 updates.parquet"])
def test_a_rewritten_file_is_read_again(spark, tmp_path, name):
    source = pq.read_table(os.path.join(data_root(), "odd", "tracking_updates.parquet"))
    path = str(tmp_path / name)
    for part, rows in enumerate((source.num_rows // 3, source.num_rows // 2, source.num_rows)):
        pq.write_table(source.slice(0, rows), path)
        os.utime(path, (1_700_000_000 + part, 1_700_000_000 + part))
        feed = FeedTables(spark, str(tmp_path), "*.parquet")
        ids = set(source.slice(0, rows)["event_id"].to_pylist())
        for _ in range(2):  # unchanged the second time
            assert feed.events().count() == len(ids)
            assert feed.package_state().agg({"events": "sum"}).first()[0] == len(ids)
    assert len([f for f in os.listdir(feed.root) if f.startswith("events_checkpoint")]) == 3
