"""The package table folds the change log incrementally and survives a stop mid-write."""

from __future__ import annotations

import os

from lagwatch.streaming.feed import FeedTables, fold_changes, newest_versions

KEYS = ["tracking_reference", "market_code"]
COLUMNS = ["picked_up", "events"]
SCHEMA = "tracking_reference string, market_code string, picked_up bigint, events bigint"


def _write_batch(spark, changes, batch_id, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(os.path.join(changes, f"batch_id={batch_id}"))


def _rows(df):
    return sorted(tuple(r) for r in df.select(*KEYS, *COLUMNS).collect())


def _brute_force(spark, changes):
    return _rows(newest_versions(spark.read.parquet(changes), KEYS, COLUMNS))


def test_fold_reads_only_new_batches_and_repairs_a_broken_slot(spark, tmp_path):
    changes, table = str(tmp_path / "changes"), str(tmp_path / "table")
    assert fold_changes(spark, changes, table, KEYS, COLUMNS) is None

    _write_batch(spark, changes, 0, [("A", "M1", 1, 1), ("B", "M1", 2, 1), ("A", "M2", 7, 1)])
    first = fold_changes(spark, changes, table, KEYS, COLUMNS)
    assert first.endswith("slot=0")
    assert _rows(spark.read.parquet(first)) == _brute_force(spark, changes)
    # Nothing new: the folded slot is reused as it is.
    assert fold_changes(spark, changes, table, KEYS, COLUMNS) == first

    # A is updated, C is new, B and the other market's A are untouched.
    _write_batch(spark, changes, 1, [("A", "M1", 5, 2), ("C", "M2", 3, 1)])
    second = fold_changes(spark, changes, table, KEYS, COLUMNS)
    assert second.endswith("slot=1")
    got = _rows(spark.read.parquet(second))
    assert got == _brute_force(spark, changes)
    assert ("A", "M1", 5, 2) in got and ("A", "M2", 7, 1) in got and ("B", "M1", 2, 1) in got

    # A stop while writing slot 0 leaves it committed but unmarked; the next
    # fold starts from slot 1 and replaces slot 0.
    spark.createDataFrame([("Z", "M9", 0, 0)], SCHEMA).write.mode("overwrite").parquet(os.path.join(table, "slot=0"))
    _write_batch(spark, changes, 2, [("B", "M1", 9, 3)])
    third = fold_changes(spark, changes, table, KEYS, COLUMNS)
    assert third.endswith("slot=0")
    got = _rows(spark.read.parquet(third))
    assert got == _brute_force(spark, changes)
    assert ("Z", "M9", 0, 0) not in got and ("B", "M1", 9, 3) in got


def test_package_table_of_a_feed_with_no_files_is_empty(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    feed = FeedTables(spark, str(landing), "part-*.parquet")
    state = feed.package_state()
    assert state.count() == 0
    assert set(KEYS) <= set(state.columns) and "events" in state.columns
