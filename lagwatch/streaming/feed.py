"""Incremental consumption of the carrier tracking feed.

Two streaming queries keep durable tables current, each with its own
checkpoint so a restart resumes where it stopped:

* ``events``: every event exactly once.  ``dropDuplicates("event_id")``
  keeps the seen ids in the state store and the file sink commits each
  micro-batch through its metadata log, so a replayed batch never lands twice.
* ``package_state``: per package, the latest time of each stage and the number
  of distinct events, maintained as a streaming aggregation in update mode.
  Each micro-batch's changed rows are written to their own ``batch_id``
  partition of a change log (a replay overwrites the same partition).  The
  package table folds that log: each run reads the previous folded table and
  only the batches after it, so its cost follows the packages and the new
  changes, not the length of the log.

Reports then aggregate these tables in batch, so their results cover the
whole feed regardless of arrival order, lateness or restarts.

A stream knows its files by path and reads each one once.  When a file that was
consumed has been written anew since, the feed is streamed again from the start
into fresh tables with a fresh checkpoint.  The earlier ones stay as they are,
since results that are still being read may come from them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwatch.config import FEED_STAGES, PACKAGE_KEY
from lagwatch.sources.schemas import TRACKING_SCHEMA
from lagwatch.workdir import job_folder

_KEY = list(PACKAGE_KEY)


def feed_stream(
    spark: SparkSession, directory: str, file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The tracking feed as a streaming DataFrame over Parquet files landing in ``directory``."""
    reader = spark.readStream.schema(TRACKING_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def run_to_end(writer) -> None:
    """Process everything available now, then stop (resumable from the checkpoint)."""
    writer.trigger(availableNow=True).start().awaitTermination()


def deduplicate_events(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Append each event once to a Parquet table."""
    writer = (
        stream.dropDuplicates(["event_id"])
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    run_to_end(writer)


def stage_state(stream: DataFrame) -> DataFrame:
    """Streaming per-package aggregate: latest time of each stage and distinct events."""
    events = stream.dropDuplicates(["event_id"])
    return events.groupBy(*_KEY).agg(
        *[F.max(F.when(F.col("stage") == stage, F.col("event_ts"))).alias(col) for col, stage in FEED_STAGES.items()],
        F.count(F.lit(1)).alias("events"),
    )


def upsert_stream(aggregate: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Maintain a keyed table from a streaming aggregate in update mode."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch_id={batch_id}"))

    writer = aggregate.writeStream.outputMode("update").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    run_to_end(writer)


def newest_versions(versions: DataFrame, keys, columns) -> DataFrame:
    """The newest version (highest ``batch_id``) of every key."""
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns])


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def entries_of(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is folder) of a folder's entries, listed through Hadoop; empty when it is absent."""
    hpath, fs = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(hpath)]


def _numbers(entries: list[tuple[str, bool]], prefix: str, folders: bool) -> list[int]:
    """Sorted N of the entries named ``<prefix>N``."""
    found = []
    for name, is_folder in entries:
        tail = name[len(prefix):]
        if is_folder == folders and name.startswith(prefix) and tail.isdigit():
            found.append(int(tail))
    return sorted(found)


def fold_changes(spark: SparkSession, changes_dir: str, table_dir: str, keys, columns) -> str | None:
    """Fold an upserted change log into a keyed table and return the table's folder.

    The table is kept in two slots used in turn.  A slot is complete once its
    write committed (``_SUCCESS``) and it carries an ``_upto_N`` marker naming
    the last batch it includes (no ``=`` in the name, so Parquet readers skip
    it).  A run reads the newest complete slot and the batches after ``N``
    only (named by path, so older partitions are not even listed) and writes
    the other slot; a stop mid-write leaves the newest slot intact, and at
    most two copies of the table exist.
    """
    batches = _numbers(entries_of(spark, changes_dir), "batch_id=", folders=True)
    if not batches:
        return None
    last = batches[-1]
    folded = {}
    for slot in (0, 1):
        entries = entries_of(spark, os.path.join(table_dir, f"slot={slot}"))
        marks = _numbers(entries, "_upto_", folders=False)
        if ("_SUCCESS", False) in entries and marks and marks[-1] <= last:
            folded[slot] = marks[-1]
    current = max(folded, key=folded.get) if folded else None
    if current is not None and folded[current] == last:
        return os.path.join(table_dir, f"slot={current}")
    since = folded[current] if current is not None else -1
    paths = [os.path.join(changes_dir, f"batch_id={b}") for b in batches if b > since]
    versions = spark.read.option("basePath", changes_dir).parquet(*paths).select(*keys, *columns, "batch_id")
    if current is not None:
        prior = spark.read.parquet(os.path.join(table_dir, f"slot={current}"))
        versions = prior.select(*keys, *columns, F.lit(since).alias("batch_id")).unionByName(versions)
    target = os.path.join(table_dir, f"slot={1 - current if current is not None else 0}")
    newest_versions(versions, keys, columns).write.mode("overwrite").parquet(target)
    hmark, fs = _file_system(spark, os.path.join(target, f"_upto_{last}"))
    fs.create(hmark, True).close()
    return target


def feed_location(spark: SparkSession, dataset: str) -> tuple[str, str]:
    """Folder to stream and pattern of its files for a feed stored as one file or as a folder of part files."""
    hpath, fs = _file_system(spark, dataset)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return os.path.dirname(dataset), os.path.basename(dataset)
    return dataset, "*.parquet"


def consumed_files_changed(spark: SparkSession, directory: str, file_pattern: str, checkpoint_dir: str) -> bool:
    """Whether a file that the checkpoint's stream has read was modified since.

    The stream's own log has the path and modification time of every file it
    took, as they were when it took them.  Files that are gone do not count.
    """
    log = os.path.join(checkpoint_dir, "sources", "0")
    if not any(name[:1].isdigit() for name, _ in entries_of(spark, log)):
        return False

    def path(column: str):
        """A path with one slash behind its scheme, since local files are written with one or three."""
        return F.regexp_replace(column, "^([^:/]+):/+", "$1:/").alias("path")

    taken = (
        spark.read.text(log)
        .select(F.from_json("value", "path string, timestamp long").alias("file"))
        .select(path("file.path"), F.col("file.timestamp").alias("taken"))
        .where(F.col("path").isNotNull())
    )
    # Only the listing is used; the files' content is not read.
    present = spark.read.format("binaryFile").option("pathGlobFilter", file_pattern).load(directory)
    present = present.select(path("_metadata.file_path"), F.unix_millis("modificationTime").alias("modified"))
    return not taken.join(present, "path").where(F.col("taken") != F.col("modified")).isEmpty()


class FeedTables:
    """The durable tables kept current from one feed location."""

    def __init__(self, spark: SparkSession, directory: str, file_pattern: str = "*.parquet"):
        self.spark = spark
        self.directory = directory
        self.file_pattern = file_pattern
        self.root = job_folder(spark, "feed", os.path.abspath(directory), file_pattern)

    def paths(self, checkpoint: str, *tables: str) -> list[str]:
        """Folders of a stream's checkpoint and tables, new ones if a consumed file has changed."""
        again = _numbers(entries_of(self.spark, self.root), f"{checkpoint}_", folders=True)
        suffix = f"_{again[-1]}" if again else ""
        if consumed_files_changed(self.spark, self.directory, self.file_pattern, os.path.join(self.root, checkpoint + suffix)):
            suffix = f"_{again[-1] + 1 if again else 1}"
        return [os.path.join(self.root, name + suffix) for name in (checkpoint, *tables)]

    def stream(self) -> DataFrame:
        """The feed as a stream, from its start."""
        return feed_stream(self.spark, self.directory, self.file_pattern)

    def events(self) -> DataFrame:
        """Every feed event exactly once, after consuming what has arrived."""
        checkpoint, events = self.paths("events_checkpoint", "events")
        deduplicate_events(self.stream(), events, checkpoint)
        return self.spark.read.schema(TRACKING_SCHEMA).parquet(events)

    def package_state(self) -> DataFrame:
        """Latest stage times and distinct events per package, after consuming what has arrived.

        The per-batch changes are folded into the package table (one row per
        package) after each run; a stop during the fold is repaired by the next run.
        """
        checkpoint, changes, packages = self.paths("package_checkpoint", "package_changes", "package_table")
        upsert_stream(stage_state(self.stream()), changes, checkpoint)
        columns = [*FEED_STAGES.keys(), "events"]
        table = fold_changes(self.spark, changes, packages, _KEY, columns)
        if table is None:
            schema = stage_state(self.stream()).schema
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(table)
