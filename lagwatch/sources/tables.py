"""Table access and snapshot resolution.

Each snapshot table holds a full copy of its data per ``ds`` value.  Reports
read only the newest copy.  The newest value is resolved inside the plan as a
scalar subquery over the ``ds`` column alone; Spark evaluates it once before
the main scan and pushes ``ds = <value>`` into the Parquet reader, so row
groups and partitions of older snapshots are skipped.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwatch.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def snapshot_condition(df: DataFrame, partition: str = "ds", at: str | None = None) -> Column:
    """Predicate selecting the newest snapshot of ``df`` (or the one named by ``at``)."""
    if at is not None:
        return F.col(partition) == F.lit(at)
    return F.col(partition) == df.select(F.max(partition)).scalar()


def latest_snapshot(df: DataFrame, partition: str = "ds", at: str | None = None) -> DataFrame:
    """Keep the newest snapshot of ``df``, or the one named by ``at``.

    The maximum is taken over the whole table before any other filter, so
    every report built on the same table agrees on which copy is newest.
    """
    return df.where(snapshot_condition(df, partition, at))


class Tables:
    """The four input tables of one data root.

    Each table is bound on first use, so a report touching two tables never
    lists the files of the other two.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def fulfillment(self) -> DataFrame:
        return read_table(self.spark, self.root, "fulfillment_core")

    @cached_property
    def logistics(self) -> DataFrame:
        return read_table(self.spark, self.root, "logistics_detail")

    @cached_property
    def tracking(self) -> DataFrame:
        return read_table(self.spark, self.root, "tracking_updates")

    @cached_property
    def block_list(self) -> DataFrame:
        return read_table(self.spark, self.root, "cod_block_list")


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Bind the input tables under ``root``; nothing is read until an action."""
    return Tables(spark, root)
