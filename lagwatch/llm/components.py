"""Connected components of a graph that lives in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwatch.llm.common import stored


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """Smallest node reachable (``root``) for every ``node`` of the links (``a``, ``b``).

    Alternates two contractions until nothing changes: every node hands its
    larger neighbours to its smallest one, then every node hands its smaller
    neighbours and itself to the smallest.  Links only ever shrink, each round
    starts from a stored table, and no node's neighbours are held in one task:
    the smallest neighbour is an aggregate that is joined back.  Nodes without
    a link are not returned.
    """
    current = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), label)
    before = None
    while True:
        both = _symmetric(current)
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # A node whose smallest neighbour is larger than itself keeps that link through the line above.
        large = large.filter("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
        small = small.union(down.select("a", "least")).distinct()
        current = stored(small, label)
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select("b", "b").distinct()
            )
        before = now
