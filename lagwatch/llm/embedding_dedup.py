"""Near copies among embeddings: every pair of vectors whose cosine reaches a threshold.

Vectors are turned to the principal axes of the table, so that the first few
dimensions hold as much of their length as possible.  Two vectors are compared
on these leading dimensions first.  What the remaining ones can still add is at
most the product of the vectors' remaining lengths, and the comparison stops as
soon as the cosine cannot reach the threshold any more.  The leading product and
that bound come out of one matrix product for a whole tile of pairs.

The vectors are cut into blocks along the same axes.  Blocks that lie too far
apart are never compared, the others meet in pairs, one task for each pair.  A
task counts links and sends back a spanning forest of them, so dense groups are
never spelled out as pairs, and equal vectors take part as one.

Defined cases: a vector that is null, empty, zero or has a null or non-finite
component links with nothing; shorter vectors count as filled up with zeros;
rows that repeat are rows of their own and link with each other; a row without
an id can link others, and its component is the smallest id there is, or null.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagwatch.llm.common import drawn, stored
from lagwatch.llm.components import connected_components

#: Vectors that the axes and the cuts between blocks are fitted on.  They decide the speed only, never the links.
FITTED_ON = 20_000
#: Vectors in a block: as few as keep all cores busy, and no more than fit in a task twice.
SMALL_BLOCK, LARGE_BLOCK = 1_024, 65_536
#: Rows and columns of a tile.
TILE = (1024, 4096)
#: Leading axes along which blocks are cut and held apart.
CUT_AXES = 12
#: More than single-precision products can be off.
SLACK = 1e-4


def usable(embedding: str = "embedding"):
    """Whether a vector has a direction: some component, all of them finite, and not all zero."""
    return F.expr(
        f"coalesce(forall({embedding}, x -> x is not null and abs(x) < double('Infinity')) and exists({embedding}, x -> x <> 0), false)"
    )


def as_matrix(packed: pd.Series, dims: int, kind: str) -> np.ndarray:
    """Packed vectors as rows of length one in double precision."""
    rows = np.zeros((len(packed), dims))
    for i, vector in enumerate(packed):
        values = np.frombuffer(vector, dtype=kind)
        rows[i, : len(values)] = values
    # Very large and very small components must not overflow when squared.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Directions (columns) in falling order of the length that they hold."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def median_cuts(turned: np.ndarray, depth: int) -> list[np.ndarray]:
    """Per level the cuts that halve the sample again, each level along the next axis."""
    cuts, leaf = [], np.zeros(len(turned), dtype=np.int64)
    for level in range(depth):
        along = turned[:, level % min(CUT_AXES, turned.shape[1])]
        halves = np.array([np.median(along[leaf == i]) if (leaf == i).any() else 0.0 for i in range(1 << level)])
        cuts.append(halves)
        leaf = 2 * leaf + (along > halves[leaf])
    return cuts


def leaves(turned: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    leaf = np.zeros(len(turned), dtype=np.int64)
    for level, halves in enumerate(cuts):
        leaf = 2 * leaf + (turned[:, level % min(CUT_AXES, turned.shape[1])] > halves[leaf])
    return leaf


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of all pairs; ``root`` points from each member to a smaller one of its group."""
    while True:
        one, other = root[a], root[b]
        apart = one != other
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


class Side:
    """One block of vectors, ready for comparison on leading dimensions first."""

    def __init__(self, unit: np.ndarray, axes: np.ndarray):
        self.unit = unit
        self.turned = unit @ axes
        self.first, self.second = max(1, unit.shape[1] // 4), max(1, unit.shape[1] // 2)
        self.left = [np.linalg.norm(self.turned[:, k:], axis=1) for k in (self.first, self.second)]
        # The bound of a pair is one product: leading dimensions, and the remaining lengths as one more dimension.
        self.leading = np.column_stack([self.turned[:, : self.first], self.left[0]]).astype(np.float32)


def linked_in_tile(a: Side, b: Side, rows: slice, columns: slice, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the pairs in a tile whose cosine reaches the threshold."""
    able = a.leading[rows] @ b.leading[columns].T >= threshold - SLACK
    open_pairs = np.count_nonzero(able)
    if open_pairs > able.size // 16:  # a dense group: one more product is cheaper than picking pairs
        i, j = np.nonzero(a.unit[rows] @ b.unit[columns].T >= threshold)
        return i + rows.start, j + columns.start
    i, j = np.nonzero(able)
    i, j = i + rows.start, j + columns.start
    # On to half of the dimensions for the pairs that are still open, then to all.
    reach = np.einsum("ij,ij->i", a.turned[i, : a.second], b.turned[j, : a.second]) + a.left[1][i] * b.left[1][j]
    i, j = i[reach >= threshold - SLACK], j[reach >= threshold - SLACK]
    linked = np.einsum("ij,ij->i", a.unit[i], b.unit[j]) >= threshold
    return i[linked], j[linked]


def compare_blocks(
    a: Side, b: Side | None, copies: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Per vector the rows it links with across two blocks (or within one, if ``b`` is None) and its group.

    ``copies`` says how many rows each vector stands for, those of ``b`` behind those of ``a``.
    """
    other, shift = (a, 0) if b is None else (b, len(a.unit))
    links, root = np.zeros(len(copies), dtype=np.int64), np.arange(len(copies))
    for top in range(0, len(a.unit), TILE[0]):
        rows = slice(top, min(top + TILE[0], len(a.unit)))
        for start in range(top if b is None else 0, len(other.unit), TILE[1]):
            columns = slice(start, min(start + TILE[1], len(other.unit)))
            i, j = linked_in_tile(a, other, rows, columns, threshold)
            if b is None:  # each pair once, none with itself
                i, j = i[i < j], j[i < j]
            j = j + shift
            links += np.bincount(i, copies[j], len(links)).astype(np.int64)
            links += np.bincount(j, copies[i], len(links)).astype(np.int64)
            unite(root, i, j)
    return links, root


def _boxes_apart(boxes: pd.DataFrame, threshold: float) -> list[tuple[int, int]]:
    """Pairs of blocks (and each block with itself) that may hold a link.

    Vectors of length one with cosine c lie sqrt(2 - 2c) apart, so blocks whose
    boxes are further apart along the leading axes hold none.
    """
    low, high = np.array(boxes["low"].tolist()), np.array(boxes["high"].tolist())
    number = boxes["block"].to_numpy()
    pairs = []
    for i in range(len(number)):
        gap = np.maximum(0, np.maximum(low[i:] - high[i], low[i] - high[i:]))
        near = np.flatnonzero((gap**2).sum(axis=1) <= 2 - 2 * threshold + SLACK)
        pairs += [(int(number[i]), int(number[i + j])) for j in near]
    return pairs


def near_copies(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding) its links and its component.

    Returns ``vec_id``, ``n_links`` (other rows with a cosine of at least
    ``threshold``), ``component_id`` (smallest vec_id reachable) and ``kept``
    (whether the row's id is that one).
    """
    spark = vectors.sparkSession
    element = vectors.schema["embedding"].dataType.elementType
    kind = "<f4" if isinstance(element, T.FloatType) else "<f8"

    @F.pandas_udf("binary")
    def pack(embeddings: pd.Series) -> pd.Series:
        return embeddings.map(lambda v: (np.asarray(v, dtype=kind) + 0).tobytes(), na_action="ignore")

    rows = vectors.select("vec_id", F.when(usable(), F.col("embedding")).alias("embedding"))
    rows = stored(rows.select("vec_id", pack("embedding").alias("packed")).withColumn("same", F.sha2("packed", 256)), "vectors")
    distinct = rows.filter("packed is not null").groupBy("same").agg(
        F.first("packed").alias("packed"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least")
    )
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    count, longest = distinct.agg(F.count("*"), F.max(F.length("packed"))).first()
    if not count:
        own = F.col("vec_id").alias("component_id")
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), own, F.col("vec_id").isNotNull().alias("kept"))

    dims = longest // np.dtype(kind).itemsize
    sample = distinct.filter(drawn(1.2 * FITTED_ON / count, "node")).select("packed").limit(FITTED_ON).toPandas()
    unit = as_matrix(sample["packed"], dims, kind) if len(sample) else np.eye(dims)
    axes = principal_axes(unit)
    size = min(max(-(-count // 8), SMALL_BLOCK), LARGE_BLOCK)
    cuts = median_cuts(unit @ axes, min(12, math.ceil(math.log2(max(1.0, count / size)))))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turned = as_matrix(batch["packed"], dims, kind) @ axes
            batch["leaf"] = leaves(turned, cuts)
            batch["at"] = list(turned[:, :CUT_AXES])
            yield batch

    placed = distinct.select("node", "copies", "packed").mapInPandas(
        place, "node long, copies long, packed binary, leaf long, at array<double>"
    )
    placed = stored(placed, "placed-vectors")
    # The sample's cuts need not fit all vectors: a leaf that is too full is dealt out over several blocks.
    full = placed.groupBy("leaf").agg(F.ceil(F.count("*") / F.lit(2.0 * size)).alias("parts"))
    block = F.col("leaf") * F.lit(1 << 32) + F.pmod(F.xxhash64("node"), F.col("parts"))
    placed = placed.join(full, "leaf").withColumn("block", block)
    axis = range(min(CUT_AXES, dims))
    boxes = placed.groupBy("block").agg(
        F.array(*[F.min(F.col("at")[i]) for i in axis]).alias("low"), F.array(*[F.max(F.col("at")[i]) for i in axis]).alias("high")
    )
    # One row for thousands of vectors.
    pairs = _boxes_apart(boxes.toPandas(), threshold)
    meetings = pd.DataFrame(
        [(n, b, side) for n, pair in enumerate(pairs) for side, b in enumerate(dict.fromkeys(pair))], columns=["meeting", "block", "side"]
    )
    met = placed.select("block", "node", "copies", "packed").join(spark.createDataFrame(meetings), "block")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["side", "node"], ignore_index=True)
        one = int((group["side"] == 0).sum())
        a = Side(as_matrix(group["packed"][:one], dims, kind), axes)
        b = Side(as_matrix(group["packed"][one:], dims, kind), axes) if one < len(group) else None
        links, root = compare_blocks(a, b, group["copies"].to_numpy(), threshold)
        node = group["node"].to_numpy()
        found = pd.DataFrame({"node": node, "root": node[root], "links": links})
        return found[links > 0]

    tasks = max(1, min(len(pairs), 100_000))
    found = met.repartition(tasks, "meeting").groupBy("meeting").applyInPandas(compare, "node long, root long, links long")
    found = stored(found, "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), "vector-groups")
    known = distinct.select("same", "node", "copies", "least").join(links, "node", "left").join(groups, "node", "left")
    known = known.withColumn("root", F.coalesce("root", "node"))
    least = known.groupBy("root").agg(F.min("least").alias("component_id"))
    known = known.join(least, "root").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    alone = F.col("packed").isNull()
    component = F.when(alone, F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(known, "same", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
