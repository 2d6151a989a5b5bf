"""Near-duplicate detection with SimHash fingerprints and a Gray-order index.

A fingerprint has 64 bits: bit ``i`` is set when it is set in more than half of
the hashes of the text's word shingles.  Two texts are linked when their
fingerprints differ in at most ``distance`` bits, and documents that are linked
directly or through others form one group.

Equal fingerprints are merged before anything is compared.  Fingerprints within
``distance`` bits agree on at least one of ``distance + 1`` bit blocks, so they
are grouped by block value, and each such run is searched with an index:
members lie in the order of their Gray rank, where neighbours share long bit
patterns; every node keeps the bits that all its members share and its parent
does not, and a search adds up the differences on its way down, leaving out a
whole node as soon as they exceed the limit.

Defined cases: null and empty texts and texts without a word have fingerprint
0 and are linked like any other; a text with fewer words than a shingle is one
shingle; every row is a document of its own, also when it repeats a doc_id or has
none; a group in which no row has a doc_id has a null component_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwatch.llm.common import quoted, stored, whole_runs
from lagwatch.llm.components import connected_components

SEED = 42
BITS = 64
FANOUT = 16


def shingle_hashes(text: str, words_each: int) -> np.ndarray:
    """XXH64 of every run of ``words_each`` words, letters A-Z in lower case, joined by single spaces."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    line = b" ".join(words)
    count = max(1, len(words) - words_each + 1)
    gaps = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 0x20)
    starts = np.concatenate([[0], gaps + 1])[:count].tolist()
    ends = np.concatenate([gaps, [len(line)]])[-count:].tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(line[s:e], SEED) for s, e in zip(starts, ends, strict=True)], dtype=np.uint64)


def fingerprint(text: str | None, words_each: int = 3, at_once: int = 1 << 16) -> int:
    """SimHash of a whole text as an unsigned number."""
    hashes = shingle_hashes(text or "", words_each)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), at_once):
        part = np.unpackbits(hashes[start : start + at_once].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += part.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint_column(words_each: int = 3) -> Column:
    """Fingerprint of ``text`` as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words_each) for t in texts], dtype=np.uint64).view(np.int64))

    return simhash("text").alias("fingerprint")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each 64-bit pattern in the Gray sequence, in which neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayOrderIndex:
    """Hierarchy over fingerprints for searches by number of differing bits."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(gray_rank(values), kind="stable")
        ones, zeros = values[self.order], ~values[self.order]
        levels = [(ones, ones | zeros)]
        while len(ones) > FANOUT:
            starts = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            levels.append((ones, ones | zeros))
        #: From the top down: shared pattern of each node, and the bits that only this node and not its parent settles.
        self.levels = []
        above = np.zeros(1, dtype=np.uint64)
        for depth, (pattern, mask) in enumerate(reversed(levels)):
            parent = above[np.arange(len(mask)) // FANOUT] if depth else np.zeros(len(mask), dtype=np.uint64)
            self.levels.append((pattern, mask & ~parent))
            above = mask

    def search(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (query, member) of all pairs that differ in at most ``distance`` bits."""
        top = len(self.levels[0][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        differ = np.zeros(len(query), dtype=np.int64)
        for depth, (pattern, own_bits) in enumerate(self.levels):
            if depth:
                children = node[:, None] * FANOUT + np.arange(FANOUT)
                there = children < len(pattern)
                query, differ = (np.repeat(x, there.sum(axis=1)) for x in (query, differ))
                node = children[there]
            differ = differ + np.bitwise_count((queries[query] ^ pattern[node]) & own_bits[node])
            near = differ <= distance
            query, node, differ = query[near], node[near], differ[near]
        return query, self.order[node]


def group_run(values: np.ndarray, distance: int, pairs_at_once: int = 1 << 21) -> np.ndarray:
    """For each fingerprint of a run, the position of its group's first member.

    Links are merged as they are found, so a run of many near copies never has
    all its pairs in memory.
    """
    group = np.arange(len(values))
    index = GrayOrderIndex(values)
    step = max(1, pairs_at_once // len(values))
    for start in range(0, len(values), step):
        query, member = index.search(values[start : start + step], distance)
        left, right = group[query + start], group[member]
        while (apart := left != right).any():
            left, right = left[apart], right[apart]
            low, high = np.minimum(left, right), np.maximum(left, right)
            np.minimum.at(group, high, low)
            while (group != (shorter := group[group])).any():
                group = shorter
            left, right = group[left], group[right]
    return group


def links_between(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits; ``distinct`` has (fingerprint)."""
    blocks = distance + 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    keyed = distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in whole_runs(batches, "block", "bits"):
            nodes = rows["fingerprint"].to_numpy()
            values = nodes.view(np.uint64)
            found = []
            for low, high in zip(starts, starts[1:]):
                if high - low > 1:
                    first = group_run(values[low:high], distance)
                    away = np.flatnonzero(first != np.arange(high - low))
                    found.append(np.stack([nodes[low:high][away], nodes[low:high][first[away]]]))
            if found:
                a, b = np.concatenate(found, axis=1)
                yield pd.DataFrame({"a": a, "b": b})

    together = keyed.repartition("block", "bits").sortWithinPartitions("block", "bits")
    return together.mapInPandas(link, "a long, b long")


def grouped_fingerprints(prints: DataFrame, distance: int, *order: str) -> DataFrame:
    """Per ``fingerprint`` the ``root`` of its group and its ``first`` row: the smallest by ``order``, nulls last."""
    place = F.struct(*[part for c in order for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(place).alias("first")), "distinct-fingerprints")
    groups = connected_components(links_between(distinct, distance), "fingerprint-links")
    linked = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return linked.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_groups(docs: DataFrame, words_each: int = 3, distance: int = 2) -> DataFrame:
    """Per document (doc_id) its ``fingerprint`` and ``component_id``, the smallest doc_id of its group."""
    prints = stored(docs.select("doc_id", fingerprint_column(words_each)), "fingerprints")
    grouped = grouped_fingerprints(prints, distance, "doc_id")
    smallest = grouped.groupBy("root").agg(F.min("first")["doc_id"].alias("component_id"))
    groups = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, words_each: int = 3, distance: int = 2) -> DataFrame:
    """Exactly one document of each group of near copies: the one with the smallest doc_id, and of its rows the first."""
    # Stored, because row numbers of an input that is computed again may differ.
    numbered = stored(
        docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"), fingerprint_column(words_each)),
        "numbered-documents",
    )
    prints = numbered.select("fingerprint", F.col("doc.doc_id").alias("doc_id"), "row")
    kept = grouped_fingerprints(prints, distance, "doc_id", "row").groupBy("root").agg(F.min("first")["row"].alias("row"))
    return numbered.join(kept, "row", "left_semi").select([F.col(f"doc.{quoted(c)}").alias(c) for c in docs.columns])
