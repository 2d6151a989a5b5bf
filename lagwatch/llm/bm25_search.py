"""Exact top-k search with BM25 over sharded inverted indexes.

Documents are indexed in shards of a few thousand; each shard keeps, by term,
the documents that have it and how often.  Document frequencies and the mean
length are summed over all shards first, so a score does not depend on how the
corpus was cut, and the best results of the shards merge into exactly the best
results of the corpus.

A shard is searched with block-max pruning in the manner of WAND: its documents
lie in blocks, and each common term keeps its highest contribution per block.
The sum of these maxima over a query's terms bounds every score in the block,
and a block is scored only if that bound can beat the query's k-th best so far.
Rare terms are short lists and are added up first, which sets a high bar early.

Queries come in blocks of bounded size, and every block runs against the stored
index.  Defined cases: null and empty texts match nothing and, as queries,
return no row; only documents that share a term with the query are returned;
equal scores are ordered by doc_id; a repeated query term counts each time;
query rows that share a doc_id are one query, in which each term counts as often
as in the row that has it most, so a repeated row changes nothing; a null doc_id
is an id like any other, lower than all.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lagwatch.llm.common import stored

K1, B = 1.2, 0.75
BLOCK = 64
#: A term is common in a shard, and gets block maxima, if at least one in so many documents has it.
COMMON = 32
#: Documents in one shard at most; bounds what a task holds for its common terms.
SHARD = 4096
#: Shards in one file of the index; bounds what a task holds while it writes or reads them.
SHARDS_PER_FILE = 4
QUERIES_AT_ONCE = 256
#: Terms of all queries in one block, repeated terms of different queries included (about 16 bytes each).
TERMS_PER_QUERY_BLOCK = 1_000_000
DECIMALS = 6
#: Stands for a null doc_id inside, since pandas would turn a column with nulls into inexact numbers.
NO_ID = -(1 << 63)

_WORD = re.compile(r"\w+")
INDEX = "doc_ids array<long>, lengths array<int>, terms array<long>, ends array<int>, docs array<int>, times array<int>"


def term_counts(text: str | None) -> Counter:
    """Lower-case words of a whole text with their counts."""
    return Counter(_WORD.findall((text or "").lower()))


def _term_ids(words: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64).view(np.int64)


def _with_whole_ids(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")


def build_index(docs: DataFrame) -> DataFrame:
    """One row per shard: its documents, its terms in order of their hash, and the postings of each term."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[i : i + SHARD] for b in batches for i in range(0, len(b), SHARD)):
            number: dict[str, int] = defaultdict(count().__next__)
            terms, times, sizes, lengths = [], [], [], []
            for text in batch["text"]:
                counts = term_counts(text)
                terms.extend(map(number.__getitem__, counts))
                times.extend(counts.values())
                sizes.append(len(counts))
                lengths.append(sum(counts.values()))
            ids = _term_ids(list(number))
            by_hash = np.argsort(ids)
            place = np.empty_like(by_hash)
            place[by_hash] = np.arange(len(ids))
            term = place[np.array(terms, dtype=np.int64)]
            order = np.argsort(term, kind="stable")
            yield pd.DataFrame(
                {
                    "doc_ids": [batch["doc_id"].to_numpy()],
                    "lengths": [np.array(lengths, dtype=np.int32)],
                    "terms": [ids[by_hash]],
                    "ends": [np.cumsum(np.bincount(term, minlength=len(ids))).astype(np.int32)],
                    "docs": [np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]],
                    "times": [np.array(times, dtype=np.int32)[order]],
                }
            )

    return stored(_with_whole_ids(docs).mapInPandas(index, INDEX), "search-index", SHARDS_PER_FILE)


def query_terms(queries: DataFrame) -> DataFrame:
    """Terms (term, times) of each query (doc_id as query_id), one row for each."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, text in zip(batch["doc_id"], batch["text"], strict=True):
                counts = term_counts(text)
                yield pd.DataFrame({"query_id": query, "term": _term_ids(list(counts)), "times": list(counts.values())})

    found = _with_whole_ids(queries).mapInPandas(split, "query_id long, term long, times int")
    return found.groupBy("query_id", "term").agg(F.max("times").alias("times"))


def weighted_queries(queries: DataFrame, index: DataFrame) -> tuple[DataFrame, float]:
    """Query terms with their weight from corpus-wide document frequencies, and the mean document length."""
    size, length = index.select(F.size("doc_ids"), F.expr("aggregate(lengths, 0L, (sum, n) -> sum + n)")).toDF("n", "length").agg(
        F.sum("n"), F.sum("length")
    ).first()
    terms = stored(query_terms(queries), "query-terms")
    of_shard = F.expr("transform(terms, (t, i) -> struct(t as term, ends[i] - if(i = 0, 0, ends[i - 1]) as n))")
    in_docs = index.select(F.inline(of_shard)).join(terms.select("term").distinct(), "term", "left_semi")
    frequency = in_docs.groupBy("term").agg(F.sum("n").alias("n"))
    rarity = F.log(1 + (F.lit(size or 0) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = terms.join(frequency, "term").select("query_id", "term", (F.col("times") * rarity).alias("weight"))
    return stored(weighted, "weighted-queries"), (length or 0) / max(size or 0, 1)


class Shard:
    """One shard's postings, prepared for the terms that a block of queries has."""

    def __init__(self, row: pd.Series, wanted: np.ndarray, mean_length: float):
        self.doc_ids = np.asarray(row["doc_ids"])
        self.size = len(self.doc_ids)
        terms, ends = np.asarray(row["terms"]), np.asarray(row["ends"], dtype=np.int64)
        #: Place of each wanted term in this shard, or -1.
        self.place = np.searchsorted(terms, wanted)
        self.place[self.place == len(terms)] = 0
        self.place = np.where(terms[self.place] == wanted, self.place, -1) if len(terms) else np.full(len(wanted), -1)
        self.starts, self.ends = np.append(0, ends[:-1]), ends
        self.docs = np.asarray(row["docs"], dtype=np.int64)
        times, lengths = np.asarray(row["times"], dtype=float), np.asarray(row["lengths"], dtype=float)
        norm = K1 * (1 - B + B * lengths / max(mean_length, 1e-9))
        self.parts = times * (K1 + 1) / (times + norm[self.docs])

        listed = self.ends - self.starts
        self.common = np.flatnonzero((self.place >= 0) & (np.where(self.place >= 0, listed[self.place], 0) * COMMON >= self.size))
        blocks = -(-self.size // BLOCK)
        #: Contributions of common terms by document, padded to whole blocks, and their maxima by block.
        self.dense = np.zeros((len(self.common), blocks * BLOCK))
        for i, term in enumerate(self.place[self.common]):
            part = slice(self.starts[term], self.ends[term])
            self.dense[i, self.docs[part]] = self.parts[part]
        self.maxima = self.dense.reshape(len(self.common), blocks, BLOCK).max(axis=2)

    def rare_scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum of the rare terms' contributions by document; ``terms`` are numbers of wanted terms."""
        place = self.place[terms]
        here = place >= 0
        place, weights = place[here], weights[here]
        starts, sizes = self.starts[place], (self.ends - self.starts)[place]
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.docs[at], np.repeat(weights, sizes) * self.parts[at], minlength=self.dense.shape[1])


class Best:
    """The k best documents of each query over all shards seen so far."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores, self.docs = [np.zeros(0)] * queries, [np.zeros(0, dtype=np.int64)] * queries

    def bar(self, query: int) -> float:
        """Score that a further document must reach."""
        return self.scores[query][-1] if len(self.scores[query]) == self.k else 0.0

    def add(self, query: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores = np.round(np.append(self.scores[query], scores), DECIMALS)
        docs = np.append(self.docs[query], docs)
        best = np.lexsort((docs, -scores))[: self.k]
        self.scores[query], self.docs[query] = scores[best], docs[best]


def search_shard(shard: Shard, bounds: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Update ``best`` with a shard.  The terms of query ``i`` lie between ``bounds[i]`` and ``bounds[i + 1]``."""
    column = np.full(len(shard.place), -1)
    column[shard.common] = np.arange(len(shard.common))
    blocks = shard.maxima.shape[1]
    slack = 10.0**-DECIMALS
    for first in range(0, len(bounds) - 1, QUERIES_AT_ONCE):
        last = min(first + QUERIES_AT_ONCE, len(bounds) - 1)
        common = np.zeros((last - first, len(shard.common)))
        scores = np.empty((last - first, blocks * BLOCK))
        bars = np.empty(last - first)
        for i, query in enumerate(range(first, last)):
            own = slice(bounds[query], bounds[query + 1])
            at = column[terms[own]]
            common[i, at[at >= 0]] = weights[own][at >= 0]
            scores[i] = shard.rare_scores(terms[own][at < 0], weights[own][at < 0])
            bars[i] = best.bar(query)
        if scores.shape[1] > best.k:  # common terms only add to the k-th best of the rare ones
            bars = np.maximum(bars, np.partition(scores, -best.k, axis=1)[:, -best.k])
        limit = common @ shard.maxima + scores.reshape(len(scores), blocks, BLOCK).max(axis=2)
        open_ = (limit >= bars[:, None] - slack) & (limit > 0)
        for block in np.flatnonzero(open_.any(axis=0)):
            rows, part = np.flatnonzero(open_[:, block]), slice(block * BLOCK, (block + 1) * BLOCK)
            scores[rows, part] += common[rows] @ shard.dense[:, part]
        scores.reshape(len(scores), blocks, BLOCK)[~open_] = 0
        for i, query in enumerate(range(first, last)):
            own = scores[i, : shard.size]
            bar = max(bars[i], np.partition(own, -best.k)[-best.k] if shard.size > best.k else 0.0)
            found = np.flatnonzero((own >= bar - slack) & (own > 0))
            if len(found):
                best.add(query, own[found], shard.doc_ids[found])


def _search_block(index: DataFrame, block: pd.DataFrame, mean_length: float, k: int) -> DataFrame:
    """Best k per query and task for one block of queries."""
    block = block.sort_values(["query_id", "term"])
    queries, sizes = np.unique(block["query_id"].to_numpy(), return_counts=True)
    wanted, terms = np.unique(block["term"].to_numpy(), return_inverse=True)
    bounds = np.append(0, np.cumsum(sizes))
    shared = index.sparkSession.sparkContext.broadcast((queries, bounds, wanted, terms, block["weight"].to_numpy()))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, bounds, wanted, terms, weights = shared.value
        best = Best(len(queries), k)
        for batch in batches:
            for _, row in batch.iterrows():
                if len(row["doc_ids"]):
                    search_shard(Shard(row, wanted, mean_length), bounds, terms, weights, best)
        yield pd.DataFrame(
            {
                "query_id": np.repeat(queries, [len(s) for s in best.scores]),
                "doc_id": np.concatenate([*best.docs, np.zeros(0, dtype=np.int64)]),
                "score": np.concatenate([*best.scores, np.zeros(0)]),
            }
        )

    return index.mapInPandas(search, "query_id long, doc_id long, score double")


def search(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents (query_id, rank, doc_id, score) for each query (doc_id, text)."""
    index = build_index(docs)
    weighted, mean_length = weighted_queries(queries, index)
    blocks = max(1, -(-weighted.count() // TERMS_PER_QUERY_BLOCK))
    in_block = F.pmod(F.xxhash64("query_id"), F.lit(blocks))
    found = [_search_block(index, weighted.filter(in_block == i).toArrow().to_pandas(), mean_length, k) for i in range(blocks)]
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best_first))
    return ranked.filter(F.col("rank") <= k).select(
        F.nullif("query_id", F.lit(NO_ID)).alias("query_id"), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"
    )
