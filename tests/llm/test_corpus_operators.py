"""Search, deduplication, mixing and the pipeline against brute force over small tables."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lagwatch.llm import bm25_search, repeated_passages, simhash_dedup, source_mixing
from lagwatch.llm.components import connected_components
from tests.llm.conftest import SCHEMA, prose, rows


def _brute_search(texts, query, k):
    counts = [(i, bm25_search.term_counts(t)) for i, t in texts]
    having = Counter(w for _, c in counts for w in c)
    mean = sum(sum(c.values()) for _, c in counts) / len(counts)
    scored = []
    for i, c in counts:
        norm = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
        score = sum(
            n * math.log(1 + (len(counts) - having[w] + 0.5) / (having[w] + 0.5)) * c[w] * 2.2 / (c[w] + norm)
            for w, n in bm25_search.term_counts(query).items()
            if w in c
        )
        if score:
            scored.append((-round(score, 6), i))
    return [i for _, i in sorted(scored)[:k]]


def test_search_returns_the_best_of_all_shards(spark, docs, no_docs):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")  # many small shards
    try:
        found = bm25_search.search(docs.filter("doc_id % 10 = 0"), docs, k=5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    texts = [(r[0], r[1]) for r in rows()]
    for query, text in {r[0]: r[1] for r in rows() if r[0] % 10 == 0}.items():
        best = [r["doc_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query]
        assert best == _brute_search(texts, text, 5)
    assert bm25_search.search(docs, no_docs).count() == 0
    assert bm25_search.search(no_docs, docs).count() == 0


def test_search_in_one_shard_of_many_blocks_keeps_large_and_null_ids(spark):
    rng = random.Random(21)
    words = [f"w{i}" for i in range(400)]
    ids = [None, 2**53 + 1, *range(1500)]
    table = [(i, " ".join(rng.choices(words, [1 / (n + 1) for n in range(400)], k=rng.randint(1, 60)))) for i in ids]
    docs = spark.createDataFrame(table, "doc_id long, text string").coalesce(1)
    found = bm25_search.search(docs.filter("doc_id is null or doc_id > 1490"), docs, k=5).orderBy("rank").collect()
    known = [(bm25_search.NO_ID if i is None else i, text) for i, text in table]
    for query, text in table:
        if query is None or query > 1490:
            best = [bm25_search.NO_ID if r["doc_id"] is None else r["doc_id"] for r in found if r["query_id"] == query]
            assert best == _brute_search(known, text, 5)


def test_index_files_hold_few_shards_however_many_documents_a_task_reads(spark):
    docs = spark.range(0, 6 * bm25_search.SHARD, 1, 1).selectExpr("id as doc_id", "concat('w', id % 7) as text")
    index = bm25_search.build_index(docs)
    files = index.groupBy(F.input_file_name()).agg(F.count("*").alias("shards"), F.sum(F.size("doc_ids")).alias("docs")).collect()
    assert sum(f["docs"] for f in files) == 6 * bm25_search.SHARD
    assert max(f["shards"] for f in files) <= 4


def test_query_rows_with_one_id_are_one_query(spark, docs):
    queries = docs.filter("doc_id in (3, 20)")
    once, twice = (sorted(map(tuple, bm25_search.search(q, docs, k=8).collect())) for q in (queries, queries.union(queries)))
    assert len(once) == 16 and once == twice


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_of_near_copies(docs, no_docs):
    found = {r["doc_id"]: r for r in simhash_dedup.near_duplicate_groups(docs).collect()}
    prints = {r[0]: _plain_fingerprint(r[1]) for r in rows()}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in found.items()} == prints
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {i: r["component_id"] for i, r in found.items()} == group
    kept = {r["doc_id"] for r in simhash_dedup.keep_one_of_each_group(docs).collect()}
    assert kept == set(group.values())
    assert simhash_dedup.near_duplicate_groups(no_docs).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(3)
    one, two, three, four = (prose(rng, "en", 80) for _ in range(4))
    table = [(5, one), (5, one), (None, two), (None, two), (1, three), (7, three), (7, four), (None, one)]
    kept = simhash_dedup.keep_one_of_each_group(spark.createDataFrame(table, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, one), (None, two), (1, three), (7, four)], key=str)


def test_rows_without_an_id_link_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "fingerprint_column", lambda words_each: F.col("text").cast("long").alias("fingerprint"))
    # 12 is within two bits of 0 only, which has no id.
    table = spark.createDataFrame([(None, "0"), (8, "1"), (9, "2"), (4, "12"), (None, "4080")], "doc_id long, text string")
    found = {r["fingerprint"]: r["component_id"] for r in simhash_dedup.near_duplicate_groups(table).collect()}
    assert found == {0: 4, 1: 4, 2: 4, 12: 4, 4080: None}


def test_gray_order_index_finds_every_near_pair():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 30), dtype=np.uint64)
    values = np.unique(np.concatenate([centres, (centres[:, None] ^ flips).ravel()]))
    query, member = simhash_dedup.GrayOrderIndex(values).search(values, 2)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    assert set(zip(query.tolist(), member.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (301, 300), (300, 301)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 300: 300, 301: 300}


def _brute_removal(texts):
    times = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    kept = {}
    for doc, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if times[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept[doc] = bytes(c for c, g in zip(text, gone) if not g)
    return kept


def test_repeated_passages_go_to_the_byte(spark, no_docs):
    rng = random.Random(8)
    passages = [prose(rng, "de", n) for n in (30, 40, 60, 120)]
    pieces = lambda: rng.choice([prose(rng, "en", rng.randint(1, 60)), rng.choice(passages), rng.choice(passages)[rng.randint(0, 60) :]])
    texts = [(i, "".join(pieces() for _ in range(rng.randint(1, 5)))) for i in range(120)]
    texts += [(200, "a" * 500), (201, None), (202, ""), (203, "ab" * 150), (204, texts[3][1]), (205, "x" * 199), (206, "z" * 200), (207, "z" * 200)]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: bytes(r["kept"]) for r in repeated_passages.remove_repeated_passages(table).collect()}
    assert found == _brute_removal([(i, (t or "").encode()) for i, t in texts])
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


@pytest.mark.parametrize(("in_batch", "in_all"), [(3, 4096), (64, 5), (1, 1)])
def test_passages_of_crowded_anchors_are_removed_alike(in_batch, in_all, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD_IN_BATCH", in_batch)
    monkeypatch.setattr(repeated_passages, "CROWD", in_all)
    rng = random.Random(6)
    shared = [prose(rng, "en", n) for n in (45, 60, 150)]
    texts = [prose(rng, "de", rng.randint(1, 20)) + rng.choice(shared)[rng.choice([0, 0, 7]) :] + rng.choice("ab") * 9 for _ in range(90)]
    texts += [texts[0], texts[1], shared[0], "z" * 450]
    assert _remove_in_batches(texts, 31) == _brute_removal(list(enumerate(t.encode() for t in texts)))


def _remove_in_batches(texts, size):
    """The operator's steps on batches in memory, so that a test can lower the limits that tasks see."""
    table = pd.DataFrame({"row": range(len(texts)), "text": texts})
    batches = [table.iloc[i : i + size] for i in range(0, len(table), size)]
    together = lambda parts, *keys: [pd.concat([p for p in parts if len(p)], ignore_index=True).sort_values(list(keys), ignore_index=True)]
    settled = pd.concat(repeated_passages._settle(together(repeated_passages._cut(batches), "anchor", "content")))
    assert (settled["state"] == repeated_passages.WINDOWS).any()
    of_row = {row: part.to_dict("records") for row, part in settled[settled["state"] != repeated_passages.WHOLE].groupby("row")}
    copied = repeated_passages._copy_parts(b.assign(parts=[of_row.get(r) for r in b["row"]]) for b in batches)
    compared = pd.concat(repeated_passages._compare_parts(together(copied, "anchor")))
    ranges = pd.concat([settled[settled["state"] == repeated_passages.WHOLE], compared])
    return {
        row: repeated_passages._without(text, ranges[ranges["row"] == row].to_dict("records"))[0] for row, text in enumerate(texts)
    }


def test_repeated_passages_take_null_and_reused_ids(spark):
    shared = " ".join(map(str, range(100)))
    texts = [(None, "a" + shared), (None, None), (1, shared + "b"), (1, "another text"), (1, None)]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, bytes(r["kept"])) for r in found) == [(0, b""), (0, b"a"), (1, b""), (1, b"another text"), (1, b"b")]


def test_long_documents_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(repeated_passages, "PIECE", 700)
    text = prose(random.Random(9), "en", 900).encode()
    covered = [w for _, _, first, last, _ in repeated_passages.stretches(text) for a, b in zip(first, last) for w in range(a, b + 1)]
    assert covered == list(range(len(text) - 199))


def test_mixing_reaches_the_target_shares(spark, no_docs):
    many = spark.range(20_000).selectExpr("id as doc_id", "case when id % 10 < 7 then 'a' when id % 10 < 9 then 'b' end as source", "id as copies")
    mixed = source_mixing.mix_sources(many, {"a": 1.0, "b": 2.0, None: 1.0}, growth=2.0)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts == pytest.approx({"a": 10_000, "b": 20_000, None: 10_000}, rel=0.05)
    assert mixed.columns == many.columns
    times = mixed.filter("source = 'b'").groupBy("doc_id").count().agg(F.variance("count"), F.count("*")).first()
    assert times[1] == pytest.approx(4000 * (1 - math.exp(-5)), rel=0.02)  # Poisson with mean 5
    assert source_mixing.mix_sources(no_docs).count() == 0


def test_copies_equal_a_plain_inversion(spark):
    mixed = source_mixing.mix_sources(spark.range(500).selectExpr("id as doc_id", "'s' as source"), growth=2.5, seed=23)
    found = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    for doc in range(500):
        number = 42
        for value in (doc.to_bytes(8, "little"), (1).to_bytes(4, "little"), (23).to_bytes(4, "little")):
            number = xxhash.xxh64_intdigest(value, number)
        uniform, copies, below = (number % (1 << 52) + 0.5) / (1 << 52), 0, math.exp(-2.5)
        while below < uniform:
            copies += 1
            below += math.exp(-2.5) * 2.5**copies / math.factorial(copies)
        assert found.get(doc, 0) == copies


@pytest.mark.parametrize("seed", [17, 18, 19, 20])
def test_documents_without_an_id_are_drawn_one_by_one(spark, seed):
    unnamed = spark.range(1000).selectExpr("cast(null as long) as doc_id", "'s' as source", "id as number")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = source_mixing.mix_sources(unnamed, seed=seed).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert 880 < len(mixed) < 1120 and len({r["number"] for r in mixed}) > 500
    assert max(Counter(r["task"] for r in mixed).values()) < 600


def test_a_large_mean_is_drawn_in_parts(spark):
    few = spark.range(300).selectExpr("id as doc_id", "'s' as source")
    counts = source_mixing.mix_sources(few, growth=90.0).groupBy("doc_id").count().agg(F.avg("count"), F.variance("count")).first()
    assert counts[0] == pytest.approx(90, rel=0.03) and counts[1] == pytest.approx(90, rel=0.35)


def test_texts_stay_when_no_language_is_recorded(spark, docs):
    found = corpus_pipeline.identify_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows() if r[0] not in (103, 104, 105, 106))
    assert {r["lang"] for r in found} == {None}


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs, no_docs):
    for table, some in ((docs, True), (no_docs, False)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, "")
            assert table.columns == [f.split()[0].strip("`") for f in SCHEMA.split(", ")], name
            if name in ("language identification", "near-duplicates"):
                seen = {r["doc_id"] for r in table.select("doc_id").collect()}
                assert bool(seen) == some and not seen & {103, 104, 105, 106}
        assert (corpus_pipeline.STAGES[-1][1](spark, table, "").filter("n_tokens > 0").count() > 0) == some
