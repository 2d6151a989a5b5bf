"""Runnable corpus jobs: each takes a session and the folder with the tables.

They apply the operators of this package to whole tables with production
settings and turn long outputs (ids, spans, bytes) into counts and digests that
are easy to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwatch.llm import bpe, personal_data, secret_scan
from lagwatch.llm.bm25_search import search
from lagwatch.llm.common import documents
from lagwatch.llm.embedding_dedup import near_copies
from lagwatch.llm.language_id import identify_languages
from lagwatch.llm.quality_classifier import score_quality
from lagwatch.llm.quality_rules import apply_rules
from lagwatch.llm.repeated_passages import remove_repeated_passages
from lagwatch.llm.simhash_dedup import near_duplicate_groups
from lagwatch.llm.source_mixing import mix_sources
from lagwatch.llm.token_alignment import align_tokenizers, default_vocabularies


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches in the corpus for every hundredth document, taken whole as a query."""
    docs = documents(spark, root)
    return search(docs.filter("doc_id % 100 = 0"), docs, k=10)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies that it belongs to."""
    groups = near_duplicate_groups(documents(spark, root), words_each=3, distance=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; a quarter of the labels is held out to measure accuracy."""
    docs = documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, learn_from=docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with large sources thinned and small ones repeated, shuffled globally."""
    return mix_sources(documents(spark, root))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the bytes decoded from them."""
    return bpe.round_trip(documents(spark, root), bpe.default_vocabulary()).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _of_kind(spans: str, field: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s[field] == kind)).cast("long")


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials: counts by shape, digest of the known shapes, and all spans."""
    known = F.filter("spans", lambda s: s["rank"] < secret_scan.KINDS.index("random"))
    return secret_scan.find_secrets(documents(spark, root)).select(
        "doc_id",
        *[_of_kind("spans", "rank", i).alias(f"n_{kind}") for i, kind in enumerate(secret_scan.KINDS[:3])],
        F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
        secret_scan.listed(F.col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data: counts by kind, digest of the pattern matches, and all spans."""
    return personal_data.find_personal_data(documents(spark, root)).select(
        "doc_id",
        *[_of_kind("known", "kind", i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)],
        F.sha2(personal_data.listed(F.col("known")), 256).alias("base_sha256"),
        personal_data.listed(F.sort_array(F.concat("known", "added"))).alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is good, by its text, by its page and combined; kept from one half on."""
    scores = score_quality(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
    return scores.withColumn("kept", F.col("quality") >= 0.5)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of each document, its distance from written language, and whether it is kept."""
    return apply_rules(documents(spark, root))


def unrepeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document occurs elsewhere too, and the digest of what is left without it."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return remove_repeated_passages(documents(spark, root)).select(
        "doc_id",
        "n_bytes",
        length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """How many other vectors each embedding nearly equals, and the group that they form."""
    return near_copies(spark.read.parquet(f"{root}/embeddings.parquet"), threshold=0.95)


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers lie to each other in each document."""
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return align_tokenizers(documents(spark, root), *default_vocabularies()).select(*columns)
