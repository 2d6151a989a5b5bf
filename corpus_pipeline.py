"""From raw documents to token ids for training, in five stages.

Every stage reads what the one before wrote and works on all of it.  All but the
last return the columns of the documents table, so stages can be run, stored and
inspected on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwatch.llm import bpe
from lagwatch.llm.common import documents, quoted, stored
from lagwatch.llm.language_id import UNDETERMINED, fit, labelled_sample, language_columns
from lagwatch.llm.personal_data import redact_personal_data
from lagwatch.llm.simhash_dedup import keep_one_of_each_group
from lagwatch.llm.source_mixing import mix_sources


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without a letter and fills in the language where none is recorded.

    Without any recorded language there is nothing to learn from, and it stays null.
    """
    found = language_columns(docs, fit(*labelled_sample(docs, rows_per_language=400)))
    written = docs.filter(F.col("text").rlike(r"\p{L}")).select(F.struct("*").alias("doc"), found.alias("found"))
    filled = {"lang": F.coalesce("doc.lang", F.nullif("found.lang_pred", F.lit(UNDETERMINED)))}
    return written.select(*[filled.get(c, F.col(f"doc.{quoted(c)}")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return keep_one_of_each_group(docs, words_each=3, distance=2)


def redact(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data by its kind; the recorded length follows the text."""
    redacted = redact_personal_data(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Thins large sources, repeats small ones and shuffles the result."""
    return mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packed token ids of each document, ready for training."""
    return bpe.encode(docs, bpe.default_vocabulary(), keep=("doc_id", "lang", "source"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact),
    ("source mixing", mix),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder, each one stored before the next begins."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
