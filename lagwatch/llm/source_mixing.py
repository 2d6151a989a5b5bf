"""Mixing sources to target weights by Poisson replication.

Each source has a target share of the mixed corpus.  The share fixes how often
a document of that source should appear on average; each document then draws
its own number of copies from a Poisson distribution with that mean, by
inverting the distribution at a number hashed from its id and a seed.  The
copies are shuffled globally by another hash.  Everything is DataFrame
expressions, the same seed gives the same corpus on any cluster layout, and no
source is ever gathered in one place.

Defined cases: a null source is a source of its own; documents with the same id
draw the same number of copies; those without an id draw by their place in the
table, each for itself; a source without a target weight is left out
when weights are given; an empty table stays empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwatch.llm.common import stored

#: A larger mean is split into several draws of at most this mean each, whose sum has the same distribution.
MEAN_PER_DRAW = 32.0
#: Counts beyond this have a chance under 1e-16 at the largest mean of a draw.
MOST_PER_DRAW = 100


def _poisson_steps(mean: Column) -> Column:
    """Array with the chance of at most k events, for k from 0 to MOST_PER_DRAW - 1."""
    log_factorials = F.array(*[F.lit(math.lgamma(k + 1)) for k in range(MOST_PER_DRAW)])
    chance = F.transform(log_factorials, lambda logs, k: F.exp(k * F.log(mean) - mean - logs))
    start = F.struct(F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("steps"))
    added = F.aggregate(
        chance,
        start,
        lambda so_far, p: F.struct(
            (so_far["sum"] + p).alias("sum"), F.concat(so_far["steps"], F.array(so_far["sum"] + p)).alias("steps")
        ),
    )
    return added["steps"]


def repetition_rates(
    docs: DataFrame, weights: dict[str | None, float] | None = None, flattening: float = 0.5, growth: float = 1.0
) -> DataFrame:
    """Per source its rows, target share and mean number of copies of each document.

    ``weights`` gives each source's relative weight.  Without it, a source
    weighs its row count to the power ``flattening``: 1 keeps the natural mix, 0
    makes all sources equal.  The mixed corpus has about ``growth`` times as
    many rows as the input.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n_docs"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow("n_docs", F.lit(float(flattening))))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        weighted = counts.join(given, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        weighted = weighted.filter("weight > 0")
    weighted = stored(weighted, "source-weights")
    all_docs = counts.agg(F.sum("n_docs")).first()[0] or 0
    all_weight = weighted.agg(F.sum("weight")).first()[0] or 1.0
    share = F.col("weight") / F.lit(all_weight)
    return weighted.select(
        "source", "n_docs", share.alias("share"), (growth * share * F.lit(all_docs) / F.col("n_docs")).alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    flattening: float = 0.5,
    growth: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """The documents, each repeated by its draw, in a globally shuffled order; columns as given."""
    rates = repetition_rates(docs, weights, flattening, growth)
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / MEAN_PER_DRAW)).cast("int")
    # One row per source, written first so that its true size decides how it is joined.
    steps = stored(
        rates.select(F.col("source").alias("of"), draws.alias("draws"), _poisson_steps(F.col("rate") / draws).alias("steps")),
        "repetition-rates",
    )

    # Hashes skip nulls, so exactly one of the two counts.
    identity = (F.col("doc.doc_id"), F.col("place_in_table"))

    def draw(number: Column) -> Column:
        uniform = (F.pmod(F.xxhash64(*identity, number, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.size(F.filter("steps", lambda step: step < uniform))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda total, i: total + draw(i))
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    rows = docs.select(F.struct("*").alias("doc"), unnamed.alias("place_in_table"))
    counted = rows.join(steps, F.col("doc.source").eqNullSafe(F.col("of"))).select("doc", "place_in_table", copies.alias("copies"))
    each = counted.filter("copies > 0").select("doc", "place_in_table", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    place = F.xxhash64(*identity, "copy", F.lit(seed + 1))
    placed = each.select("doc", place.alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("doc.*")
