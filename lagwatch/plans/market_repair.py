"""Logistics packages filed under a wrong market, matched to the market that fulfillment knows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwatch.config import PACKAGE_KEY
from lagwatch.plans.jobs import write_run
from lagwatch.sources import latest_snapshot

_KEY = list(PACKAGE_KEY)


def market_repairs(fulfillment: DataFrame, logistics: DataFrame) -> DataFrame:
    """Per stray package its candidates and what is to be done about it.

    A stray has logistics rows but no fulfillment row.  Candidates are packages
    of the same reference that lack just the logistics rows, unless both sides
    know buyers and none in common.  A stray is ``repaired`` when it has one
    candidate that no other stray could claim, ``ambiguous`` when it has others,
    and ``unknown`` without any.
    """
    sides = [
        latest_snapshot(table).where("market_code is not null").select(*_KEY, "buyer_account_id", F.lit(name).alias("side"))
        for table, name in ((fulfillment, "f"), (logistics, "l"))
    ]
    # One pass over both tables finds the packages that only one of them has; few are left to be matched.
    packages = sides[0].unionByName(sides[1]).groupBy(*_KEY).agg(
        F.min("side").alias("first"), F.max("side").alias("last"), F.collect_set("buyer_account_id").alias("buyers")
    )
    lone = packages.where("first = last")
    strays = lone.where("first = 'l'").select(*_KEY, "buyers")
    free = lone.where("first = 'f'").select("tracking_reference", F.col("market_code").alias("candidate"), F.col("buyers").alias("known"))
    fits = (F.size("buyers") == 0) | (F.size("known") == 0) | F.arrays_overlap("buyers", "known")
    pairs = strays.join(free, "tracking_reference").where(fits).select(*_KEY, "candidate")
    claims = pairs.groupBy("tracking_reference", "candidate").agg(F.count("*").alias("claims"))
    found = pairs.join(claims, ["tracking_reference", "candidate"]).groupBy(*_KEY).agg(
        F.count("*").alias("candidates"), F.max("claims").alias("claims"), F.max("candidate").alias("candidate")
    )
    sure = (F.col("candidates") == 1) & (F.col("claims") == 1)
    decision = F.when(F.col("candidates").isNull(), "unknown").when(sure, "repaired").otherwise("ambiguous")
    return strays.join(found, _KEY, "left").select(
        *_KEY,
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        decision.alias("decision"),
        F.when(sure, F.col("candidate")).alias("repaired_market"),
    )


class RepairedSnapshot(NamedTuple):
    """The decisions per stray, and the newest logistics snapshot under the repaired markets."""

    decisions: DataFrame
    logistics: DataFrame


def repair_logistics_markets(fulfillment: DataFrame, logistics: DataFrame, folder: str) -> RepairedSnapshot:
    """Write the newest logistics snapshot with repaired markets, each row's own one beside it, and the decisions.

    Rows of ambiguous and unknown packages keep their market.
    """
    decisions = write_run(market_repairs(fulfillment, logistics), f"{folder}/decisions")
    repaired = decisions.where("decision = 'repaired'").select(*_KEY, "repaired_market")
    rows = latest_snapshot(logistics).join(repaired, _KEY, "left")
    market = {"original_market_code": F.col("market_code"), "market_code": F.coalesce("repaired_market", "market_code")}
    return RepairedSnapshot(decisions, write_run(rows.withColumns(market).drop("repaired_market"), f"{folder}/logistics_detail"))
