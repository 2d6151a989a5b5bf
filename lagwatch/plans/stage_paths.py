"""How packages end by the stages they have passed, as an absorbing Markov chain."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwatch.config import DEFAULT_MARKETS, PACKAGE_KEY, STAGE_COLUMNS, STATUS_DELIVERED, STATUS_FAILED
from lagwatch.operators import market_filter
from lagwatch.sources import latest_snapshot

#: Stages in their usual order, which also orders scans of the same moment; every package starts as ordered.
STAGES = ("ORDERED", "RTS", "TTS", "DELIVERY_FAILED", "DELIVERED")
#: Endings by fulfillment status.  A package whose items disagree takes the first that one of them has.
ENDINGS = {
    STATUS_FAILED: "failed",
    STATUS_DELIVERED: "delivered",
    "RETURNED_TO_SELLER": "returned",
    "CANCELLED": "cancelled",
}
OPEN = "open"
_PLACE = {name: i for i, name in enumerate([*STAGES, *ENDINGS.values(), OPEN])}


def package_paths(fulfillment: DataFrame, logistics: DataFrame, markets=DEFAULT_MARKETS) -> DataFrame:
    """Packages (n) per market and path: the stages in the order of their scans, then the ending.

    Repeated scans of one stage in a row are one step.  A package without any
    scan goes straight from being ordered to its ending.
    """
    key = list(PACKAGE_KEY)
    status = F.col("terminal_delivery_status")
    rank = F.coalesce(*[F.when(status == s, i) for i, s in enumerate(ENDINGS)], F.lit(len(ENDINGS)))
    names = F.array(*[F.lit(e) for e in (*ENDINGS.values(), OPEN)])
    ended = market_filter(latest_snapshot(fulfillment), markets).groupBy(*key).agg(F.min(rank).alias("ending"))
    scanned = market_filter(latest_snapshot(logistics), markets).groupBy(*key).agg(*[F.max(c).alias(c) for c, _, _ in STAGE_COLUMNS])

    scan = lambda column, stage: F.struct(F.col(column).alias("at"), F.lit(STAGES.index(stage)).alias("place"), F.lit(stage).alias("stage"))
    scans = F.filter(F.array(*[scan(c, stage) for c, stage, _ in STAGE_COLUMNS]), lambda s: s["at"].isNotNull())
    in_order = ended.join(scanned, key, "left").select("market_code", "ending", F.array_sort(scans)["stage"].alias("stages"))
    steps = F.filter("stages", lambda s, i: (i == 0) | (s != F.get("stages", i - 1)))
    path = F.concat(F.array(F.lit(STAGES[0])), steps, F.array(F.get(names, "ending")))
    return in_order.groupBy("market_code", path.alias("path")).agg(F.count("*").alias("n"))


def _chances(paths: pd.DataFrame) -> pd.DataFrame:
    """One market's row per stage and ending, from its distinct paths."""
    size = len(STAGES)
    moves, passed = np.zeros((size, len(_PLACE))), np.zeros((size, len(_PLACE) - size))
    for path, n in zip(paths["path"], paths["n"], strict=True):
        places = [_PLACE[step] for step in path]
        np.add.at(moves, (places[:-1], places[1:]), n)
        passed[list(set(places[:-1])), places[-1] - size] += n
    seen = np.flatnonzero(moves.sum(axis=1))
    share = moves[seen] / moves[seen].sum(axis=1, keepdims=True)
    chance = np.linalg.solve(np.eye(len(seen)) - share[:, seen], share[:, size:])
    stage, ending = (a.ravel() for a in np.indices(chance.shape))
    return pd.DataFrame(
        {
            "market_code": paths["market_code"].iloc[0],
            "stage": np.array(STAGES)[seen][stage],
            "ending": np.array([*ENDINGS.values(), OPEN])[ending],
            "packages": passed[seen].ravel().astype(int),
            "ended_here": moves[seen, size:].ravel().astype(int),
            "observed_share": (passed[seen] / passed[seen].sum(axis=1, keepdims=True)).ravel(),
            "chance": chance.ravel().clip(0, 1),
        }
    )


def stage_path_outcomes(fulfillment: DataFrame, logistics: DataFrame, markets=DEFAULT_MARKETS) -> DataFrame:
    """Per market, stage and ending: how many packages passed the stage and ended so, and the chance of it from there.

    ``ended_here`` counts the packages for which it was the last stage, which
    shows where packages are lost.  ``chance`` follows the moves between stages
    and takes a package's next move to depend on its present stage alone;
    ``observed_share`` is the plain share among packages that passed the stage.
    They agree for ORDERED, and elsewhere differ where the way to a stage matters.
    Only distinct paths leave the package level: at most ten scans of four stages.
    """
    columns = "market_code string, stage string, ending string, packages long, ended_here long, observed_share double, chance double"
    return package_paths(fulfillment, logistics, markets).groupBy("market_code").applyInPandas(_chances, columns)
