"""What a contact list would have achieved with a limited number of contacts a day.

Packages wait in one line per market: earliest pickup first, then by reference.
Each day the first ones that are still listed are contacted.  Numbering all
contact slots of a market one after the other (day times capacity), the line
moves like this: a package takes the next slot if its last listed day is not over
by then, and none otherwise.

So what a stretch of the line does is a function from the slot at its start to
the slot at its end, which grows by one or stays with each step.  Such functions
are worked out for all stretches at once, wherever they lie.  Running through
them gives the slot at which each stretch starts, and then all stretches are
replayed at once.  No task ever holds the line of a market.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwatch.workdir import saved

_EPOCH = dt.date(1970, 1, 1)
COUNTS = ("contacted", "missed", "waiting", "failures_contacted", "failures_missed", "waited")


def passage(first: int, last: Sequence[int], capacity: int) -> tuple[int, list[int]]:
    """How packages listed from ``first`` until each ``last`` day move the line on.

    Returns (moved, held): starting ``s`` slots after the first day's first
    slot, the line ends ``s`` + ``moved`` slots after it, less one for each number
    in ``held`` up to ``s``.
    """
    moved, held = 0, []
    for day in last:
        # Lines that are at ``over`` or later don't move; the ones before it do, and the nearest catches up.
        over = (day + 1 - first) * capacity - moved
        if over > 0:
            place = bisect_right(range(len(held)), over, key=lambda i: held[i] - i)
            held.insert(place, over + place)
            moved += 1
    return moved, held


def _stretches(capacities: Sequence[int]):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for (market, first), line in batch.groupby(["market_code", "first"], sort=False):
                ways = [passage(first, line["last"].tolist(), c) for c in capacities]
                state = line["ended"].to_numpy() + line["failed"].to_numpy().astype(int)
                packages = (line["last"].to_numpy(), state)
                made.append((market, first, line["tracking_reference"].iloc[0], *packages, [w[0] for w in ways], [w[1] for w in ways]))
            yield pd.DataFrame(made, columns=["market_code", "first", "head", "last", "state", "moved", "held"])

    return cut


def _run_through(capacities: Sequence[int]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        market, slots = None, []
        for batch in batches:
            starts = []
            for name, first, moved, held in zip(*(batch[c] for c in ("market_code", "first", "moved", "held")), strict=True):
                if name != market:
                    market, slots = name, [0] * len(capacities)
                # Contacts left over on earlier days are lost.
                slots = [max(slot, first * c) for slot, c in zip(slots, capacities, strict=True)]
                starts.append(slots)
                slots = [
                    slot + int(m) - int(np.searchsorted(h, slot - first * c, side="right"))
                    for slot, c, m, h in zip(slots, capacities, moved, held, strict=True)
                ]
            yield batch[["market_code", "first", "head"]].assign(starts=starts)

    return run


def _replay(capacities: Sequence[int]):
    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for market, first, last, state, starts in zip(*(batch[c] for c in ("market_code", "first", "last", "state", "starts")), strict=True):
                for capacity, slot in zip(capacities, map(int, starts), strict=True):
                    count = dict.fromkeys(COUNTS, 0)
                    for day, how in zip(last.tolist(), state.tolist(), strict=True):
                        if slot < (day + 1) * capacity:
                            count["contacted"] += 1
                            count["failures_contacted"] += how == 2
                            count["waited"] += slot // capacity - first
                            slot += 1
                        else:
                            count["missed" if how else "waiting"] += 1
                            count["failures_missed"] += how == 2
                    made.append((market, capacity, *count.values()))
            yield pd.DataFrame(made, columns=["market_code", "capacity", *COUNTS])

    return replay


def contact_capacity_replay(listed: DataFrame, capacities: Sequence[int]) -> DataFrame:
    """Per market and daily capacity, what becomes of the ``listed`` packages (see ``outlook.listed_packages``).

    Packages never contacted are ``missed`` once they have an outcome and
    ``waiting`` otherwise.
    """
    days = [F.datediff(c, F.lit(_EPOCH)).alias(c) for c in ("first", "last")]
    line = ["market_code", "first", "tracking_reference"]
    packages = listed.select("market_code", "tracking_reference", *days, "ended", "failed")
    packages = packages.repartitionByRange(*line).sortWithinPartitions(*line)
    stretch = "market_code string, first int, head string"
    stretches = packages.mapInPandas(
        _stretches(capacities), f"{stretch}, last array<int>, state array<int>, moved array<bigint>, held array<array<bigint>>"
    )
    stretches = saved(stretches, "contact-line")
    order = ["market_code", "first", "head"]
    moves = stretches.select(*order, "moved", "held").repartition("market_code").sortWithinPartitions(*order)
    starts = moves.mapInPandas(_run_through(capacities), f"{stretch}, starts array<bigint>")
    replayed = stretches.select(*order, "last", "state").join(starts, order).mapInPandas(
        _replay(capacities), "market_code string, capacity int, " + ", ".join(f"{c} bigint" for c in COUNTS)
    )
    total = replayed.groupBy("market_code", "capacity").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return total.select(
        "market_code",
        "capacity",
        (F.col("contacted") + F.col("missed") + F.col("waiting")).alias("listed"),
        *COUNTS[:-1],
        F.try_divide("waited", "contacted").alias("mean_wait_days"),
    )
