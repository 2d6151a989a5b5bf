"""Repair of chat transcripts at the least cost.

A sound conversation is empty, or a user turn and an assistant turn in
alternation, perhaps with a system turn in front.  Four edits lead there: keep a
turn, rerole it, delete it, or insert an empty one.  Blank turns and repeated
ones must go; a cut-off turn that stays costs extra.  Among the cheapest repairs
the one whose edits read least, letter by letter, is taken.

Turns are sorted into ranges, so a very long conversation spreads over many
tasks, and are solved in pieces.  Within a piece a cost table gives the cheapest
way from every state to every other.  The arcs that lie on cheapest ways are then
ranked by the first 1, 2, 4, 8, ... letters of what they lead to, each rank made
of two earlier ones, while pointers double alike.  The ranks name the least arc
to start with, and the doubled pointers spell out its whole way.  Pieces of a
conversation are joined by their borders.

Defined cases: turns are taken by number, those without one first, equal ones in
the order of the table; a null role counts as an unknown one and a null text as
empty; turns without a conversation id form one conversation; an empty table has
no conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwatch.llm.common import stored, whole_runs


class Costs(NamedTuple):
    """Price of each edit; ``cut_off`` is added when a cut-off turn is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    cut_off: int = 5


#: Edits in the order of their letters.
LETTERS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
#: What the last turn so far was.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after keeping a system, user, assistant or other turn; -1 where the order forbids it.
KEPT = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
#: State after the only user or assistant turn that may follow.
NEXT = np.array([USER, USER, ASSISTANT, USER])
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: A conversation may end in these states.
ENDS = (START, ASSISTANT)
#: Faults of a turn, the first that applies.
SOUND, BLANK, DUPLICATE, CUT_OFF = range(4)
NEVER = 1 << 40
#: A way through a piece: state before it, state behind it, cost and edits.
WAY = ("state", "end", "cost", "edits")

SPACE = r"\x20\x09-\x0D"


def cheapest(who: np.ndarray, fault: np.ndarray, costs: Costs) -> tuple[np.ndarray, np.ndarray]:
    """Least cost from each place and state to each state at the end, and the arcs on such ways.

    ``who`` and ``fault`` have a row for each piece, aligned at the end.  Axes of
    the results: place, piece, state, state at the end (and edit, for the arcs).
    """
    pieces, length = who.shape
    best = np.full((length + 1, pieces, 4, 4), NEVER)
    arcs = np.zeros((length + 1, pieces, 4, 4, 4), dtype=bool)
    each = np.arange(pieces)[:, None]
    for at in range(length, -1, -1):
        ways = np.full((4, pieces, 4, 4), NEVER)
        if at == length:
            plain = np.broadcast_to(np.where(np.eye(4, dtype=bool), 0, NEVER), (pieces, 4, 4))
        else:
            later, kind = best[at + 1], fault[:, at]
            extra = np.where(kind == CUT_OFF, costs.cut_off, np.where(kind == SOUND, 0, NEVER))[:, None, None]
            to = KEPT[:, who[:, at]].T
            ways[DELETE] = later + costs.delete
            ways[KEEP] = later[each, to] + extra + np.where(to < 0, NEVER, 0)[:, :, None]
            ways[REROLE] = later[:, NEXT] + extra + costs.rerole
            plain = ways.min(axis=0)
        once = plain[:, NEXT] + costs.insert
        twice = plain[:, NEXT[NEXT]] + 2 * costs.insert
        best[at] = np.minimum(NEVER, np.minimum(plain, np.minimum(once, twice)))
        ways[INSERT] = best[at][:, NEXT] + costs.insert
        arcs[at] = np.moveaxis((ways == best[at]) & (best[at] < NEVER), 0, -1)
    return best, arcs


def least_audits(who: np.ndarray, arcs: np.ndarray, starts: np.ndarray) -> list[str]:
    """Least edits from each of the ``starts`` (places in the first four axes of ``arcs``, flattened)."""
    shape = arcs.shape[:4]
    at, piece, state, end, letter = np.nonzero(arcs)
    node = np.ravel_multi_index((at, piece, state, end), shape)
    turn = who[piece, np.minimum(at, who.shape[1] - 1)] if who.shape[1] else np.zeros_like(piece)
    to = np.choose(letter, [state, NEXT[state], KEPT[state, turn], NEXT[state]])
    head = np.ravel_multi_index((at + (letter != INSERT), piece, to, end), shape)
    stop = len(node)

    def first_arc(of: np.ndarray) -> np.ndarray:
        place = np.searchsorted(node, of)
        return np.where(np.append(node, -1)[place] == of, place, stop)

    # Arcs of a node differ in their letter, so the first of them goes on with the least letters.
    pointer = np.append(first_arc(head), stop)
    rank, pointers = np.append(letter + 1, 0), [pointer]
    while (pointer != stop).any():
        rank = np.unique(rank * (stop + 5) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
        pointers.append(pointer)
    by_rank = np.append(np.lexsort((rank[:-1], node)), stop)
    way = by_rank[first_arc(starts)][:, None]
    for pointer in pointers:
        way = np.hstack([way, pointer[way]])
    spelled = np.append(np.frombuffer(LETTERS.encode(), dtype=np.uint8)[letter], 0).astype(np.uint8)[way]
    return [edits.decode() for edits in np.ascontiguousarray(spelled).view(f"S{way.shape[1]}").ravel()]


def solve_pieces(pieces: list[tuple[np.ndarray, np.ndarray]], costs: Costs) -> list[list[tuple[int, int, int, str]]]:
    """For each piece (roles and faults of its turns) the ways (state, state at the end, cost, edits) through it."""
    ways: list[list[tuple[int, int, int, str]]] = [[] for _ in pieces]
    of_size: dict[int, list[int]] = {}
    for number, (who, _) in enumerate(pieces):
        of_size.setdefault(len(who).bit_length(), []).append(number)
    for numbers in of_size.values():
        lengths = np.array([len(pieces[n][0]) for n in numbers])
        who, fault = (np.zeros((len(numbers), lengths.max()), dtype=np.int64) for _ in range(2))
        for row, n in enumerate(numbers):
            who[row, -lengths[row] :], fault[row, -lengths[row] :] = pieces[n]
        best, arcs = cheapest(who, fault, costs)
        place = lengths.max() - lengths
        row, state, end = np.nonzero(best[place, np.arange(len(numbers))] < NEVER)
        audits = least_audits(who, arcs, np.ravel_multi_index((place[row], row, state, end), arcs.shape[:4]))
        for r, s, e, cost, audit in zip(row, state, end, best[place[row], row, state, end], audits, strict=True):
            ways[numbers[r]].append((int(s), int(e), int(cost), audit))
    return ways


def join_pieces(ways: list[list[tuple[int, int, int, str]]]) -> tuple[int, list[tuple[int, str]]]:
    """Least cost of a conversation, and per piece the state that it starts in and its edits."""
    rest = {end: (0, "", None) for end in ENDS}
    chosen = []
    for piece in reversed(ways):
        best: dict[int, tuple] = {}
        for state, end, cost, audit in piece:
            if end in rest:
                way = (cost + rest[end][0], audit + rest[end][1], (end, audit))
                if state not in best or way[:2] < best[state][:2]:
                    best[state] = way
        chosen.append(best)
        rest = best
    state, edits = START, []
    for best in reversed(chosen):
        end, audit = best[state][2]
        edits.append((state, audit))
        state = end
    return rest[START][0], edits


def _faults(turns: DataFrame) -> DataFrame:
    """Per stored row its place, role and first fault, without its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    who = F.instr(F.lit("sua"), F.substring(role, 1, 1)) - 1
    small = turns.select(
        "conv",
        "turn",
        "row",
        F.when((role == "") | (who < 0), 3).otherwise(who).alias("who"),
        F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)).alias("same"),
        F.when(~text.rlike(f"[^{SPACE}]"), BLANK).when(~text.rlike(rf"[.!?][{SPACE}]*\z"), CUT_OFF).otherwise(SOUND).alias("fault"),
    )
    # The first of equal turns is found by an aggregate, so many equal ones never meet in one task.
    first = small.groupBy("conv", "same").agg(F.min(F.struct("turn", "row"))["row"].alias("row")).select("row", F.lit(True).alias("new"))
    repeated = F.col("new").isNull() & (F.col("fault") != BLANK)
    return small.drop("same").join(first, "row", "left").withColumn("fault", F.when(repeated, DUPLICATE).otherwise(F.col("fault"))).drop("new")


def _solve(costs: Costs):
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            conv = batch["conv"].to_numpy()
            cuts = [0, *(np.flatnonzero(conv[1:] != conv[:-1]) + 1), len(batch)]
            who, fault = batch["who"].to_numpy(), batch["fault"].to_numpy()
            spans = list(zip(cuts[:-1], cuts[1:], strict=True))
            # Sound neighbours are system and user, user and assistant, assistant and user.
            wrong = ~np.isin(who[:-1] * 4 + who[1:], [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])
            heads = batch.iloc[cuts[:-1]]
            yield pd.DataFrame(
                {
                    "conv": heads["conv"],
                    "turn": heads["turn"],
                    "row": heads["row"],
                    "part": heads["part"],
                    "first": who[cuts[:-1]],
                    "last": who[np.array(cuts[1:]) - 1],
                    "illegal": [int(wrong[a : b - 1].sum()) for a, b in spans],
                    "ways": [
                        [dict(zip(WAY, way, strict=True)) for way in ways]
                        for ways in solve_pieces([(who[a:b], fault[a:b]) for a, b in spans], costs)
                    ],
                }
            )

    return solve


def _join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per piece with its edits; the first piece of a conversation also tells about all of it."""
    for rows, starts in whole_runs(batches, "conv"):
        first, last, illegal = (rows[c].to_numpy() for c in ("first", "last", "illegal"))
        ways, made = rows["ways"].to_numpy(), []
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            cost, edits = join_pieces([[tuple(way[name] for name in WAY) for way in piece] for piece in ways[a:b]])
            borders = sum((last[i], first[i + 1]) not in ((0, 1), (1, 2), (2, 1)) for i in range(a, b - 1))
            made.append((True, *edits[0], cost, int(illegal[a:b].sum()) + borders, "".join(e for _, e in edits)))
            made += [(False, *edit, None, None, None) for edit in edits[1:]]
        found = pd.DataFrame(made, columns=["leads", "state", "edits", "cost", "illegal", "audit"])
        found[["cost", "illegal"]] = found[["cost", "illegal"]].astype("Int64")
        yield pd.concat([rows[["conv", "turn", "row"]], found], axis=1)


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The repaired turns, from turns sorted behind the edits of their piece."""
    edits, state, place, conv = iter(""), START, 0, object()
    for batch in batches:
        made = []

        def write(name: str, role: str | None, text: str) -> None:
            nonlocal state, place
            state = KEPT[state, "sua".index(role[0])] if role else NEXT[state]
            made.append((name, place, role or NAMES[int(state)], text))
            place += 1

        for name, given, start, role, text in zip(*(batch[c] for c in ("conv", "edits", "state", "role", "text")), strict=True):
            if given is not None:
                place = place if name == conv else 0
                edits, state, conv = iter(given), int(start), name
                waiting = next(edits, None)
            else:
                if waiting == "K":
                    write(name, role, text)
                elif waiting == "R":
                    write(name, None, text)
                waiting = next(edits, None)
            while waiting == "I":
                write(name, None, "")
                waiting = next(edits, None)
        yield pd.DataFrame(made, columns=["conv", "place", "role", "text"])


class Repair(NamedTuple):
    """``report`` has a row per conversation, ``turns`` a row per repaired turn.

    The turns of a conversation are in one partition and in order.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> Repair:
    """Faults, cheapest repair and repaired turns of conversations (conv_id, turn, role, text).

    The report counts missing turn numbers (``gaps``), ``blank``, ``duplicate``
    and ``truncated`` turns and ``illegal`` neighbours, and gives the ``cost`` of
    the repair and its edits' initials (``audit``).
    """
    kind = turns.schema["conv_id"].dataType
    known = turns.select(F.col("conv_id").cast("string").alias("conv"), "turn", "role", "text")
    known = stored(known.withColumn("row", F.monotonically_increasing_id()), "turns")
    small = stored(_faults(known), "turn-faults")

    sort = ["conv", "turn", "row"]
    ranges = small.repartitionByRange(*sort).sortWithinPartitions(*sort)
    ranges = ranges.select("conv", F.col("turn").cast("string").alias("turn"), "row", "who", "fault", F.spark_partition_id().alias("part"))
    way = "array<struct<state:int,end:int,cost:long,edits:string>>"
    head = "conv string, turn string, row long"
    pieces = ranges.mapInPandas(_solve(costs), f"{head}, part int, first int, last int, illegal long, ways {way}")
    # Pieces follow each other by the turn that they begin with.
    pieces = pieces.withColumn("number", F.col("turn").cast(turns.schema["turn"].dataType))
    pieces = pieces.repartition("conv").sortWithinPartitions("conv", "number", "row")
    joined = pieces.mapInPandas(_join, f"{head}, leads boolean, state int, edits string, cost long, illegal long, audit string")
    joined = stored(joined, "conversation-edits")

    def times(fault: int):
        return F.count_if(F.col("fault") == fault)

    by_turn = small.groupBy("conv", "turn").agg(*[times(f).alias(n) for n, f in (("b", BLANK), ("d", DUPLICATE), ("t", CUT_OFF))])
    counts = by_turn.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).alias(n) for c, n in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))],
    )
    whole = joined.filter("leads").select(F.col("conv").alias("of"), "illegal", "cost", "audit")
    report = counts.join(whole, F.col("conv").eqNullSafe(F.col("of"))).select(
        F.col("conv").cast(kind).alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )

    edits = joined.select("conv", F.col("turn").cast(turns.schema["turn"].dataType).alias("turn"), "row", "state", "edits")
    texts = known.select("conv", "turn", "row", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    both = edits.unionByName(texts, allowMissingColumns=True).repartition("conv")
    both = both.sortWithinPartitions("conv", "turn", "row", F.col("edits").isNull())
    repaired = both.select("conv", "state", "edits", "role", "text").mapInPandas(_apply, "conv string, place long, role string, text string")
    return Repair(report, repaired.select(F.col("conv").cast(kind).alias("conv_id"), "place", "role", "text"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as lines ``role:text``, from turns as ``Repair`` has them.

    A digest needs the whole conversation in order, so its turns pass through one
    task, a batch at a time.
    """
    kind = turns.schema["conv_id"].dataType

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, running = None, None
        for batch in batches:
            done = []
            for name, place, role, text in zip(*(batch[c] for c in ("conv", "place", "role", "text")), strict=True):
                if place == 0:
                    if running:
                        done.append((conv, running.hexdigest()))
                    conv, running = name, hashlib.sha256()
                running.update(("\n" * (place > 0) + role + ":" + text).encode())
            yield pd.DataFrame(done, columns=["conv", "sha256"])
        if running:
            yield pd.DataFrame([(conv, running.hexdigest())], columns=["conv", "sha256"])

    found = turns.withColumn("conv", F.col("conv_id").cast("string")).mapInPandas(digest, "conv string, sha256 string")
    return found.select(F.col("conv").cast(kind).alias("conv_id"), "sha256")
