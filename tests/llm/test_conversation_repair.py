"""Conversation repair against a search over all edits of small conversations, made up for the tests."""

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from lagwatch.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn int, role string, text string, place string"


def cheapest_by_search(turns, costs=cr.Costs()):
    """Least (cost, edits) and the repaired turns, found by always extending the least sequence of edits."""
    seen, marks = set(), []
    for role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        marks.append("b" if not words else "d" if (role, text) in seen else "t" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, at, roles, written = heapq.heappop(queue)
        state = (at, roles[-1:])
        if state in done:
            continue
        done.add(state)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, written, marks
        steps = [(costs.insert, "I", at, r, (r, "")) for r in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            steps.append((costs.delete, "D", at + 1, "", None))
            if marks[at] not in ("b", "d"):
                extra = costs.cut_off if marks[at] == "t" else 0
                steps += [(extra + costs.rerole, "R", at + 1, r, (r, text)) for r in ("user", "assistant")]
                steps.append((extra, "K", at + 1, role or "?", (role, text)))
        for price, letter, then, role, turn in steps:
            line = roles + role[:1]
            if re.fullmatch("s?(ua)*u?", line):
                heapq.heappush(queue, (cost + price, edits + letter, then, line, written + ((turn,) if turn else ())))
    raise AssertionError("no way")


def invented(rng, n):
    """Chat turns with every fault."""
    texts = ["Yes.", "No!", "and then", " ", "", "Why? ", "Go on.\n", f"Number {rng.random()}."]
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(texts)) for _ in range(n)]


@pytest.mark.parametrize("costs", [cr.Costs(), cr.Costs(rerole=9, delete=7, insert=2, cut_off=1), cr.Costs(1, 1, 1, 1)])
def test_cheapest_and_least_edits_in_any_number_of_pieces(costs):
    rng = random.Random(7)
    kinds = {"b": cr.BLANK, "d": cr.DUPLICATE, "t": cr.CUT_OFF, "": cr.SOUND}
    for _ in range(150):
        turns = invented(rng, rng.randint(1, 9))
        cost, edits, _, marks = cheapest_by_search(turns, costs)
        who = np.array([("sua".find(r[0]) if r and r[0] in "sua" else 3) for r, _ in turns])
        fault = np.array([kinds[m] for m in marks])
        cuts = sorted({0, len(turns), *(rng.randint(0, len(turns)) for _ in range(rng.randint(0, 3)))})
        pieces = [(who[a:b], fault[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        found, parts = cr.join_pieces(cr.solve_pieces(pieces, costs))
        assert (found, "".join(e for _, e in parts)) == (cost, edits), turns


def test_reports_and_turns_of_whole_tables(spark):
    rng = random.Random(5)
    conversations = {i: invented(rng, rng.randint(1, 12)) for i in range(60)} | {99: [("user", "Hi."), ("assistant", "Hello.")] * 40}
    rows = [(i, n * 2 if i % 7 else None, r or None, t or None, "x") for i, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")  # most conversations in several pieces
    try:
        repair = cr.repair_conversations(table)
        report = {r["conv_id"]: r for r in repair.report.collect()}
        digests = {r["conv_id"]: r["sha256"] for r in cr.transcript_digests(repair.turns).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert report.keys() == conversations.keys()
    for i, turns in conversations.items():
        cost, edits, written, marks = cheapest_by_search(turns)
        pairs = ["".join(r[:1] or "?" for r, _ in turns[n : n + 2]) for n in range(len(turns) - 1)]
        expected = (
            len(turns) - 1 if i % 7 else 0, marks.count("b"), marks.count("d"), marks.count("t"), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, edits,
        )
        assert tuple(report[i])[1:] == expected, i
        lines = "\n".join(f"{r}:{t}" for r, t in written)
        assert digests.get(i) == (hashlib.sha256(lines.encode()).hexdigest() if written else None)


def test_turns_without_a_conversation_and_no_turns(spark):
    rows = [(None, None, None, None, None), (None, 1, "user", "Hi.", None), (None, 4, "assistant", "Hello.", None)]
    report = cr.repair_conversations(spark.createDataFrame(rows, SCHEMA)).report.collect()
    assert [tuple(r) for r in report] == [(None, 2, 1, 0, 0, 1, 2, "DKK")]
    nothing = cr.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert nothing.report.count() == nothing.turns.count() == 0
