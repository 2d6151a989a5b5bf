"""Causes, chances by age, early warning and market repair against reference SQL, plain loops and worked cases."""

import datetime as dt
import itertools
import math
import random
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lagwatch import reports
from lagwatch.plans import causes, causes_sql, market_repair, market_repair_sql, outcomes, outcomes_sql, stage_paths, stage_paths_sql
from lagwatch.sources import load_tables
from tests.compare import assert_matches_sql, spark_rows

CASES = [
    (reports.outcome_chances_by_age, outcomes_sql.OUTCOME_CHANCES_BY_AGE_SQL),
    (reports.stage_path_outcomes, stage_paths_sql.STAGE_PATH_OUTCOMES_SQL),
    (reports.tail_early_warning, outcomes_sql.TAIL_EARLY_WARNING_SQL),
    (reports.late_failure_attribution, causes_sql.LATE_FAILURE_ATTRIBUTION_SQL),
    (reports.market_code_repair, market_repair_sql.MARKET_CODE_REPAIR_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, dataset, report, sql):
    assert_matches_sql(report(spark, dataset), sql, dataset)


def test_chances_of_four_packages(spark):
    """Day 1: one of four fails; day 2: one of three is delivered; the other two stay open until day 3."""
    day = lambda n: dt.datetime(2026, 8, 7 + n, 12)
    rows = [("a", day(0), day(1), None), ("b", day(0), None, day(2)), ("c", day(0), None, None), ("d", day(0), None, None)]
    table = spark.createDataFrame(rows, "tracking_reference string, tts timestamp_ntz, fd timestamp_ntz, done timestamp_ntz").select(
        "tracking_reference",
        F.lit("MARKET_1").alias("market_code"),
        F.lit("1").alias("ds"),
        F.col("tts").alias("stage1_tts_ts"),
        F.col("fd").alias("stage1_delivery_failed_ts"),
        F.col("done").alias("stage1_delivered_ts"),
        *[F.lit(None).cast("timestamp_ntz").alias(c) for c in ("stage1_rts_ts", "stage1_rts_updated_ts", "stage1_tts_updated_ts")],
        *[F.lit(None).cast("timestamp_ntz").alias(c) for c in ("stage1_delivery_failed_updated_ts", "stage2_delivered_ts", "stage3_delivered_ts")],
        F.lit(None).cast("timestamp_ntz").alias("stage1_delivered_updated_ts"),
        F.lit(None).cast("timestamp_ntz").alias("handover_timestamp"),
    )
    found = outcomes.outcome_chances_by_age(table).orderBy("day").collect()
    assert [r["at_risk"] for r in found] == [4, 4, 3, 2] and {r["stage"] for r in found} == {"TTS"}
    for name, expected in {
        "failed_share": [0, 1 / 4, 1 / 4, 1 / 4],
        "delivered_share": [0, 0, 1 / 4, 1 / 4],
        "open_share": [1, 3 / 4, 1 / 2, 1 / 2],
        "fails_later_share": [1 / 4, 1 / 4, 0, 0],
    }.items():
        assert [r[name] for r in found] == pytest.approx(expected)


def test_endings_follow_the_moves_between_stages():
    """A third of the moves from pickup lead to a failed attempt, and a quarter of those from there back to pickup."""
    paths = [
        (["ORDERED", "cancelled"], 1),
        (["ORDERED", "RTS", "TTS", "delivered"], 5),
        (["ORDERED", "RTS", "TTS", "DELIVERY_FAILED", "failed"], 2),
        (["ORDERED", "RTS", "TTS", "DELIVERY_FAILED", "TTS", "delivered"], 1),
        (["ORDERED", "RTS", "DELIVERY_FAILED", "failed"], 1),
    ]
    found = stage_paths._chances(pd.DataFrame(paths, columns=["path", "n"]).assign(market_code="MARKET_1"))
    failed = found[found["ending"] == "failed"].set_index("stage")
    assert failed["chance"].to_dict() == pytest.approx(
        {"ORDERED": 3 / 10, "RTS": 3 / 9, "TTS": 3 / 11, "DELIVERY_FAILED": 9 / 11}
    )
    assert failed["observed_share"].to_dict() == pytest.approx({"ORDERED": 3 / 10, "RTS": 3 / 9, "TTS": 2 / 8, "DELIVERY_FAILED": 3 / 4})
    assert failed["ended_here"].to_dict() == {"ORDERED": 0, "RTS": 0, "TTS": 0, "DELIVERY_FAILED": 3}


def test_calm_markets_seldom_raise_a_false_alarm(spark):
    """A thousand markets, made up and unchanged for two years, and one whose late failures double."""
    rng = random.Random(12)
    start, days = dt.date(2025, 1, 1), 730
    rows = [(f"M{m}", start + dt.timedelta(n), 6, sum(rng.random() < 0.3 for _ in range(6))) for m in range(300) for n in range(days)]
    rows += [("worse", start + dt.timedelta(n), 40, 12 if n < 400 else 20) for n in range(days)]
    daily = spark.createDataFrame(rows, "market_code string, day date, fd_packages long, tail_fd_packages long")
    watched = (start, start + dt.timedelta(days - 1))
    found = outcomes.tail_early_warning(daily, watched, watched, 365).cache()
    alarms = found.where("alarm and market_code <> 'worse'").count()
    assert 0 < alarms <= 300 * days / 365
    calm = (start, start + dt.timedelta(399))
    raised = outcomes.tail_early_warning(daily.where("market_code = 'worse'"), calm, watched, 365).where("alarm")
    assert 400 <= (raised.agg(F.min("day")).first()[0] - start).days <= 405


def test_repaired_snapshot_keeps_its_rows_and_their_own_market(spark, dataset, tmp_path):
    t = load_tables(spark, dataset)
    decisions, repaired = market_repair.repair_logistics_markets(t.fulfillment, t.logistics, str(tmp_path))
    newest = t.logistics.where(F.col("ds") == t.logistics.agg(F.max("ds")).first()[0])
    own = repaired.withColumn("market_code", F.col("original_market_code")).select(newest.columns)
    assert own.exceptAll(newest).isEmpty() and newest.exceptAll(own).isEmpty()
    to = {(r[0], r[1]): r["repaired_market"] for r in decisions.where("decision = 'repaired'").collect()}
    moved = repaired.where("market_code <> original_market_code").select("tracking_reference", "original_market_code", "market_code").collect()
    assert to and {(r[0], r[1]): r[2] for r in moved} == to
    assert len({(ref, market) for (ref, _), market in to.items()}) == len(to)


def test_chance_of_as_many_failures_is_exact():
    for failed, drawn, all_failed, everyone in [(0, 5, 3, 20), (3, 5, 3, 20), (2, 5, 8, 20), (5, 18, 8, 20), (6, 18, 8, 20), (7, 18, 8, 20), (30, 200, 90, 1000), (12, 200, 90, 1000)]:
        exact = sum(math.comb(all_failed, k) * math.comb(everyone - all_failed, drawn - k) for k in range(failed, min(drawn, all_failed) + 1))
        assert causes.chance_of_as_many(failed, drawn, all_failed, everyone) == pytest.approx(float(Fraction(exact, math.comb(everyone, drawn))), rel=1e-12)
    assert causes.chance_of_as_many(500_600, 1_000_000, 5_000_000, 10_000_000) == pytest.approx(0.1031, abs=0.001)


def _segments_by_loops(rows, share):
    """The reported segments, by counting every combination of values."""
    clean = lambda v: (v or "").strip().lower()
    packages = {}
    for r in rows:
        seen = packages.setdefault((r["tracking_reference"], r["market_code"]), [False, set()])
        seen[0] |= r["outcome"] == "Failed"
        seen[1].add((r["market_code"], *(clean(r[c]) for c in ("category_level2_name", "payment_method_type", "buyer_risk_segment"))))
    inside = {}
    for package, (failed, kinds) in packages.items():
        for kind, mask in itertools.product(kinds, itertools.product((0, 1), repeat=4)):
            inside.setdefault(tuple(v if m else None for v, m in zip(kind, mask)), {})[package] = failed
    size = {s: (len(p), sum(p.values())) for s, p in inside.items()}
    p = {}
    for s, (n, k) in size.items():
        parents = [size[(*s[:i], None, *s[i + 1 :])] for i in range(4) if s[i] is not None]
        if parents:
            p[s] = max(causes.chance_of_as_many(k, n, all_k, all_n) for all_n, all_k in parents)
    order = sorted(p.values())
    least, q = math.inf, {}
    for rank in range(len(order), 0, -1):
        if rank == len(order) or order[rank] != order[rank - 1]:
            least = min(least, order[rank - 1] * len(order) / rank)
        q[order[rank - 1]] = least
    return {(*s, *size[s], round(p[s], 12), round(q[p[s]], 12)) for s in p if q[p[s]] <= share}


@pytest.mark.parametrize("share", [0.05, 0.9])
def test_segments_equal_full_enumeration(spark, dataset, share):
    columns = ("category_level2_name", "payment_method_type", "buyer_risk_segment")
    lagged = reports._lagged(spark, dataset, columns).where("lag_days = 6").cache()
    found = {(*r[:6], round(r[6], 12), round(r[7], 12)) for r in causes.spike_segment_search(lagged, 6, share).collect()}
    assert found == _segments_by_loops(lagged.collect(), share)
