"""Building blocks on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lagwatch.functions import (
    bucket_label,
    bucket_ordinal,
    day_lag,
    lag_bucket,
    latest_stage_time,
    monday_of,
    outcome_lag,
    pct_point_change,
    safe_pct,
)
from lagwatch.operators import filters, outcome_pivot
from lagwatch.operators.ranking import score_rank, top_k


def _half_up(num: int, den: int) -> float | None:
    if den == 0:
        return None
    q = Fraction(100 * num, den)
    sign = -1 if q < 0 else 1
    scaled = abs(q) * 100
    return sign * int(scaled + Fraction(1, 2)) / 100


def test_safe_pct_rounds_half_up_exactly(spark):
    pairs = [(23, 4000), (1, 8), (0, 5), (7, 0), (5, 5), (1, 3), (2, 3), (1, 200000), (123456789, 987654321)]
    rng = random.Random(3)
    pairs += [(rng.randint(0, 5000), rng.randint(1, 5000)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", safe_pct("n", "d").alias("p")).collect()
    for r in got:
        assert r["p"] == _half_up(r["n"], r["d"]), (r["n"], r["d"], r["p"])


def test_pct_point_change_is_signed_and_exact(spark):
    rows = [(1, 3, 1, 2), (1, 2, 1, 3), (0, 1, 1, 1), (3, 8, 3, 8), (1, 200, 0, 1)]
    df = spark.createDataFrame(rows, "a long, b long, c long, d long")
    for r in df.select("*", pct_point_change("a", "b", "c", "d").alias("x")).collect():
        assert r["x"] == _half_up(r["a"] * r["d"] - r["c"] * r["b"], r["b"] * r["d"])


def test_buckets_keep_null_and_clamp(spark):
    df = spark.createDataFrame([(None,), (-1,), (0,), (1,), (2,), (7,), (8,), (61,)], "d int")
    got = [(r[0], r[1]) for r in df.select(bucket_ordinal("d"), bucket_label(bucket_ordinal("d"))).collect()]
    assert got == [
        (None, None),
        (1, "1 day"),
        (1, "1 day"),
        (1, "1 day"),
        (2, "2 days"),
        (7, "7 days"),
        (8, "8 days and above"),
        (8, "8 days and above"),
    ]


def test_stage_time_skips_nulls_and_updated_can_lose(spark):
    t1, t2 = dt.datetime(2026, 5, 1, 8), dt.datetime(2026, 5, 2, 9)
    df = spark.createDataFrame([(t1, None), (None, t2), (t2, t1), (None, None)], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(latest_stage_time("a", "b")).collect()] == [t1, t2, t2, None]


def test_day_lag_counts_date_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 5, 1, 23), dt.datetime(2026, 5, 3, 1)), (dt.datetime(2026, 5, 3, 1), dt.datetime(2026, 5, 1, 23))],
        "s timestamp_ntz, e timestamp_ntz",
    )
    assert [r[0] for r in df.select(day_lag("e", "s")).collect()] == [2, -2]


def test_monday_of_week(spark):
    days = [dt.datetime(2026, 8, d, 12) for d in range(3, 11)]  # Monday 3rd to Monday 10th
    df = spark.createDataFrame([(d,) for d in days], "t timestamp_ntz")
    got = [r[0] for r in df.select(monday_of("t")).collect()]
    assert got == [dt.date(2026, 8, 3)] * 7 + [dt.date(2026, 8, 10)]


def test_outcome_pivot_counts_packages_once(spark):
    # Made-up rows: repeated rows, a package with both outcomes, the same
    # reference in two markets.
    rows = [
        ("A", "M1", "Failed", 1),
        ("A", "M1", "Failed", 1),
        ("A", "M1", "Delivered", 1),
        ("B", "M1", "Delivered", 1),
        ("A", "M2", "Delivered", 1),
        ("C", "M1", "Failed", 8),
    ]
    df = spark.createDataFrame(rows, "tracking_reference string, market_code string, outcome string, bucket int")
    got = {
        r["bucket"]: (r["fd_packages"], r["sd_packages"], r["total_packages"], r["tail_fd_packages"])
        for r in outcome_pivot(df, ["bucket"], tail=F.col("bucket") == 8).collect()
    }
    assert got == {1: (1, 3, 3, 0), 8: (1, 0, 1, 1)}


def test_top_k_equals_full_sort(spark):
    rng = random.Random(5)
    rows = [(f"g{rng.randint(0, 3)}", rng.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    order = [F.desc("v"), F.asc("id")]
    got = sorted((r["g"], r["rank"], r["id"]) for r in top_k(df, ["g"], order, 7, ["id"]).collect())
    w = Window.partitionBy("g").orderBy(*order)
    want = sorted(
        (r["g"], r["rank"], r["id"])
        for r in df.withColumn("rank", F.row_number().over(w)).where("rank <= 7").collect()
    )
    assert got == want


def test_score_rank_equals_row_number(spark):
    rng = random.Random(9)
    rows = [(f"m{rng.randint(0, 2)}", rng.choice([0.0, 1.0, 0.5, rng.random()]), f"r{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "m string, p double, ref string")
    got = sorted((r["m"], r["ref"], r["k"]) for r in score_rank(df, ["m"], "p", [F.col("ref")], "k").collect())
    w = Window.partitionBy("m").orderBy(F.desc("p"), "ref")
    want = sorted((r["m"], r["ref"], r["k"]) for r in df.withColumn("k", F.row_number().over(w)).collect())
    assert got == want


@pytest.mark.parametrize("anchor_null", [True, False])
def test_bucket_label_of_null_is_null(spark, anchor_null):
    df = spark.createDataFrame([(None if anchor_null else 3,)], "b int")
    assert df.select(bucket_label("b")).first()[0] == (None if anchor_null else "3 days")


def test_filters_by_stage_and_service_level(spark):
    rows = [("a", "Within", 2, dt.datetime(2026, 5, 1)), ("b", "within", 2, None), ("c", "Within", 3, None), ("d", "Within", None, None)]
    df = spark.createDataFrame(rows, "id string, sla_performance_flag string, order_to_rts_days int, tts_time timestamp_ntz")
    assert [r["id"] for r in filters.stage_present_filter(df, "tts_time").collect()] == ["a"]
    assert [r["id"] for r in filters.sla_filter(df).collect()] == ["a"]


def test_lag_and_bucket_of_each_outcome(spark):
    start, end = dt.datetime(2026, 5, 1, 23), dt.datetime(2026, 5, 9, 1)
    rows = [("Failed", start, end, None), ("Delivered", start, end, start), ("Delivered", start, end, None), (None, start, end, end)]
    table = spark.createDataFrame(rows, "outcome string, tts_time timestamp_ntz, fd_time timestamp_ntz, delivered_time timestamp_ntz")
    found = table.select(outcome_lag().alias("days"), lag_bucket(outcome_lag()).alias("bucket")).collect()
    assert [tuple(r) for r in found] == [(8, "8 days and above"), (0, "1 day"), (None, None), (None, None)]
