"""Reports without reference SQL, checked against brute force, exact counts
or held-out accuracy."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from lagwatch import reports
from lagwatch.plans import breakdowns, extract, interventions
from lagwatch.sources import load_tables


@pytest.fixture(scope="module")
def lagged_rows(spark, dataset):
    t = load_tables(spark, dataset)
    return extract.lagged(extract.base_extraction(t.fulfillment, t.logistics))


def _within(approx: float, exact: int) -> bool:
    if exact <= 100:
        return approx == exact
    return abs(approx - exact) <= 0.05 * exact


def test_approx_distinct_packages_close_to_exact(spark, dataset):
    base = reports.base_extraction(spark, dataset)
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in base.groupBy("month", "market_code", "outcome")
        .agg(F.count_distinct("tracking_reference", "market_code"))
        .collect()
    }
    got = {(r[0], r[1], r[2]): r[3] for r in reports.approx_distinct_packages(spark, dataset).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_approx_buyer_reach_close_to_exact(spark, dataset):
    base = reports.base_extraction(spark, dataset).where(
        (F.col("outcome") == "Failed") & F.col("buyer_account_id").isNotNull()
    )
    exact = {(r[0], r[1]): r[2] for r in base.groupBy("month", "market_code").agg(F.count_distinct("buyer_account_id")).collect()}
    got = {(r[0], r[1]): r[2] for r in reports.approx_buyer_reach(spark, dataset).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_approx_quantiles_within_rank_error(spark, dataset, lagged_rows):
    per_pkg = lagged_rows.groupBy("month", "market_code", "outcome", "tracking_reference").agg(
        F.min("lag_days").alias("d")
    )
    values: dict = {}
    for r in per_pkg.collect():
        values.setdefault((r[0], r[1], r[2]), []).append(r[4])
    for r in reports.approx_lag_quantiles(spark, dataset).collect():
        xs = values[(r[0], r[1], r[2])]
        n = len(xs)
        assert r["packages"] == n
        for q, v in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            assert v in xs
            assert sum(x <= v for x in xs) >= (q - 0.01) * n
            assert sum(x >= v for x in xs) >= (1 - q - 0.01) * n


def test_sampled_fd_ratio_keeps_whole_packages_and_every_cell(spark, dataset):
    base = reports.base_extraction(spark, dataset)
    cells = {(r[0], r[1]) for r in base.select("month", "market_code").distinct().collect()}
    out = reports.sampled_fd_ratio(spark, dataset).collect()
    assert {(r[0], r[1]) for r in out} == cells
    total = base.select("tracking_reference", "market_code").distinct().count()
    sampled = sum(r["sampled_packages"] for r in out)
    # A tenth of the packages, within five standard deviations of a binomial draw.
    assert abs(sampled - 0.1 * total) <= 5 * math.sqrt(total * 0.09) + 1
    for r in out:
        if r["est_fd_ratio_pct"] is not None:
            assert 0.0 <= r["est_fd_ratio_pct"] <= 100.0


def _best_isotonic(ratios, weights):
    """Exhaustive search over contiguous block partitions with non-decreasing means."""
    n = len(ratios)
    best = None
    for cuts in itertools.product([0, 1], repeat=n - 1):
        blocks, start = [], 0
        for i, c in enumerate(cuts, start=1):
            if c:
                blocks.append((start, i))
                start = i
        blocks.append((start, n))
        means = [
            sum(ratios[i] * weights[i] for i in range(a, b)) / sum(weights[i] for i in range(a, b)) for a, b in blocks
        ]
        if any(m2 < m1 - 1e-15 for m1, m2 in zip(means, means[1:])):
            continue
        fit = [m for (a, b), m in zip(blocks, means) for _ in range(a, b)]
        cost = sum(w * (f - r) ** 2 for f, r, w in zip(fit, ratios, weights))
        if best is None or cost < best[0] - 1e-15:
            best = (cost, fit)
    return best[1]


def test_changepoint_matches_brute_force(spark, dataset, lagged_rows):
    weekly = interventions.weekly_tail_monitor(lagged_rows)
    series: dict = {}
    for r in weekly.where(F.col("tail_share_pct").isNotNull()).collect():
        series.setdefault(r["market_code"], []).append((r["week"], r["tail_fd_packages"] / r["fd_packages"]))
    got = {r["market_code"]: r for r in breakdowns.tail_share_changepoint(weekly).collect()}
    expected_markets = {m for m, s in series.items() if len(s) >= 4}
    assert set(got) == expected_markets
    for m in expected_markets:
        s = sorted(series[m])
        xs = [x for _, x in s]
        best = None
        for k in range(3, len(xs)):
            a, b = xs[: k - 1], xs[k - 1 :]
            ma, mb = sum(a) / len(a), sum(b) / len(b)
            cost = sum((x - ma) ** 2 for x in a) + sum((x - mb) ** 2 for x in b)
            if best is None or cost < best[0] - 1e-12:
                best = (cost, s[k - 1][0], ma, mb)
        assert got[m]["change_week"] == best[1]
        assert got[m]["cost"] == pytest.approx(best[0], abs=1e-9)
        assert got[m]["mean_before"] == pytest.approx(best[2])
        assert got[m]["mean_after"] == pytest.approx(best[3])


def test_risk_model_beats_chance_on_held_out_packages(spark, dataset):
    rows = {r["split"]: r for r in reports.fd_risk_model(spark, dataset).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["test"]["rows"] > 0
    assert rows["test"]["auc"] > 0.6


def test_open_scores_cover_open_packages_once(spark, dataset):
    scores = reports.open_package_fail_scores(spark, dataset)
    t = load_tables(spark, dataset)
    open_pkgs = extract.open_packages(t.fulfillment, t.logistics).where(
        F.col("tts_time").isNotNull() & (F.col("days_since_tts") >= 0)
    )
    got = [(r[0], r[1]) for r in scores.select("tracking_reference", "market_code").collect()]
    assert len(got) == len(set(got)) == open_pkgs.count()
    assert scores.where((F.col("fail_probability") < 0) | (F.col("fail_probability") > 1)).count() == 0


def test_segments_assign_every_buyer_once(spark, dataset, lagged_rows):
    seg = reports.buyer_failure_segments(spark, dataset)
    buyers = lagged_rows.where(F.col("buyer_account_id").isNotNull()).select("buyer_account_id", "market_code").distinct()
    assert seg.count() == buyers.count() == seg.select("buyer_account_id", "market_code").distinct().count()
    assert seg.where(F.col("segment").isNull()).count() == 0


def test_forecast_is_bounded_share(spark, dataset):
    for r in reports.tail_share_forecast(spark, dataset).collect():
        assert 0.0 <= r["forecast_tail_share_pct"] <= 100.0
        assert (r["forecast_week"] - r["last_week"]).days == 7
