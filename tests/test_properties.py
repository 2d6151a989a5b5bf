"""Cross-report laws: shares add up, the summary agrees with the distribution,
repeated rows and older snapshots change no count."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from lagwatch import reports
from lagwatch.plans import distributions, extract
from lagwatch.sources import load_tables


def test_shares_sum_to_hundred(spark, dataset):
    sums = defaultdict(float)
    for r in reports.tts_lag_distribution(spark, dataset).collect():
        sums[(r["month"], r["market_code"], r["outcome"])] += r["pct_of_outcome_packages"]
    assert all(abs(v - 100.0) <= 0.04 for v in sums.values())
    conc = defaultdict(lambda: [0.0, 0.0, 0, 0])
    for r in reports.fd_concentration_summary(spark, dataset).collect():
        c = conc[(r["month"], r["market_code"])]
        c[0] += r["fd_concentration_pct"] or 0.0
        c[1] += r["sd_concentration_pct"] or 0.0
        c[2] += r["fd_packages"]
        c[3] += r["sd_packages"]
    for fd_sum, sd_sum, fd, sd in conc.values():
        assert fd == 0 or abs(fd_sum - 100.0) <= 0.04
        assert sd == 0 or abs(sd_sum - 100.0) <= 0.04


def test_summary_unpivots_to_distribution(spark, dataset):
    summary = reports.fd_concentration_summary(spark, dataset).collect()
    dist = {
        (r["month"], r["market_code"], r["outcome"], r["time_lag_bucket"]): r["package_count"]
        for r in reports.tts_lag_distribution(spark, dataset).collect()
    }
    unpivoted = {}
    for r in summary:
        for outcome, col in (("Failed", "fd_packages"), ("Delivered", "sd_packages")):
            if r[col]:
                unpivoted[(r["month"], r["market_code"], outcome, r["time_lag_bucket"])] = r[col]
    assert unpivoted == dist


def test_summary_is_ordered(spark, dataset):
    order = ["1 day", *[f"{i} days" for i in range(2, 8)], "8 days and above"]
    rows = [(r[0], r[1], order.index(r[2])) for r in reports.fd_concentration_summary(spark, dataset).collect()]
    assert rows == sorted(rows)


def test_repeated_rows_and_older_snapshots_change_no_count(spark, dataset):
    t = load_tables(spark, dataset)
    newest_f = t.fulfillment.select(F.max("ds")).first()[0]
    newest_l = t.logistics.select(F.max("ds")).first()[0]
    doubled_f = t.fulfillment.unionByName(t.fulfillment.where(F.col("ds") == newest_f))
    doubled_l = t.logistics.unionByName(t.logistics.where(F.col("ds") == newest_l))
    plain = distributions.fd_concentration_summary(extract.base_extraction(t.fulfillment, t.logistics))
    doubled = distributions.fd_concentration_summary(extract.base_extraction(doubled_f, doubled_l))
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, doubled.collect()))


def test_block_candidates_and_late_only_partition_the_block_list(spark, dataset):
    t = load_tables(spark, dataset)
    pairs = {(r[0], r[1]) for r in t.block_list.select("buyer_account_id", "market_code").distinct().collect()}
    kept = {(r[0], r[1]) for r in reports.cod_block_candidates(spark, dataset).collect()}
    late = {(r[0], r[1]) for r in reports.late_only_buyers(spark, dataset).collect()}
    assert kept | (pairs & late) == pairs
    assert not kept & late


def test_block_rule_review_covers_each_market(spark, dataset):
    market = {r["market_code"]: r for r in reports.block_list_coverage(spark, dataset).collect()}
    totals = {}
    for r in reports.block_rule_review(spark, dataset).collect():
        assert (r["late_only_pct"] is None) == (r["with_failures"] == 0)
        assert r["late_only"] <= r["with_failures"] and r["with_failures"] + r["unseen"] <= r["listed"]
        sums = totals.setdefault(r["market_code"], [0, 0, 0, 0])
        for i, c in enumerate(("listed", "with_failures", "late_only", "unseen")):
            sums[i] += r[c]
    assert set(totals) == set(market)
    for code, sums in totals.items():
        m = market[code]
        # A buyer listed under several rules counts once per rule.
        assert all(s >= m[c] for s, c in zip(sums, ("listed", "with_failures", "late_only", "unseen")))
