"""The contact line against a day-by-day simulation."""

import datetime as dt
import random

import pytest

from lagwatch import reports
from lagwatch.plans import outlook
from lagwatch.plans.capacity import contact_capacity_replay, passage
from lagwatch.sources import load_tables
from tests.compare import spark_rows


def simulated(listed, capacity):
    """Each market's days one after the other."""
    for market in sorted({r["market_code"] for r in listed}):
        packages = sorted((r for r in listed if r["market_code"] == market), key=lambda r: (r["first"], r["tracking_reference"].encode()))
        reached, day = {}, packages[0]["first"]
        while day <= max(r["last"] for r in packages):
            on_list = [r for r in packages if r["tracking_reference"] not in reached and r["first"] <= day <= r["last"]]
            reached |= {r["tracking_reference"]: (day - r["first"]).days for r in on_list[:capacity]}
            day += dt.timedelta(days=1)
        left = [r for r in packages if r["tracking_reference"] not in reached]
        missed = [r for r in left if r["ended"]]
        failures = sum(r["failed"] for r in packages if r["tracking_reference"] in reached)
        yield (
            market, capacity, len(packages), len(reached), len(missed), len(left) - len(missed),
            failures, sum(r["failed"] for r in missed), round(sum(reached.values()) / len(reached), 9),
        )


def test_replay_equals_a_simulation_of_every_day(spark, dataset):
    t = load_tables(spark, dataset)
    contact = [trigger for trigger in outlook.TRIGGERS if trigger.name == "contact"]
    listed = outlook.listed_packages(t.fulfillment, t.logistics, triggers=contact).collect()
    expected = sorted(row for capacity in (1, 10, 100, 1000) for row in simulated(listed, capacity))
    assert spark_rows(reports.contact_capacity_replay(spark, dataset)) == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_lines_cut_into_many_stretches(spark, seed):
    """Packages made up for the test: far more than can be contacted, listed for up to three weeks."""
    rng = random.Random(seed)
    rows = []
    for n in range(700):
        first = dt.date(2026, 3, 1) + dt.timedelta(days=rng.choice([0, 0, 1, 2, 3, 40]))
        ended = rng.random() < 0.8
        rows.append((rng.choice("AAAB"), f"é{rng.random()}-{n}", first, first + dt.timedelta(days=rng.randint(0, 20)), ended, ended and rng.random() < 0.4))
    columns = "market_code string, tracking_reference string, first date, last date, ended boolean, failed boolean"
    table = spark.createDataFrame(rows, columns)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    try:
        found = spark_rows(contact_capacity_replay(table, [3, 17, 50]))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == sorted(row for capacity in (3, 17, 50) for row in simulated(table.collect(), capacity))
    assert contact_capacity_replay(table.limit(0), [1]).count() == 0


def test_passage_holds_for_every_start():
    rng = random.Random(3)
    for _ in range(200):
        capacity, last = rng.randint(1, 4), [rng.randint(5, 12) for _ in range(rng.randint(1, 30))]
        moved, held = passage(5, last, capacity)
        for start in range(60):
            slot = 5 * capacity + start
            for day in last:
                slot += slot < (day + 1) * capacity
            assert slot - 5 * capacity == start + moved - sum(h <= start for h in held)
