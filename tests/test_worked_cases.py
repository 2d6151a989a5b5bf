"""Lag reports over packages whose results were worked out by hand, one rule per package."""

import datetime as dt

import pytest

from lagwatch import reports
from lagwatch.sources.schemas import FULFILLMENT_SCHEMA, LOGISTICS_SCHEMA
from tests.compare import spark_rows

FAILED = "DELIVERY_FAILED"
STAGES = {
    "rts": "stage1_rts_ts",
    "rts_u": "stage1_rts_updated_ts",
    "tts": "stage1_tts_ts",
    "tts_u": "stage1_tts_updated_ts",
    "fd": "stage1_delivery_failed_ts",
    "fd_u": "stage1_delivery_failed_updated_ts",
    "sd1": "stage1_delivered_ts",
    "sd2": "stage2_delivered_ts",
    "sd3": "stage3_delivered_ts",
    "sd_u": "stage1_delivered_updated_ts",
}
USUAL = {
    "ds": "20260810", "market": "MARKET_1", "date": "05-01 00:00", "status": "DELIVERED", "sla": "Within", "days": 1,
    "rts": "05-01 08:00", "tts": "05-02 12:00", "sd1": "05-04 12:00",
}
# What differs from the usual package, and its rows in the extract.  Times are month-day hour:minute.
CASES = [
    ({"sd1": "05-02 18:00"}, 1),  # day 0 shares the first bucket
    ({"sd1": "05-03 12:00", "tts_u": "05-01 12:00"}, 1),  # an older updated time loses
    ({"tts": "05-02 23:00", "sd1": "05-04 01:00"}, 1),  # 26 hours cross two dates
    ({"sd3": "05-05 12:00"}, 1),  # the latest variant wins
    ({"tts": None, "tts_u": "05-03 12:00", "sd1": None, "sd2": "05-05 12:00"}, 1),  # missing variants are skipped
    ({"status": FAILED, "fd": "05-09 12:00"}, 1),  # last single-day bucket
    ({"status": FAILED, "fd": "05-09 12:00", "fd_u": "05-10 12:00"}, 1),  # first day of the tail
    ({"status": FAILED, "fd": "06-01 12:00", "days": 2}, 1),  # two days still comply
    ({"fd": "05-03 12:00", "sd_u": "05-10 12:00"}, 1),  # the status picks the end time
    ({"sd1": "05-02 09:00", "rts_u": "05-02 08:00"}, 1),  # hours before pickup, same day
    ({"sd1": "05-01 20:00"}, 1),  # negative lag
    ({"status": FAILED}, 1),  # no fallback to the delivery time
    ({"tts": None}, 1),
    ({"status": FAILED, "rts": None, "fd": "05-04 12:00"}, 1),
    ({"sla": "Breach"}, 0),
    ({"days": 3}, 0),
    ({"days": None}, 0),
    ({"status": "IN_TRANSIT"}, 0),
    ({"market": "MARKET_5"}, 0),
    ({"l_market": "MARKET_2"}, 0),  # markets must agree
    ({"ds": "20260809"}, 0),  # older snapshot
    ({"date": "07-31 23:59", "rts": "08-01 08:00", "tts": "08-02 12:00", "sd1": "08-04 12:00"}, 1),  # the last day counts whole
    ({"date": "08-01 00:03"}, 0),
    ({"status2": "DELIVERED"}, 2),  # two items, one package
    ({"status2": FAILED, "fd": "05-06 12:00", "sd1": "05-06 12:00"}, 2),  # both outcomes, one package in the total
]

SUMMARY = [
    ("2026-05", "MARKET_1", "1 day", 0, 3, 3, 0.0, 0.0, 33.33),
    ("2026-05", "MARKET_1", "2 days", 1, 3, 4, 25.0, 20.0, 33.33),
    ("2026-05", "MARKET_1", "3 days", 0, 1, 1, 0.0, 0.0, 11.11),
    ("2026-05", "MARKET_1", "4 days", 1, 1, 1, 100.0, 20.0, 11.11),
    ("2026-05", "MARKET_1", "7 days", 1, 0, 1, 100.0, 20.0, 0.0),
    ("2026-05", "MARKET_1", "8 days and above", 2, 1, 3, 66.67, 40.0, 11.11),
    ("2026-07", "MARKET_1", "2 days", 0, 1, 1, 0.0, None, 100.0),
]
FROM_READY = [
    ("2026-05", "Delivered", "1 day", 3, 27.27),
    ("2026-05", "Delivered", "2 days", 1, 9.09),
    ("2026-05", "Delivered", "3 days", 3, 27.27),
    ("2026-05", "Delivered", "4 days", 2, 18.18),
    ("2026-05", "Delivered", "5 days", 1, 9.09),
    ("2026-05", "Delivered", "8 days and above", 1, 9.09),
    ("2026-05", "Failed", "5 days", 1, 25.0),
    ("2026-05", "Failed", "8 days and above", 3, 75.0),
    ("2026-07", "Delivered", "3 days", 1, 100.0),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def time(text):
        return text and dt.datetime.strptime(f"2026-{text}", "%Y-%m-%d %H:%M")

    def write(rows, schema, name):
        full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{root}/{name}.parquet")

    root = tmp_path_factory.mktemp("worked")
    packages, journeys = [], []
    for number, (changes, _) in enumerate(CASES):
        case = USUAL | changes
        key = {"tracking_reference": f"P{number}", "market_code": case["market"], "ds": case["ds"]}
        row = {"fulfillment_date": time(case["date"]), "sla_performance_flag": case["sla"], "order_to_rts_days": case["days"]}
        packages += [key | row | {"terminal_delivery_status": case[s]} for s in ("status", "status2") if s in case]
        journeys.append(key | {"market_code": case.get("l_market", case["market"])} | {c: time(case.get(s)) for s, c in STAGES.items()})
    write(packages, FULFILLMENT_SCHEMA, "fulfillment_core")
    write(journeys, LOGISTICS_SCHEMA, "logistics_detail")
    return str(root)


def test_extract_has_the_expected_rows(spark, folder):
    found = [r["tracking_reference"] for r in reports.base_extraction(spark, folder).collect()]
    assert [found.count(f"P{i}") for i in range(len(CASES))] == [rows for _, rows in CASES]


def test_concentration_summary(spark, folder):
    assert spark_rows(reports.fd_concentration_summary(spark, folder)) == SUMMARY


def test_lag_distributions(spark, folder):
    def distribution(report):
        return spark_rows(report(spark, folder).drop("market_code"))

    assert distribution(reports.rts_lag_distribution) == FROM_READY
    from_pickup = [(m, o, b, n, p) for m, _, b, fd, sd, _, _, fp, sp in SUMMARY for o, n, p in (("Delivered", sd, sp), ("Failed", fd, fp)) if n]
    assert distribution(reports.tts_lag_distribution) == sorted(from_pickup)
