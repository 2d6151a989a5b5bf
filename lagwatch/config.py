"""Scope, stage layout and thresholds shared by every job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Markets analysed by default; other markets exist in the tables but are out of scope.
DEFAULT_MARKETS = ("MARKET_1", "MARKET_2", "MARKET_3", "MARKET_4")

# Fulfillment status literals and the outcome labels they map to.
STATUS_FAILED = "DELIVERY_FAILED"
STATUS_DELIVERED = "DELIVERED"
OUTCOME_FAILED = "Failed"
OUTCOME_DELIVERED = "Delivered"

# Journey stages: each stage time is the latest non-null of its variant columns.
STAGE_VARIANTS = {
    "rts": ("stage1_rts_ts", "stage1_rts_updated_ts"),
    "tts": ("stage1_tts_ts", "stage1_tts_updated_ts"),
    "fd": ("stage1_delivery_failed_ts", "stage1_delivery_failed_updated_ts"),
    "delivered": (
        "stage1_delivered_ts",
        "stage2_delivered_ts",
        "stage3_delivered_ts",
        "stage1_delivered_updated_ts",
    ),
}

# Wide logistics columns as (column, stage, variant) for the long event layout.
STAGE_COLUMNS = (
    ("stage1_rts_ts", "RTS", "primary"),
    ("stage1_rts_updated_ts", "RTS", "updated"),
    ("stage1_tts_ts", "TTS", "primary"),
    ("stage1_tts_updated_ts", "TTS", "updated"),
    ("stage1_delivery_failed_ts", "DELIVERY_FAILED", "primary"),
    ("stage1_delivery_failed_updated_ts", "DELIVERY_FAILED", "updated"),
    ("stage1_delivered_ts", "DELIVERED", "primary"),
    ("stage2_delivered_ts", "DELIVERED", "stage2"),
    ("stage3_delivered_ts", "DELIVERED", "stage3"),
    ("stage1_delivered_updated_ts", "DELIVERED", "updated"),
)

# Feed stage names in the tracking feed, keyed by the resolved-time column they feed.
FEED_STAGES = {
    "rts_time": "RTS",
    "tts_time": "TTS",
    "fd_time": "DELIVERY_FAILED",
    "delivered_time": "DELIVERED",
}

# Package identity: a reference is only unique within its market.
PACKAGE_KEY = ("tracking_reference", "market_code")

# Day buckets: lags of 0 or 1 day share the first bucket, 8 or more form the tail.
TAIL_FROM = 8
BUCKET_LABELS = (
    "1 day",
    "2 days",
    "3 days",
    "4 days",
    "5 days",
    "6 days",
    "7 days",
    "8 days and above",
)
TAIL_LABEL = BUCKET_LABELS[-1]


@dataclass(frozen=True)
class Scope:
    """Which rows of the snapshots a report looks at.

    The defaults reproduce the analysis window: four markets, SLA-compliant
    packages (flag exactly ``Within`` and at most two days from order to
    ready-to-ship) with a fulfillment date from January to July 2026.
    ``end`` is exclusive, so the last day is kept whole; None sets no upper
    limit.  A ``sla_flag`` of None switches the whole SLA rule off.
    """

    markets: tuple[str, ...] = DEFAULT_MARKETS
    sla_flag: str | None = "Within"
    max_order_to_rts_days: int = 2
    start: dt.date = dt.date(2026, 1, 1)
    end: dt.date | None = dt.date(2026, 8, 1)
    terminal_statuses: tuple[str, ...] = (STATUS_FAILED, STATUS_DELIVERED)
    open_statuses: tuple[str, ...] = ("IN_TRANSIT",)
    as_of: dt.date = dt.date(2026, 8, 10)
    baseline_months: tuple[str, str] = ("2026-05", "2026-07")


DEFAULT_SCOPE = Scope()
