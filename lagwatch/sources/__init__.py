"""Readers for the snapshot tables and the tracking feed."""

from lagwatch.sources.schemas import (
    BLOCK_LIST_SCHEMA,
    FULFILLMENT_SCHEMA,
    LOGISTICS_SCHEMA,
    TRACKING_SCHEMA,
)
from lagwatch.sources.tables import (
    Tables,
    latest_snapshot,
    load_tables,
    read_table,
)

__all__ = [
    "BLOCK_LIST_SCHEMA",
    "FULFILLMENT_SCHEMA",
    "LOGISTICS_SCHEMA",
    "TRACKING_SCHEMA",
    "Tables",
    "latest_snapshot",
    "load_tables",
    "read_table",
]
