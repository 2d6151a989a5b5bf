"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the scale folders (``sf0.001``, ``sf0.01``, ``sf0.1``) and
``odd`` is taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("fulfillment_core", "logistics_detail", "tracking_updates", "cod_block_list")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="lagwatch-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lagwatch-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def work_dir():
    return tempfile.mkdtemp(prefix="lagwatch-work-")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def dataset(request):
    """Folder of one test dataset: a regular scale and the one with odd rows."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_root(), "sf0.001")


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each input table as a view under its own name."""
    if folder not in _DUCK:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        _DUCK[folder] = con
    return _DUCK[folder]
