"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame

from tests.conftest import duck


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted(
        (tuple(_norm(v) for v in r) for r in df.collect()),
        key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r),
    )


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` holds exactly the rows of ``sql`` run over ``folder``."""
    cursor = duck(folder).execute(sql)
    columns = [d[0] for d in cursor.description]
    assert list(df.columns) == columns
    got = spark_rows(df)
    want = sorted(
        (tuple(_norm(v) for v in r) for r in cursor.fetchall()),
        key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r),
    )
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
