"""The package join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lagwatch.config import PACKAGE_KEY


def package_join(fulfillment: DataFrame, logistics: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join on the two-column package key.

    Both inputs grow with the number of packages, so no broadcast is forced:
    Spark shuffles both sides on the key (or adaptive execution switches to a
    broadcast at run time when one side turns out small).  Rows are not
    deduplicated: repeated rows multiply, and counts downstream are distinct.
    """
    return fulfillment.join(logistics, list(PACKAGE_KEY), how)
