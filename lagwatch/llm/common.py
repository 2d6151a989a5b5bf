"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwatch.workdir import work_root


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus table of a folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{root}/documents.parquet")


def quoted(column: str) -> str:
    """A column's name as an expression, whatever signs it holds."""
    return "`" + column.replace("`", "``") + "`"


def drawn(share: float, *of: str) -> Column:
    """Whether a row belongs to a repeatable sample of about ``share`` of all rows, by a hash of ``of``."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 52)) < F.lit(int(min(1.0, share) * (1 << 52)))


def stored(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs a reread and not the whole lineage.  Rows of many megabytes
    need few ``rows_per_file`` (0: no limit), since a task holds thousands of
    rows of one file at once, but never those of two.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/lagwatch-llm/{label}-{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_runs(batches: Iterator[pd.DataFrame], *keys: str) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup sorted batches so that rows with equal keys are never split.

    Yields rows together with the places where a new key starts, closed by the
    number of rows.  Only the last, perhaps unfinished key of a batch waits for
    the next one.
    """
    waiting: list[pd.DataFrame] = []

    def starts(rows: pd.DataFrame) -> np.ndarray:
        new = np.zeros(len(rows), dtype=bool)
        new[0] = True
        for key in keys:
            values = rows[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not len(batch):
            continue
        last = starts(batch)[-1]
        goes_on = waiting and all(waiting[-1][k].iloc[-1] == batch[k].iloc[0] for k in keys)
        if waiting and not (goes_on and last == 0):
            head = pd.concat([*waiting, batch.iloc[:last]], ignore_index=True)
            yield head, np.append(starts(head), len(head))
            waiting = []
        elif not waiting and last:
            head = batch.iloc[:last]
            yield head, np.append(starts(head), len(head))
        waiting.append(batch.iloc[last:])
    if waiting:
        rest = pd.concat(waiting, ignore_index=True)
        yield rest, np.append(starts(rest), len(rest))
