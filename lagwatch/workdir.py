"""Where jobs keep checkpoints, stream state and written tables.

Everything a job persists goes under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh private folder, since a machine-local folder is useless to executors on
other hosts.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set one only for a local session without it)."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="lagwatch-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def job_folder(spark: SparkSession, job: str, *identity: str) -> str:
    """A stable folder for one job over one input, under the work root.

    The input's identity is hashed into the name, so reruns over the same
    input find their previous checkpoints and outputs.
    """
    tag = hashlib.sha1("\x00".join(identity).encode()).hexdigest()[:16]
    return os.path.join(work_root(spark), "lagwatch", f"{job}-{tag}")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table once to the shared folder and read it back.

    Steps that use it several times don't compute it again, and a lost executor
    costs a reread.
    """
    path = os.path.join(work_root(df.sparkSession), "lagwatch", "intermediate", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
