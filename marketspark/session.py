"""Where jobs keep the tables and checkpoints they write.

Jobs write under the shared folder named by ``spark.checkpoint.dir``, so
every executor sees the same files and a lost executor's work can be redone
from them.  Only when the session names no such folder (a local session, as
in tests) is a fresh one created and set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local folder only if unset."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="marketspark-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written under the shared folder and read back, so later steps never redo its work."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
