"""Partition counts that follow the number of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# A task that sorts this many rows of a market table several times over needs some hundred MB.
TASK_ROWS = 200_000


def dealt(df: DataFrame, rows: int, *keys: str | Column) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``keys`` to as many partitions as that number asks for.

    Sorts and windows hold a partition at a time, so what a task needs stays the
    same when the table grows.  Windows over ``keys`` need no further shuffle.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)), *keys)
