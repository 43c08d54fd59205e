"""Reproducible shuffle of a corpus into shards of equal row counts.

Rows are numbered in the order of their ids.  A Feistel network permutes these
numbers: it is a bijection on a power of four at or above the row count, and a
number that leaves the range walks on along its cycle until it is back inside.
The place of every row, and the row at every place, can thus be computed alone
from the row count and the seed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.order import number_rows
from marketspark.llm.words import mix

ROUNDS = 6


def _keys(seed: int) -> np.ndarray:
    return mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003 % 2**64))


def permute(number: np.ndarray, rows: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """Where the permutation of ``0 .. rows - 1`` sends each number; with ``back``, where it came from."""
    half = np.uint64(max(1, ((max(rows, 1) - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = _keys(seed)
    out = np.array(number, np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        if back:
            for key in keys[::-1]:
                left, right = right ^ (mix(left + key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (mix(right + key) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= np.uint64(rows)]
    return out.astype(np.int64)


def row_at(shard: np.ndarray, slot: np.ndarray, shards: int, rows: int, seed: int = 0) -> np.ndarray:
    """The global row number stored in each slot of each shard."""
    return permute(np.asarray(slot) * shards + np.asarray(shard), rows, seed, back=True)


def shuffled_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Row counts of shards differ by one at most.  Equal or null keys keep their
    rows, each with a place of its own; an empty table stays empty.  Columns
    named ``shard`` or ``slot`` are replaced, all others stay.  Pass only the columns
    needed: they are sorted by ``key`` across the cluster.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    numbered = number_rows(rows.select(F.struct(*kept).alias("kept"), F.col(key).alias("key")), "key")
    total = numbered.count()

    @F.arrow_udf("long")
    def place(row: pa.Array) -> pa.Array:
        return pa.array(permute(row.to_numpy(zero_copy_only=False), total, seed))

    placed = numbered.select("kept", place("row").alias("place"))
    return placed.select(
        "kept.*",
        (F.col("place") % shards).cast("int").alias("shard"),
        F.expr(f"place div {shards}").alias("slot"),
    )
