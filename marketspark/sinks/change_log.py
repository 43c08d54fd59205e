"""A table of changed records that grows batch by batch, with the last record of every key kept.

A store is a folder of batches, named by a number that only rises.  A batch
holds the rows it received, the changes they make to the result, and the last
record of every key after it.  The last records are written at the end, and
without them a batch does not exist: an interrupted one is done again under a
new name, and one that is finished is never done twice.

A record that arrives after later ones of its key changes its own result and
that of the record after it.  Only then are stored rows read again, from the
record before it on, and only for that key.  A change that no longer holds is
taken back by a row with ``kept`` false, so nothing stored is ever rewritten.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.joins import small_side
from marketspark.operators.changes import changed_rows


def finished_batches(spark: SparkSession, store: str, written_last: str = "last") -> dict[int, str]:
    """Folders of the finished batches under ``store`` by number, in order."""
    done = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(store, "batch-*", written_last, "_SUCCESS"))
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    folders: dict[int, str] = {}
    for folder in sorted(f.getPath().getParent().getParent().toString() for f in found):
        folders.setdefault(int(folder.rsplit("/", 1)[1].split("-")[1]), folder)
    return folders


def new_batch(store: str, number: int) -> str:
    """A new folder for batch ``number``; an earlier attempt that was interrupted stays unread."""
    return os.path.join(store, f"batch-{number:019d}-{uuid.uuid4().hex[:8]}")


def record_batch(
    rows: DataFrame, store: str, number: int, values: Sequence[str], order: Sequence[str], key: str = "stock_code"
) -> None:
    """Add ``rows`` to the store as batch ``number``, unless that batch is finished.

    A record is kept when its ``values`` differ from those of its key's record
    before it by ``order``, in this batch or an earlier one.  ``order`` must name
    each record; rows equal in it are copies.  If there is a column
    ``reject_reason``, rows that have one are stored but take no part.
    """
    spark = rows.sparkSession
    done = finished_batches(spark, store)
    if number in done:
        return
    earlier = [done[n] for n in done if n < number]
    folder = new_batch(store, number)
    rows.write.parquet(os.path.join(folder, "rows"))
    received = _accepted(spark.read.schema(rows.schema).parquet(os.path.join(folder, "rows")))
    place = F.struct(*order)
    last = received.limit(0)
    if earlier:
        last = spark.read.schema(received.schema).parquet(os.path.join(earlier[-1], "last"))
    earliest = _at_end(received, key, order[0], F.min) if earlier else last
    first = earliest.groupBy(key).agg(F.min(place).alias("_first"))
    touched = last.join(first, key)
    before = touched.where(place < F.col("_first")).select(*received.columns)
    late = touched.where(place >= F.col("_first")).select(key, "_first")
    if earlier and not late.isEmpty():
        stored = _accepted(spark.read.schema(rows.schema).parquet(*(os.path.join(f, "rows") for f in earlier)))
        stored = stored.join(late, key)
        start = stored.where(place < F.col("_first")).groupBy(key).agg(F.max(place).alias("_from"))
        again = stored.join(start, key, "left").where(F.col("_from").isNull() | (place >= F.col("_from")))
        before = before.unionByName(again.select(*received.columns))
    held = changed_rows(before, values, order, key)
    now = changed_rows(before.unionByName(received), values, order, key)
    added = now.join(held.select(*order), [*order], "left_anti").withColumn("kept", F.lit(True))
    gone = held.join(now.select(*order), [*order], "left_anti").withColumn("kept", F.lit(False))
    changes = added.unionByName(gone).select(*received.columns, "kept", F.lit(number).cast("long").alias("batch"))
    changes.write.parquet(os.path.join(folder, "changes"))
    newest = F.max_by(F.struct(*received.columns), place).alias("_row")
    latest = _at_end(last.unionByName(received), key, order[0], F.max)
    latest.groupBy(key).agg(newest).select("_row.*").write.parquet(os.path.join(folder, "last"))


def _at_end(rows: DataFrame, key: str, by: str, end: Callable[[str], Column]) -> DataFrame:
    """The rows at each key's first or last ``by`` (``end``: ``F.min`` or ``F.max``).

    Whole records can only be compared by sorting them; these few rows are left to sort.
    """
    ends = small_side(rows.groupBy(F.col(key).alias("_key")).agg(end(by).alias("_end")))
    return rows.join(ends, F.col(key).eqNullSafe(F.col("_key")) & (F.col(by) == F.col("_end")), "left_semi")


def _accepted(rows: DataFrame) -> DataFrame:
    if "reject_reason" not in rows.columns:
        return rows
    return rows.where("reject_reason is null").drop("reject_reason")


def changed_records(spark: SparkSession, store: str, order: Sequence[str]) -> DataFrame:
    """All records that the store keeps; ``order`` names a record."""
    folders = list(finished_batches(spark, store).values())
    if not folders:
        raise ValueError(f"nothing is stored under {store}")
    changes = spark.read.parquet(*(os.path.join(folder, "changes") for folder in folders))
    gone = changes.where("not kept").select(*(F.col(c).alias(f"_{c}") for c in order), F.col("batch").alias("_batch"))
    same = reduce(lambda a, b: a & b, (F.col(c) == F.col(f"_{c}") for c in order))
    return changes.where("kept").join(gone, same & (F.col("_batch") > F.col("batch")), "left_anti").drop("kept", "batch")


def received_rows(spark: SparkSession, store: str) -> DataFrame:
    """All rows that the store received, rejected ones and copies included."""
    return spark.read.parquet(*(os.path.join(folder, "rows") for folder in finished_batches(spark, store).values()))
