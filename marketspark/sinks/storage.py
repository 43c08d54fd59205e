"""Writing market tables: appends, per-year replacement, snapshots and key merges.

Tables are Parquet folders.  Appends and partition overwrites are the
writer's own atomic per-task commits, so a lost executor's task is simply
rerun.  Tables that Parquet cannot update in place (moving averages, merged
bars) are written as a new snapshot folder next to the previous one.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark import schemas
from marketspark.operators.bars import STOCK
from marketspark.operators.indicators import with_moving_averages


def append_table(df: DataFrame, location: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Append rows as they are (no duplicate check), like an INSERT.

    For ``jdbc``, ``location`` is the connection URL and ``options`` must
    name the ``dbtable``; rows are written in batches per partition.
    """
    writer = df.write.mode("append").format(fmt).options(**(options or {}))
    if fmt == "jdbc":
        writer.option("url", location).save()
    else:
        writer.save(location)


def append_quotes(rows: DataFrame, location: str) -> None:
    """Append rows to the quotes table; columns it lacks are stored null."""
    cols = [
        F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schemas.QUOTES.fields
    ]
    append_table(rows.select(*cols), location)


def replace_calendar_years(calendar: DataFrame, location: str) -> None:
    """Store the calendar partitioned by year, replacing only the years present.

    Dynamic partition overwrite rewrites exactly the year folders that
    ``calendar`` has rows for; a year with no listed dates produces no rows
    and so keeps whatever was stored before.
    """
    (
        calendar.withColumn("year", F.year("date"))
        .repartition("year")
        .sortWithinPartitions("date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(location)
    )


def read_calendar(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(schemas.CALENDAR).parquet(location).select("date", "day_of_stock", "other")


def new_snapshot(location: str) -> str:
    """Path of a new snapshot folder under ``location``; names sort by time."""
    now = dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(location, f"snapshot-{now}-{uuid.uuid4().hex[:6]}")


def latest_snapshot(spark: SparkSession, location: str) -> str | None:
    """The newest completely written snapshot under ``location``, None without one."""
    done = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(location, "snapshot-*", "_SUCCESS"))
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return max((f.getPath().getParent().toString() for f in found or []), default=None)


def refresh_moving_averages(bars: DataFrame, stock_codes: list[str] | None, location: str) -> str:
    """Recompute the six calendar-day averages of the chosen stocks; write a new snapshot.

    Every input row is written once per occurrence.  Rows of chosen stocks
    get fresh ``ma*`` values computed over their de-duplicated bars; all
    other rows and columns are copied unchanged.  ``stock_codes=None``
    chooses every stock.  Returns the snapshot path.
    """
    chosen = F.lit(True) if stock_codes is None else F.col(STOCK).isin(stock_codes)
    picked = bars.where(chosen).repartition(STOCK).drop(*schemas.MA_COLUMNS)
    out = with_moving_averages(picked, copies=True).select(*schemas.BAR_COLUMNS)
    if stock_codes is not None:
        out = out.unionByName(bars.where(~chosen | F.col(STOCK).isNull()).select(*schemas.BAR_COLUMNS))
    path = new_snapshot(location)
    out.write.parquet(path)
    return path


def fill_kd_values(bars: DataFrame, computed: DataFrame, location: str) -> str:
    """Write a new snapshot of ``bars`` with missing K and D taken from ``computed``; all else unchanged."""
    fresh = computed.select(STOCK, "date", F.col("k_value").alias("_k"), F.col("d_value").alias("_d"))
    filled = bars.join(fresh, [STOCK, "date"], "left").withColumns({
        "k_value": F.coalesce("k_value", "_k"), "d_value": F.coalesce("d_value", "_d"),
    })
    path = new_snapshot(location)
    filled.select(*schemas.BAR_COLUMNS).write.parquet(path)
    return path


MERGED_BAR_COLUMNS = (
    "stock_code", "date", "volume", "turnover", "open", "high", "low", "close", "change",
    "change_signed", "trade_count", "seq",
)


def merge_bars(existing: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Merge parsed daily rows into a bar table keyed by ``(stock_code, date)``.

    For each key the row from the highest ``seq`` wins, and within one
    payload the last element (``position``) does; stored rows carry no
    position and lose a tie only to the same payload's own rows, which hold
    the same values.  Re-merging the same input gives the same table.
    """
    new = candidates.select(*MERGED_BAR_COLUMNS, F.col("position").cast("int"))
    if existing is not None:
        new = new.unionByName(existing.select(*MERGED_BAR_COLUMNS, F.lit(None).cast("int").alias("position")))
    w = Window.partitionBy(STOCK, "date").orderBy(F.col("seq").desc(), F.col("position").desc_nulls_last())
    return new.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*MERGED_BAR_COLUMNS)


def upsert_bars(spark: SparkSession, candidates: DataFrame, location: str, current: str | None = None) -> str:
    """Merge ``candidates`` into the snapshot at ``current`` (if any); write and return a new snapshot."""
    existing = spark.read.parquet(current) if current else None
    path = new_snapshot(location)
    merge_bars(existing, candidates).write.parquet(path)
    return path
