"""The technical-analysis bar table, filled from daily history run by run.

A run merges newly parsed days into the stored table and writes a new snapshot.
Averages and K and D are worked out again only for stocks with a changed day,
from the first such day on; everything before it and all other stocks keep their
stored values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark import schemas
from marketspark.functions.partitions import dealt
from marketspark.operators.bars import STOCK
from marketspark.operators.indicators import KD_BARS, with_kd_values, with_moving_averages
from marketspark.schemas import MA_COLUMNS, MA_WINDOWS
from marketspark.sinks.change_log import finished_batches, new_batch
from marketspark.sinks.storage import merge_bars

PRICES = ("open", "high", "low", "close")
INDICATORS = ("k_value", "d_value", *MA_COLUMNS)
DAY_COLUMNS = (STOCK, "date", *PRICES, "volume")
LAST = "table"


def _readable() -> Column:
    """A day without readable prices has no bar; its row is kept so that it can replace an earlier one."""
    return F.least(*(F.coalesce(name, F.lit(0.0)) for name in PRICES)) > 0


def _recomputed(days: DataFrame, since: DataFrame, rows: int) -> DataFrame:
    """Bars from each stock's first changed day on (``since``: stock, ``_since``), with fresh indicators.

    Earlier bars are read only as far as a window reaches back.  ``rows`` is the number
    of ``days`` at most: every indicator sorts the bars, so it sets the number of tasks.
    """
    bars = dealt(days.where(_readable()).join(since, STOCK), rows, STOCK).withColumn("known", F.col("date") < F.col("_since"))
    back = F.row_number().over(Window.partitionBy(STOCK, "known").orderBy(F.col("date").desc()))
    near = (F.date_diff("_since", "date") < max(MA_WINDOWS)) | (F.col("_back") < KD_BARS)
    reached = bars.withColumn("_back", back).where(~F.col("known") | near).drop("_back", "_since")
    fresh = with_kd_values(with_moving_averages(reached.drop(*MA_COLUMNS), MA_WINDOWS))
    return fresh.where("not known").select(*DAY_COLUMNS, *INDICATORS)


def update_analysis_table(candidates: DataFrame, location: str, number: int) -> None:
    """Merge parsed daily rows into the table at ``location`` as its snapshot ``number``.

    ``candidates`` follow all rows of earlier snapshots: their days replace stored ones.
    """
    spark = candidates.sparkSession
    done = finished_batches(spark, location, LAST)
    if number in done:
        return
    folder = new_batch(location, number)
    merge_bars(None, candidates).select(*DAY_COLUMNS).write.parquet(os.path.join(folder, "days"))
    new = spark.read.parquet(os.path.join(folder, "days"))
    if not done:
        days, stored = new, None
        since = new.groupBy(STOCK).agg(F.min("date").alias("_since"))
    else:
        stored = spark.read.parquet(os.path.join(list(done.values())[-1], LAST))
        values = [name for name in DAY_COLUMNS if name not in (STOCK, "date")]
        old = stored.select(STOCK, "date", F.struct(*values).alias("_old"))
        differs = new.join(old, [STOCK, "date"], "left").where(~F.struct(*values).eqNullSafe(F.col("_old")))
        changed = differs.select(*DAY_COLUMNS)
        since = changed.groupBy(STOCK).agg(F.min("date").alias("_since"))
        kept = stored.join(changed.select(STOCK, "date"), [STOCK, "date"], "left_anti")
        days = kept.unionByName(changed, allowMissingColumns=True)
    if stored is None:
        days = days.select(*DAY_COLUMNS, *(F.lit(None).cast("double").alias(name) for name in INDICATORS))
    fresh = _recomputed(days, since, new.count() + (stored.count() if stored else 0))
    # Stored values stay before a stock's first changed day; days without a bar have none.
    rest = days.join(since, STOCK, "left").where(F.col("_since").isNull() | (F.col("date") < F.col("_since")) | ~_readable())
    rest = rest.select(*DAY_COLUMNS, *(F.when(_readable(), F.col(name)).alias(name) for name in INDICATORS))
    fresh.unionByName(rest).write.parquet(os.path.join(folder, LAST))


def read_analysis_table(spark: SparkSession, location: str) -> DataFrame:
    """The bars of the newest snapshot."""
    done = finished_batches(spark, location, LAST)
    if not done:
        return spark.createDataFrame([], schemas.BARS)
    return spark.read.parquet(os.path.join(list(done.values())[-1], LAST)).where(_readable()).select(*schemas.BAR_COLUMNS)
