"""Five-minute candles from live quotes, corrected when late quotes arrive.

Each micro-batch stores what its quotes say about their candles: first and last
price, extremes, the polls seen.  Such parts can be merged in any order, so the
candles are the same whether the quotes landed in one file or in many.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.operators.bars import STOCK, candle_color
from marketspark.sinks.change_log import finished_batches, new_batch

LENGTH = "5 minutes"
PARTS = "parts"


def candle_parts(quotes: DataFrame) -> DataFrame:
    """One row per stock and candle of ``quotes`` (snapshots), to be merged by :func:`merged_candles`."""
    at = F.struct("fetched_at", "seq", "last_price")
    return quotes.where("last_price > 0").groupBy(STOCK, F.window("fetched_at", LENGTH).alias("_window")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.max("last_price").alias("high"), F.min("last_price").alias("low"),
        F.max("trade_count").alias("traded"), F.collect_set("seq").alias("polls"),
    ).withColumn("start", F.col("_window.start")).drop("_window")


def merged_candles(parts: DataFrame) -> DataFrame:
    """Candles of all ``parts``: prices, volume, number of polls and colour.

    Quotes carry the day's running volume, so a candle's own volume is what its
    highest value adds to the day's earlier candles (0 if it adds nothing).  A
    poll that landed twice counts once.
    """
    whole = parts.groupBy(STOCK, "start").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max("traded").alias("traded"), F.size(F.array_distinct(F.flatten(F.collect_list("polls")))).cast("long").alias("polls"),
    )
    earlier = Window.partitionBy(STOCK, F.to_date("start")).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.max("traded").over(earlier), F.lit(0))
    candles = whole.withColumn("volume", F.greatest(F.coalesce("traded", F.lit(0)) - before, F.lit(0)))
    candles = candles.withColumns({"open": F.col("first.last_price"), "close": F.col("last.last_price")})
    color = candle_color(F.col("open"), F.col("close")).alias("color")
    return candles.select(STOCK, "start", "open", "high", "low", "close", "volume", "polls", color)


def record_parts(polls: DataFrame, store: str, parts: Callable[[DataFrame], DataFrame]) -> None:
    """Store ``parts`` of all newly landed ``polls`` (a streaming frame) under ``store``, each file once."""

    def take(batch: DataFrame, number: int) -> None:
        if number not in finished_batches(batch.sparkSession, store, PARTS):
            parts(batch).write.parquet(os.path.join(new_batch(store, number), PARTS))

    query = (
        polls.writeStream.foreachBatch(take).option("checkpointLocation", os.path.join(store, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_parts(spark: SparkSession, store: str) -> DataFrame:
    """All parts stored under ``store`` so far."""
    folders = finished_batches(spark, store, PARTS).values()
    if not folders:
        raise ValueError(f"nothing is stored under {store}")
    return spark.read.parquet(*(os.path.join(folder, PARTS) for folder in folders))


def record_candles(polls: DataFrame, store: str, quotes: Callable[[DataFrame], DataFrame]) -> None:
    """Take all newly landed ``polls`` (a streaming frame) into the candle parts at ``store``, each file once."""
    record_parts(polls, store, lambda batch: candle_parts(quotes(batch)))


def read_candles(spark: SparkSession, store: str) -> DataFrame:
    """The candles of everything taken into ``store`` so far."""
    return merged_candles(read_parts(spark, store))
