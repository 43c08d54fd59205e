"""Signals of the running day: live quotes against the stored daily bars.

Each micro-batch stores which signals hold in its polls.  What a late poll adds
changes the first and last sighting and the count when the signals are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.operators.bars import STOCK
from marketspark.operators.indicators import KD_BARS, kd_signal
from marketspark.streaming.candles import read_parts


def poll_signals(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """``signals`` that hold in each poll of ``quotes`` (snapshots): ``stock_code, date, fetched_at, seq, signals``.

    A poll is its day's running bar, closing at the last price.  It is compared with
    the stock's latest bar before that day: 'gap_up' and 'gap_down' between their ranges,
    'golden_cross' and 'death_cross' by K and D that go on from the stored ones.
    Crossings need eight earlier bars and K and D of the latest.  Polls
    without a positive open, high, low and last price are left out.
    ``bars`` has one row per stock and date.
    """
    polls = quotes.where("open > 0 and high > 0 and low > 0 and last_price > 0")
    days = polls.select(STOCK, "date").distinct()
    last = ("high", "low", "k_value", "d_value")
    # Days asked for are sorted in between the bars; of a day's two rows the asking one comes first.
    known = bars.join(days.select(STOCK).distinct(), STOCK, "left_semi").select(STOCK, "date", F.struct(*last).alias("bar"))
    both = known.unionByName(days.withColumn("bar", F.lit(None).cast(known.schema["bar"].dataType)))
    earlier = Window.partitionBy(STOCK).orderBy("date", F.col("bar").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    numbered = both.withColumn("_bars", F.count("bar").over(earlier)).withColumn("_before", F.last("bar", True).over(earlier))
    # Eight earlier bars: those whose number is among the last eight before the day.
    near = Window.partitionBy(STOCK).orderBy(F.col("_bars") + F.col("bar").isNotNull().cast("int")).rangeBetween(-(KD_BARS - 2), 0)
    ready = numbered.withColumns({"_low": F.min("bar.low").over(near), "_high": F.max("bar.high").over(near)})
    context = ready.where("bar is null").select(STOCK, "date", "_bars", "_before", "_low", "_high")

    before = F.col("_before")
    low, high = F.least("_low", "low"), F.greatest("_high", "high")
    place = F.when(high > low, 100 * (F.col("last_price") - low) / (high - low)).otherwise(F.lit(50.0))
    k = (2 * before.k_value + place) / 3
    d = (2 * before.d_value + k) / 3
    cross = F.when(F.col("_bars") >= KD_BARS - 1, kd_signal(k, d, before.k_value, before.d_value))
    signals = F.array_compact(F.array(
        F.when(F.col("low") > before.high, "gap_up"), F.when(F.col("high") < before.low, "gap_down"), cross,
    ))
    return polls.join(context, [STOCK, "date"]).select(STOCK, "date", "fetched_at", "seq", signals.alias("signals"))


def read_signals(spark: SparkSession, store: str) -> DataFrame:
    """One row per stock, date and signal seen in any poll taken into ``store``; polls that landed twice count once.

    ``still_on`` tells whether the signal held in the day's latest poll.
    """
    polls = read_parts(spark, store).dropDuplicates(["seq"])
    latest = F.max(F.struct("fetched_at", "seq")).over(Window.partitionBy(STOCK, "date"))
    seen = polls.withColumn("_latest", latest["seq"] == F.col("seq")).withColumn("signal", F.explode("signals"))
    return seen.groupBy(STOCK, "date", "signal").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count(F.lit(1)).alias("polls"),
        F.max("_latest").alias("still_on"),
    )
