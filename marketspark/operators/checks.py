"""Comparing two sources of daily bars, and testing signals against later prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions.joins import small_side
from marketspark.operators.bars import STOCK, by_stock_date
from marketspark.operators.calendar import open_days
from marketspark.operators.indicators import candle_class, kd_signal, with_moving_averages, with_volume_rank
from marketspark.operators.screens import ma_gap

COMPARED = ("open", "high", "low", "close", "volume")


def reconcile_bars(history: DataFrame, vendor: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stocks and days on which two sources of daily bars disagree or have no bar.

    ``history`` are parsed daily rows with ``seq`` and ``position`` (the latest of
    a stock's day counts), ``vendor`` bars that may repeat.  ``status`` is
    'only_history', 'only_bars', 'differs' (``differing`` names the values; prices
    are compared to two decimals, null only equals null) or 'no_bar': an open day
    between the stock's first and last date that neither has.

    Both sources are shuffled once, together: merging, comparing and the search
    for gaps all work on one stock's days.
    """
    values = lambda: F.struct(*(F.col(name) for name in COMPARED))
    ours = history.select(STOCK, "date", F.struct("seq", "position", values().alias("bar")).alias("ours"))
    ours = ours.withColumn("theirs", F.lit(None).cast(vendor.select(values()).schema[0].dataType))
    theirs = vendor.select(STOCK, "date", F.lit(None).cast(ours.schema["ours"].dataType).alias("ours"), values().alias("theirs"))
    both = ours.unionByName(theirs).repartition(STOCK).groupBy(STOCK, "date").agg(F.max("ours").alias("ours"), F.max("theirs").alias("theirs"))
    ours, theirs = F.col("ours.bar"), F.col("theirs")
    same = lambda name: (F.round(ours[name], 2) if name != "volume" else ours[name]).eqNullSafe(
        F.round(theirs[name], 2) if name != "volume" else theirs[name]
    )
    differing = F.array_compact(F.array(*(F.when(~same(name), F.lit(name)) for name in COMPARED)))
    nothing = F.array().cast("array<string>")
    status = F.when(theirs.isNull(), "only_history").when(F.col("ours").isNull(), "only_bars").when(F.size("differing") > 0, "differs")
    both = both.withColumn("differing", F.when(F.col("ours").isNotNull() & theirs.isNotNull(), differing).otherwise(nothing))
    own = F.struct("date", status.alias("status"), "differing", ours["close"].alias("history_close"), theirs["close"].alias("bar_close"))
    after = F.lead("date").over(by_stock_date())
    gap = F.when(F.date_diff(after, F.col("date")) > 1, F.sequence(F.date_add("date", 1), F.date_sub(after, 1))).otherwise(F.array().cast("array<date>"))
    missing = F.transform(
        F.col("_gap"),
        lambda day: F.struct(
            day.alias("date"), F.lit("no_bar").alias("status"), nothing.alias("differing"),
            F.lit(None).cast("double").alias("history_close"), F.lit(None).cast("double").alias("bar_close"),
        ),
    )
    rows = both.withColumn("_gap", gap).select(STOCK, F.inline(F.concat(F.array(own), missing))).where("status is not null")
    days = small_side(open_days(calendar).select(F.col("date").alias("_open")))
    found = rows.join(days, (F.col("date") == F.col("_open")) & (F.col("status") == "no_bar"), "left")
    return found.where((F.col("status") != "no_bar") | F.col("_open").isNotNull()).drop("_open")


SIGNALS = ("golden_cross", "death_cross", "gap_up", "gap_down", "very_high_volume", "rising", "ma_gap", "all")


def signal_flags(bars: DataFrame, calendar: DataFrame, very_high: float | None, volume_bars: int = 20) -> DataFrame:
    """``bars`` (one per stock and day) with ``signals``, the names of all :data:`SIGNALS` that a bar carries.

    Each follows its own query: KD crossings (20 and 80), gaps between candles, a
    volume among the highest ``very_high`` share of the last ``volume_bars`` on an open day, more
    than three rises in five bars, and a MA5 at least 3 % above MA20.
    """
    w = by_stock_date()
    days = small_side(open_days(calendar).select(F.col("date").alias("_open")))
    lag = {name: F.lag(name).over(w) for name in ("open", "high", "low", "close", "k_value", "d_value")}
    rise = F.coalesce((F.col("close") > lag["close"]).cast("int"), F.lit(0))
    bars = with_volume_rank(with_moving_averages(bars.drop("ma5", "ma20"), (5, 20)), volume_bars)
    bars = bars.withColumns({
        "_candle": candle_class(*(F.col(c) for c in ("open", "high", "low", "close")), *(lag[c] for c in ("open", "high", "low", "close"))),
        "_cross": kd_signal(F.col("k_value"), F.col("d_value"), lag["k_value"], lag["d_value"]),
        "_rise": rise,
    })
    bars = bars.withColumn("_rises", F.sum("_rise").over(w.rowsBetween(-4, 0))).join(days, F.col("date") == F.col("_open"), "left")
    holds = {
        "golden_cross": F.col("_cross") == "golden_cross",
        "death_cross": F.col("_cross") == "death_cross",
        "gap_up": F.col("_candle") == 3,
        "gap_down": F.col("_candle") == -3,
        "very_high_volume": F.col("_open").isNotNull() & (F.col("volume_rank") <= volume_bars * F.lit(very_high).cast("double")),
        "rising": F.col("_rises") > 3,
        "ma_gap": ma_gap(F.col("ma5"), F.col("ma20")) >= 3.0,
        "all": F.lit(True),
    }
    return bars.withColumn("signals", F.array_compact(F.array(*(F.when(holds[name], F.lit(name)) for name in SIGNALS))))


def later_returns(flagged: DataFrame, horizons: tuple[int, ...] = (5, 10, 20)) -> DataFrame:
    """How closes moved after each signal: ``signal, horizon, bars, mean_return, up_share``.

    The return over ``h`` is the close of the stock's ``h``-th later bar over the
    bar's own, less 1.  Bars where either is missing or 0 are not counted.
    """
    w = by_stock_date()
    moves = F.array(*(F.struct(F.lit(h).alias("horizon"), F.lead("close", h).over(w).alias("later")) for h in horizons))
    rows = flagged.select("close", "signals", moves.alias("moves")).select("close", "signals", F.inline("moves"))
    counted = rows.where((F.col("close") != 0) & (F.col("later") != 0))
    change: Column = F.col("later") / F.col("close") - 1
    # Bars with the same signals are added up together before they are split by signal.
    sums = counted.groupBy("signals", "horizon").agg(
        F.count(F.lit(1)).alias("bars"), F.sum(change).alias("change"), F.count_if(F.col("later") > F.col("close")).alias("ups")
    ).select(F.explode("signals").alias("signal"), "horizon", "bars", "change", "ups")
    every = flagged.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, SIGNALS))).alias("signal"))
    every = every.select("signal", F.explode(F.array(*map(F.lit, horizons))).alias("horizon"))
    empty = every.select("signal", "horizon", F.lit(0).cast("long").alias("bars"), F.lit(None).cast("double").alias("change"), F.lit(0).cast("long").alias("ups"))
    total = sums.unionByName(empty).groupBy("signal", "horizon").agg(F.sum("bars").alias("bars"), F.sum("change").alias("change"), F.sum("ups").alias("ups"))
    mean = lambda name: F.when(F.col("bars") > 0, F.col(name) / F.col("bars"))
    return total.select("signal", "horizon", "bars", mean("change").alias("mean_return"), mean("ups").alias("up_share"))
