"""Technical indicators over bars: candle classes, moving averages, KD crossings,
relative-volume classes.

Each indicator is a window over ``Window.partitionBy('stock_code')
.orderBy('date')``; several indicators on the same bars share one exchange
and one sort.  Inputs are expected to be de-duplicated bars
(:func:`marketspark.operators.bars.distinct_bars`).
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.operators.bars import STOCK, by_stock_date, latest_bars
from marketspark.schemas import MA_WINDOWS

UNCLASSIFIED = 99


# Candle classes -------------------------------------------------------------


def candle_class(o: Column, h: Column, lo: Column, c: Column, po: Column, ph: Column, pl: Column, pc: Column) -> Column:
    """Class of a bar against the previous one; the first rule that holds wins.

    99 without a previous bar; 3 gap up (low above previous high); -3 gap
    down; 2 when open, high, low and close all rose; -2 when all fell; then
    1, -1, 0 by the close; 99 for a null close.  Comparisons with null are false.
    """
    all_up = (o > po) & (h > ph) & (lo > pl) & (c > pc)
    all_down = (o < po) & (h < ph) & (lo < pl) & (c < pc)
    return (
        F.when(po.isNull(), F.lit(UNCLASSIFIED))
        .when(lo > ph, F.lit(3))
        .when(h < pl, F.lit(-3))
        .when(all_up, F.lit(2))
        .when(all_down, F.lit(-2))
        .when(c > pc, F.lit(1))
        .when(c < pc, F.lit(-1))
        .when(c == pc, F.lit(0))
        .otherwise(F.lit(UNCLASSIFIED))
    )


def with_candle_class(bars: DataFrame, name: str = "up_down") -> DataFrame:
    w = by_stock_date()
    prev = {c: F.lag(c).over(w) for c in ("open", "high", "low", "close")}
    cls = candle_class(
        F.col("open"), F.col("high"), F.col("low"), F.col("close"),
        prev["open"], prev["high"], prev["low"], prev["close"],
    )
    return bars.withColumn(name, cls.cast("int"))


def _one_stock(bars: DataFrame, stock_code: str | None) -> DataFrame:
    """``bars`` of one stock when a code is given (the filter reaches the scan)."""
    return bars if stock_code is None else bars.where(F.col(STOCK) == stock_code)


def candle_trend(bars: DataFrame, stock_code: str | None = None) -> DataFrame:
    """Candle class of every bar: ``stock_code, date, up_down``; optionally of one stock."""
    return with_candle_class(_one_stock(bars, stock_code)).select(STOCK, "date", "up_down")


def candle_trend_on(bars: DataFrame, date: str, stock_code: str | None = None) -> DataFrame:
    """Candle class on one date; the previous bar is the latest one before it.

    Only the last two bars on or before ``date`` are needed per stock, so the
    bars are cut to ``date`` (pushed to the scan) and limited to two per stock
    before the shuffle.  ``bars`` may repeat a bar.
    """
    last_two = latest_bars(bars, date, 2, stock_code)
    return candle_trend(last_two).where(F.col("date") == F.to_date(F.lit(date)))


def candle_class_counts(candles: DataFrame) -> DataFrame:
    """Bars per stock and candle class."""
    return candles.groupBy(STOCK, "up_down").agg(F.count(F.lit(1)).alias("bars"))


# Moving averages ------------------------------------------------------------


def _cents(price: Column) -> Column:
    """Price rounded to two decimals, as exact integer cents."""
    return (price.cast("decimal(20,2)") * 100).cast("long")


def with_moving_averages(
    bars: DataFrame, windows: Iterable[int] = MA_WINDOWS, source: str = "close", copies: bool = False
) -> DataFrame:
    """Add ``ma{N}``: mean of ``source`` over the stock's bars in ``(date - N days, date]``.

    Windows span calendar days, not rows, so a Monday MA5 usually averages
    three bars.  Prices are rounded to cents first; null prices are ignored.
    Instead of re-aggregating a sliding frame per row, each average is a
    difference of two running totals (up to today, up to N days back) over
    integer cents, which Spark evaluates incrementally in one sort.

    With ``copies`` the input may repeat a bar: every row is kept and gets
    the averages, but only one copy per stock and date is counted.  Both
    windows partition by stock, so this needs no extra exchange.
    """
    day = F.unix_date("date")
    w = Window.partitionBy(STOCK).orderBy(day)
    upto_today = w.rangeBetween(Window.unboundedPreceding, 0)
    cents = _cents(F.col(source))
    out = bars
    if copies:
        one_copy = Window.partitionBy(STOCK, "date").orderBy(F.lit(1))
        out = out.withColumn("_counted", F.row_number().over(one_copy) == 1)
        cents = F.when(F.col("_counted"), cents)
    total = F.sum(cents).over(upto_today)
    count = F.count(cents).over(upto_today)
    for n in windows:
        before = w.rangeBetween(Window.unboundedPreceding, -n)
        s = total - F.coalesce(F.sum(cents).over(before), F.lit(0))
        k = count - F.coalesce(F.count(cents).over(before), F.lit(0))
        out = out.withColumn(f"ma{n}", F.when(k > 0, s / (F.lit(100.0) * k)).cast("double"))
    return out.drop("_counted") if copies else out


def moving_averages(
    bars: DataFrame, windows: Iterable[int] = MA_WINDOWS, stock_code: str | None = None
) -> DataFrame:
    """``stock_code, date, ma5 .. ma240`` for every bar; optionally of one stock."""
    windows = tuple(windows)
    picked = _one_stock(bars, stock_code)
    return with_moving_averages(picked, windows).select(STOCK, "date", *[f"ma{n}" for n in windows])


# KD crossings ---------------------------------------------------------------


def kd_cross(
    bars: DataFrame, start: str, end: str, low: float = 20, high: float = 80, stock_code: str | None = None
) -> DataFrame:
    """KD golden crosses out of the oversold zone and death crosses out of the overbought zone.

    Golden: K > D today, K <= D on the previous bar, both previous values
    below ``low``.  Death: K < D, previous K >= D, both previous above
    ``high``.  The previous bar may lie before ``start``.  Output:
    ``stock_code, date, result`` ordered by stock and date.
    """
    e = F.to_date(F.lit(end))
    cut = _one_stock(bars, stock_code).where(F.col("date") <= e)
    return (
        with_kd_signal(cut, low, high)
        .where(F.col("date").between(F.to_date(F.lit(start)), e) & F.col("result").isNotNull())
        .select(STOCK, "date", "result")
    )


def kd_signal(k: Column, d: Column, pk: Column, pd: Column, low: float = 20, high: float = 80) -> Column:
    golden = (k > d) & (pk <= pd) & (pk < low) & (pd < low)
    death = (k < d) & (pk >= pd) & (pk > high) & (pd > high)
    return F.when(golden, F.lit("golden_cross")).when(death, F.lit("death_cross"))


def with_kd_signal(bars: DataFrame, low: float = 20, high: float = 80) -> DataFrame:
    w = by_stock_date()
    signal = kd_signal(
        F.col("k_value"), F.col("d_value"), F.lag("k_value").over(w), F.lag("d_value").over(w), low, high
    )
    return bars.withColumn("result", signal)


# Relative volume ------------------------------------------------------------


def volume_class_expr(rank: Column, n: int, day_open: Column, very_high: Column, high: Column, low: Column,
                      very_low: Column) -> Column:
    """Class of a volume rank among ``n`` bars; the first rule that holds wins.

    99 on a closed or unknown day; 2 for ``rank <= n*very_high``; 1 for
    ``rank <= n*high``; -2 for ``rank >= n - n*very_low``; -1 for
    ``rank >= n - n*low``; else 0.  A null rank or fraction fails its test.
    """
    nn = F.lit(float(n))
    r = rank.cast("double")
    return (
        F.when(~F.coalesce(day_open, F.lit(False)), F.lit(UNCLASSIFIED))
        .when(r <= nn * very_high, F.lit(2))
        .when(r <= nn * high, F.lit(1))
        .when(r >= nn - nn * very_low, F.lit(-2))
        .when(r >= nn - nn * low, F.lit(-1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def thresholds_for(thresholds: DataFrame, n: int) -> DataFrame:
    """The (at most one) threshold row for window length ``n``."""
    return thresholds.where(F.col("compare_with") == n).select(
        F.col("very_high").alias("_vh"), F.col("high").alias("_h"),
        F.col("low").alias("_l"), F.col("very_low").alias("_vl"),
    )


def with_volume_rank(bars: DataFrame, n: int) -> DataFrame:
    """Add ``volume_rank``: each bar's rank by volume among its stock's last ``n`` bars.

    The last ``n`` bars on a bar's date are the bar and its ``n - 1``
    predecessors; the bar is the latest of them, so volume ties rank it
    first and its rank is one plus the number of predecessors with a larger
    volume.  The frame holds ``n - 1`` values, so the work per bar is bounded.
    """
    if n <= 1:
        return bars.withColumn("volume_rank", F.lit(1))
    w = by_stock_date().rowsBetween(-(n - 1), -1)
    before = F.collect_list("volume").over(w)
    larger = F.size(F.filter(before, lambda v: v > F.col("volume")))
    return bars.withColumn("volume_rank", (larger + 1).cast("int"))


# KD values ------------------------------------------------------------------

KD_BARS = 9
KD_START = 50.0


def with_kd_values(bars: DataFrame) -> DataFrame:
    """``bars`` with K and D (``k_value``, ``d_value``) of the nine-bar stochastic, from the ninth bar on.

    K takes a third of the close's place between the lowest low and highest
    high of the last nine bars (50 when they are equal) and two thirds of the K
    before it; D follows K likewise.  Both start from 50.  A bar with a null close
    has neither, but its high and low count for later bars.

    If there is a column ``known``, bars where it is true keep the values that
    they have, and later bars go on from those.
    """
    last_nine = by_stock_date().rowsBetween(-(KD_BARS - 1), 0)
    low, high = F.min("low").over(last_nine), F.max("high").over(last_nine)
    place = F.when(high > low, 100 * (F.col("close") - low) / (high - low)).otherwise(F.lit(50.0))
    full = (F.count(F.lit(1)).over(last_nine) == KD_BARS) & F.col("close").isNotNull()
    known = F.col("known") if "known" in bars.columns else F.lit(False)
    for name in ("k_value", "d_value"):
        if name not in bars.columns:
            bars = bars.withColumn(name, F.lit(None).cast("double"))
    ready = bars.withColumns({"_place": F.when(full, place), "_known": known})

    def follow(stock: pa.Table) -> pa.Table:
        stock = stock.sort_by("date")
        columns = (stock[name].to_pylist() for name in ("_place", "_known", "k_value", "d_value"))
        k = d = KD_START
        found_k, found_d = [], []
        for at, is_known, old_k, old_d in zip(*columns, strict=True):
            if is_known:
                found_k.append(old_k)
                found_d.append(old_d)
                k, d = (k if old_k is None else old_k), (d if old_d is None else old_d)
            elif at is None:
                found_k.append(None)
                found_d.append(None)
            else:
                k = (2 * k + at) / 3
                d = (2 * d + k) / 3
                found_k.append(k)
                found_d.append(d)
        for name, values in (("k_value", found_k), ("d_value", found_d)):
            stock = stock.set_column(stock.column_names.index(name), name, pa.array(values, pa.float64()))
        return stock.drop_columns(["_place", "_known"])

    return ready.groupBy(STOCK).applyInArrow(follow, bars.schema)
