"""Stock screens and classes that combine bars with the calendar or the security list.

Dates that parameterise a screen (a trading-day window, the open days of a
year) are resolved first on the small calendar.  They are bounded by their
parameters (``days`` dates, at most 366 per year), so they travel to the
executors as literals and the bar scan gets them as pushed-down filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.joins import small_side
from marketspark.operators.bars import STOCK, by_stock_date, date_between, distinct_bars, latest_bars, year_range
from marketspark.operators.calendar import find_trading_days, is_open_day
from marketspark.operators.indicators import (
    candle_trend_on,
    thresholds_for,
    volume_class_expr,
    with_kd_signal,
    with_moving_averages,
    with_volume_rank,
)
from marketspark.schemas import MA_COLUMNS

COMPARE_TYPES = ("above", "below")


def open_dates(calendar: DataFrame, start: str, end: str) -> list[dt.date]:
    """Open days in ``[start, end]``, in date order (at most 366 per year of range)."""
    rows = (
        calendar.where(is_open_day(F.col("day_of_stock")) & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .select("date")
        .orderBy("date")
        .collect()
    )
    return [r.date for r in rows]


def _date_array(dates: list[dt.date]) -> Column:
    return F.array(*[F.lit(d) for d in dates]) if dates else F.array().cast("array<date>")


def _threshold_values(thresholds: DataFrame, n: int) -> tuple[Column, Column, Column, Column]:
    """The threshold fractions for window length ``n`` as literals (null when there is no row).

    The table holds one row per window length, so the lookup returns at most
    one row; it is resolved once and the fractions enter the plan as constants.
    """
    rows = thresholds_for(thresholds, n).limit(1).collect()
    values = tuple(rows[0]) if rows else (None, None, None, None)
    return tuple(F.lit(v).cast("double") for v in values)


def _day_is_open(calendar: DataFrame, date: str) -> Column:
    """Whether ``date`` is open in the calendar (false when absent), as a literal."""
    rows = calendar.where(F.col("date") == F.to_date(F.lit(date))).select("day_of_stock").limit(1).collect()
    return F.lit(bool(rows) and rows[0].day_of_stock != -1)


# Rising stocks --------------------------------------------------------------


def rising_stocks(bars: DataFrame, as_of: str, lookback: int = 5, more_than: int = 3) -> DataFrame:
    """Stocks whose close rose on more than ``more_than`` of their last ``lookback`` bars.

    The last ``lookback + 1`` bars on or before ``as_of`` take part, so each
    of the latest ``lookback`` is compared with the bar before it.  An equal
    or null close is not a rise; rises need not be consecutive.
    """
    recent = latest_bars(bars, as_of, lookback + 1)
    rise = F.coalesce((F.col("close") > F.lag("close").over(by_stock_date())).cast("int"), F.lit(0))
    return (
        recent.withColumn("_rise", rise)
        .groupBy(STOCK)
        .agg(F.sum("_rise").cast("int").alias("days_price_up"))
        .where(F.col("days_price_up") > more_than)
    )


def rising_stocks_history(
    bars: DataFrame, calendar: DataFrame, year: int, lookback: int = 5, more_than: int = 3
) -> DataFrame:
    """:func:`rising_stocks` as of every open day of ``year``: ``as_of, stock_code, days_price_up``.

    One pass over each stock's bars: a running count of rises over the
    latest ``lookback`` bars gives the screen as of each bar's date; that
    answer holds for every as-of day up to the stock's next bar, so each
    qualifying bar is expanded to the open days it covers.
    """
    start, end = year_range(year)
    days = _date_array(open_dates(calendar, start, end))
    w = by_stock_date()
    rise = F.coalesce((F.col("close") > F.lag("close").over(w)).cast("int"), F.lit(0))
    b = distinct_bars(bars.where(F.col("date") <= F.to_date(F.lit(end))))
    scored = (
        b.withColumn("_rise", rise)
        .withColumn("days_price_up", F.sum("_rise").over(w.rowsBetween(-(lookback - 1), 0)).cast("int"))
        .withColumn("_next", F.lead("date").over(w))
        .where(
            (F.col("days_price_up") > more_than)
            & (F.col("_next").isNull() | (F.col("_next") > F.to_date(F.lit(start))))
        )
    )
    covered = F.filter(days, lambda d: (d >= F.col("date")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    return scored.select(F.explode(covered).alias("as_of"), STOCK, "days_price_up")


# Moving-average gap ---------------------------------------------------------


def _check_gap_args(ma1: str, ma2: str, compare: str) -> None:
    for name in (ma1, ma2):
        if name not in MA_COLUMNS:
            raise ValueError(f"moving-average column must be one of {MA_COLUMNS}, got {name!r}")
    if compare not in COMPARE_TYPES:
        raise ValueError(f"compare must be one of {COMPARE_TYPES}, got {compare!r}")


def ma_gap(ma1: Column, ma2: Column) -> Column:
    """Percent gap of ``ma1`` over ``ma2``, from 32-bit values, computed in doubles."""
    a = ma1.cast("float").cast("double")
    b = ma2.cast("float").cast("double")
    return F.when(a.isNotNull() & b.isNotNull() & (b != 0), (a - b) / F.abs(b) * 100)


def gap_window_dates(calendar: DataFrame, date: str, days: int) -> list[dt.date]:
    """The anchor (if open) and the earlier open days: ``days`` dates at most."""
    anchor = calendar.sparkSession.range(1).select(F.to_date(F.lit(date)).alias("anchor"))
    found = find_trading_days(calendar, anchor, days, include_today=True, direction="forward")
    return sorted(r.date for r in found.select("date").collect())


def ma_gap_screen(
    bars: DataFrame,
    window_dates: list[dt.date],
    ma1: str,
    ma2: str,
    pct: float,
    compare: str,
) -> DataFrame:
    """Stocks whose ``ma1`` was at least ``pct`` percent above (or below) ``ma2``
    on any of ``window_dates``: ``stock_code``, once per stock."""
    _check_gap_args(ma1, ma2, compare)
    gap = ma_gap(F.col(ma1), F.col(ma2))
    hit = gap >= pct if compare == "above" else gap <= -pct
    return bars.where(F.col("date").isin(window_dates) & hit).select(STOCK).distinct()


def ma_gap_screen_fresh(
    bars: DataFrame,
    window_dates: list[dt.date],
    ma1: str,
    ma2: str,
    pct: float,
    compare: str,
) -> DataFrame:
    """:func:`ma_gap_screen` on calendar-day averages computed from the closes.

    Only the two averages named are computed, and only over the bars that
    can fall in their windows: from the earliest window date less the longer
    window to the latest window date.
    """
    _check_gap_args(ma1, ma2, compare)
    if not window_dates:
        return bars.select(STOCK).where(F.lit(False))
    n1, n2 = int(ma1[2:]), int(ma2[2:])
    lo = min(window_dates) - dt.timedelta(days=max(n1, n2) - 1)
    hi = max(window_dates)
    span = distinct_bars(bars.where(F.col("date").between(F.lit(lo), F.lit(hi))))
    fresh = with_moving_averages(span.drop(*MA_COLUMNS), sorted({n1, n2}))
    return ma_gap_screen(fresh, window_dates, ma1, ma2, pct, compare)


# Relative volume ------------------------------------------------------------


def volume_class(bars: DataFrame, calendar: DataFrame, thresholds: DataFrame, n: int, date: str) -> DataFrame:
    """Volume class of every stock on ``date``: ``stock_code, volume_rank, volume_class``.

    ``volume_rank`` is the rank of the bar on ``date`` by volume (descending,
    ties to the later date) among the stock's last ``n`` bars; null without
    a bar that day.  The class uses the threshold row of length ``n`` and is
    99 on a closed or unknown day.
    """
    d = F.to_date(F.lit(date))
    stocks = bars.select(STOCK).distinct()
    by_volume = Window.partitionBy(STOCK).orderBy(F.col("volume").desc(), F.col("date").desc())
    day_rank = (
        latest_bars(bars, date, n)
        .withColumn("volume_rank", F.row_number().over(by_volume))
        .where(F.col("date") == d)
        .select(STOCK, "volume_rank")
    )
    ranked = stocks.join(day_rank, STOCK, "left")
    cls = volume_class_expr(F.col("volume_rank"), n, _day_is_open(calendar, date), *_threshold_values(thresholds, n))
    return ranked.select(STOCK, F.col("volume_rank").cast("int"), cls.alias("volume_class"))


def volume_class_all_days(
    bars: DataFrame, calendar: DataFrame, thresholds: DataFrame, n: int, year: int
) -> DataFrame:
    """:func:`volume_class` for every stock on every open day of ``year``.

    Ranks come from one rolling pass over each stock's bars of the year and
    the ``n - 1`` before it; a stock without a bar on an open day gets class 0
    and no rank.
    """
    start, end = year_range(year)
    days = _date_array(open_dates(calendar, start, end))
    before = latest_bars(bars, f"{year - 1:04d}-12-31", n - 1).select(STOCK, "date", "volume")
    b = distinct_bars(bars.where(date_between(start, end))).select(STOCK, "date", "volume").unionByName(before)
    ranks = (
        with_volume_rank(b, n)
        .where(F.col("date") >= F.to_date(F.lit(start)))
        .select(STOCK, "date", "volume_rank")
    )
    grid = bars.select(STOCK).distinct().select(STOCK, F.explode(days).alias("date"))
    ranked = grid.join(ranks, [STOCK, "date"], "left")
    cls = volume_class_expr(F.col("volume_rank"), n, F.lit(True), *_threshold_values(thresholds, n))
    return ranked.select(STOCK, "date", F.col("volume_rank").cast("int"), cls.alias("volume_class"))


def kd_cross_volume(
    bars: DataFrame,
    calendar: DataFrame,
    thresholds: DataFrame,
    n: int,
    start: str,
    end: str,
    low: float = 20,
    high: float = 80,
) -> DataFrame:
    """KD crossings with the volume class of the same stock and day.

    Both indicators are windows over the same per-stock ordering, so they
    share one exchange and one sort.
    """
    e = F.to_date(F.lit(end))
    b = distinct_bars(bars.where(F.col("date") <= e))
    signals = (
        with_volume_rank(with_kd_signal(b, low, high), n)
        .where(F.col("date").between(F.to_date(F.lit(start)), e) & F.col("result").isNotNull())
        .select(STOCK, "date", "result", "volume_rank")
    )
    cal = small_side(calendar.select("date", is_open_day(F.col("day_of_stock")).alias("_open")))
    joined = signals.join(cal, "date", "left")
    cls = volume_class_expr(F.col("volume_rank"), n, F.col("_open"), *_threshold_values(thresholds, n))
    return joined.select(STOCK, "date", "result", cls.alias("volume_class"))


# Securities and candles -----------------------------------------------------


def industry_breadth(candles: DataFrame, securities: DataFrame) -> DataFrame:
    """Per industry and day: stocks whose candle rose, fell, stayed flat or is unclassed.

    A stock listed under several categories counts in each; unlisted stocks
    are left out.  Counts are partial-aggregated before the shuffle.
    """
    cats = securities.select(STOCK, "category").distinct()
    cls = F.col("up_down")
    return (
        candles.join(cats, STOCK)
        .groupBy("category", "date")
        .agg(
            F.count_if(cls.between(1, 3)).alias("up"),
            F.count_if(cls.between(-3, -1)).alias("down"),
            F.count_if(cls == 0).alias("flat"),
            F.count_if(cls == 99).alias("unknown"),
        )
    )


def top_holding_candles(bars: DataFrame, securities: DataFrame, date: str) -> DataFrame:
    """Candle class on ``date`` of each security flagged as a top fund holding."""
    tops = securities.where(F.col("is_top_holding")).select(STOCK).distinct()
    return candle_trend_on(bars.join(tops, STOCK, "left_semi"), date).select(STOCK, "up_down")
