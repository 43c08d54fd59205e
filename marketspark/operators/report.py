"""The evening report: every listed stock with its day's bar and all signals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.joins import small_side
from marketspark.operators.bars import STOCK, by_stock_date, latest_bars
from marketspark.operators.indicators import candle_trend, kd_cross
from marketspark.operators.screens import gap_window_dates, ma_gap_screen_fresh, rising_stocks, volume_class

GAP_DAYS, GAP_AVERAGES, GAP_PERCENT = 10, ("ma5", "ma20"), 3.0
VOLUME_BARS = 20


def first_listings(placed: DataFrame) -> DataFrame:
    """Each code's first row on the listing pages: ``stock_code, name, category, is_top_holding``."""
    place = F.struct("page_id", "row_no")
    first = F.min_by(F.struct("name", "category", "is_top_holding"), place).alias("_first")
    return placed.where(F.col(STOCK).isNotNull()).groupBy(STOCK).agg(first).select(STOCK, "_first.*")


def reach(calendar: DataFrame, date: str) -> int:
    """Bars per stock up to ``date`` that the report's signals look at, at most."""
    days = gap_window_dates(calendar, date, GAP_DAYS)
    span = (dt.date.fromisoformat(date) - min(days)).days if days else 0
    return max(VOLUME_BARS, span + int(GAP_AVERAGES[1][2:]))


def day_prices(last_two: DataFrame, date: str) -> DataFrame:
    """``stock_code, close, change_pct, up_down, kd_result`` of every stock with a bar on ``date``.

    ``last_two`` holds each stock's last two bars up to ``date`` (without ``rank``).
    """
    day = F.to_date(F.lit(date))
    change = F.try_divide(F.col("close"), F.lag("close").over(by_stock_date())) - 1
    on_date = last_two.withColumn("change_pct", 100 * change).where(F.col("date") == day).select(STOCK, "close", "change_pct")
    return on_date.join(candle_trend(last_two).where(F.col("date") == day).drop("date"), STOCK).join(
        kd_cross(last_two, date, date).select(STOCK, F.col("result").alias("kd_result")), STOCK, "left"
    )


def screens(recent: DataFrame, calendar: DataFrame, thresholds: DataFrame, date: str) -> list[DataFrame]:
    """The volume class on ``date``, and the stocks that are ``rising`` or have an ``ma_gap``: a row per stock in each.

    ``recent`` holds the last :func:`reach` bars of every stock up to ``date``.
    """
    window = gap_window_dates(calendar, date, GAP_DAYS)
    marked = lambda stocks, name: stocks.select(STOCK, F.lit(True).alias(name))
    return [
        volume_class(recent, calendar, thresholds, VOLUME_BARS, date).drop("volume_rank"),
        marked(rising_stocks(recent, date), "rising"),
        marked(ma_gap_screen_fresh(recent, window, *GAP_AVERAGES, GAP_PERCENT, "above"), "ma_gap"),
    ]


def evening_report(prices: DataFrame, screened: list[DataFrame], listings: DataFrame, calendar: DataFrame, date: str) -> DataFrame:
    """One row for each stock of ``listings`` (:func:`first_listings`) on the trading day ``date``.

    ``prices`` (:func:`day_prices`) and each of ``screened`` (:func:`screens`) sort the bars
    several times, and joins by stock would put all those sorts into one task: store them first.
    Stocks without a bar on ``date`` have null prices and signals.  On a closed or unknown day
    the report is empty.
    """
    bars = prices
    for found in screened:
        bars = bars.join(found, STOCK, "left")
    bars = bars.fillna(False, ["rising", "ma_gap"])
    is_open = (F.col("date") == F.to_date(F.lit(date))) & (F.col("day_of_stock") != -1)
    open_today = small_side(calendar.where(is_open).select(F.lit(True).alias("_open")))
    return listings.join(bars, STOCK, "left").join(open_today, F.lit(True), "left_semi")
