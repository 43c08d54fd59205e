"""Reports and studies that combine several indicators, each a function of ``(spark, tables)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketspark.functions.partitions import dealt
from marketspark.operators import charts, forecast, report, trading
from marketspark.operators.bars import latest_bars
from marketspark.plans import inputs
from marketspark.plans.loads import analysis_table_build
from marketspark.session import run_dir, stored
from marketspark.sinks.storage import latest_snapshot, new_snapshot
from marketspark.sources import pages
from marketspark.sources.tables import read_table, table_path
from marketspark.streaming import candles, signals
from marketspark.streaming import quotes as live


def evening_report(spark: SparkSession, tables: str, location: str | None = None, date: str = "2025-12-10") -> DataFrame:
    """Take in the newly landed history and report every listed stock's bar and signals on ``date``.

    The analysis table under ``location`` grows with each run.  A report that is made again
    replaces that date's alone (readers take the newest snapshot).
    """
    base = location or run_dir(spark, "evening")
    bars = analysis_table_build(spark, tables, os.path.join(base, "analysis"))
    calendar = inputs.calendar(spark, tables)
    recent = stored(latest_bars(bars, date, report.reach(calendar, date)).drop("rank"), "recent-bars")
    section = pages.listing_section(read_table(spark, tables, "listing_pages"))
    placed = pages.placed_securities(section, pages.top_holdings(read_table(spark, tables, "holdings_pages")))
    # Each signal is worked out in tasks of its own, which hold its sorts alone.
    last_two = stored(latest_bars(recent, date, 2).drop("rank"), "last-bars")
    prices = stored(report.day_prices(last_two, date), "day-prices")
    dealt_bars = dealt(recent, recent.count(), "stock_code")
    screened = [stored(found, "screened") for found in report.screens(dealt_bars, calendar, inputs.thresholds(spark, tables), date)]
    lines = report.evening_report(prices, screened, stored(report.first_listings(placed), "listings"), calendar, date)
    lines.write.parquet(new_snapshot(os.path.join(base, "reports", date)))
    return stored_report(spark, base, date)


def stored_report(spark: SparkSession, location: str, date: str) -> DataFrame:
    """The newest report on ``date`` that :func:`evening_report` made under ``location``."""
    path = latest_snapshot(spark, os.path.join(location, "reports", date))
    if path is None:
        raise ValueError(f"no report on {date} is stored under {location}")
    return spark.read.parquet(path)


def live_signals(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Gaps and KD crossings of watched stocks during the day, from streamed quotes against stored bars.

    Run again with the same ``location``, it reads only files that landed since.
    """
    base = location or run_dir(spark, "live-signals")
    watchlist, calendar, bars = inputs.watchlist(spark, tables), inputs.calendar(spark, tables), inputs.bars(spark, tables)
    polls = live.read_landed_quotes(spark, table_path(tables, "quote_payloads"))
    # The signals read a batch's polls several times, so they are parsed once into the shared folder.
    parsed = lambda batch: stored(live.quote_stream(batch, watchlist, calendar), "live-polls")
    candles.record_parts(polls, base, lambda batch: signals.poll_signals(parsed(batch), bars))
    return signals.read_signals(spark, base)


def kd_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """What trading the KD crossings would have paid with each pair of thresholds, by year of purchase."""
    return trading.kd_threshold_sweep(inputs.bars(spark, tables))


def trend_forecast(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Chance of a higher next close for every bar of 2025, learned from the years before.

    How often the forecasts came true, by month, is written beside them (``accuracy``).
    """
    base = location or run_dir(spark, "forecast")
    measured = stored(forecast.forecast_inputs(inputs.bars(spark, tables)), "forecast-inputs")
    path = new_snapshot(os.path.join(base, "forecasts"))
    forecast.trend_forecast(measured, "2025-01-01").write.parquet(path)
    forecasts = spark.read.parquet(path)
    forecast.forecast_accuracy(forecasts).write.parquet(new_snapshot(os.path.join(base, "accuracy")))
    return forecasts


def similar_charts(spark: SparkSession, tables: str) -> DataFrame:
    """The ten stocks whose past charts are most like each watched stock's latest, and how those went on."""
    return charts.similar_charts(inputs.bars(spark, tables), inputs.watchlist(spark, tables))
