"""Building blocks shared by the jobs: the landed tables and what Spark derives from them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators.bars import distinct_bars
from marketspark.operators.calendar import trading_calendar
from marketspark.sources.pages import holiday_schedule, listing_section, security_master, top_holdings
from marketspark.sources.tables import read_bars, read_table, table_path


def bars(spark: SparkSession, tables: str) -> DataFrame:
    """The vendor bar table, de-duplicated."""
    return distinct_bars(read_bars(spark, tables))


def raw_bars(spark: SparkSession, tables: str) -> DataFrame:
    return read_bars(spark, tables)


def schedule(spark: SparkSession, tables: str) -> DataFrame:
    return holiday_schedule(read_table(spark, tables, "holiday_pages"))


_CALENDARS: dict[tuple, DataFrame] = {}


def _version(path: str) -> float | None:
    """Modification time of a local table, None when it cannot be read cheaply."""
    try:
        return os.stat(path).st_mtime
    except OSError:
        return None


def calendar(spark: SparkSession, tables: str) -> DataFrame:
    """The trading calendar built from the landed holiday pages.

    Many jobs join against it, so within one application it is built once
    per holiday-page table version and kept cached (a few thousand rows).
    """
    path = table_path(tables, "holiday_pages")
    version = _version(path)
    if version is None:
        return trading_calendar(schedule(spark, tables))
    key = (spark.sparkContext.applicationId, path, version)
    if key not in _CALENDARS:
        _CALENDARS[key] = trading_calendar(schedule(spark, tables)).cache()
    return _CALENDARS[key]


def securities(spark: SparkSession, tables: str) -> DataFrame:
    """The security master built from the landed listing and holdings pages."""
    section = listing_section(read_table(spark, tables, "listing_pages"))
    holdings = top_holdings(read_table(spark, tables, "holdings_pages"))
    return security_master(section, holdings)


def history_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Landed history payloads as stored, landed copies (same ``seq``) included.

    Copies are identical rows, so they are not removed here with a shuffle of
    the raw bodies: change detection drops a copy as unchanged, the bar merge
    keeps one row per key anyway, and reject lists drop copies after parsing.
    """
    return read_table(spark, tables, "history_payloads")


def quote_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Landed polls as stored, landed copies (same ``seq``) included (see :func:`history_payloads`)."""
    return read_table(spark, tables, "quote_payloads")


def watchlist(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "watchlist")


def thresholds(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "volume_thresholds")


def civil_dates(spark: SparkSession, start: str, end: str, name: str = "anchor") -> DataFrame:
    """One row per civil date of ``[start, end]``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias(name)
    )
