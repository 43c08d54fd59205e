"""Declared schemas of the landed inputs and the stored market tables.

Reading with a declared schema keeps stock codes as text (``0050`` keeps its
leading zeros) and lets the scan prune columns without sampling files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MA_WINDOWS = (5, 10, 20, 60, 120, 240)
MA_COLUMNS = tuple(f"ma{n}" for n in MA_WINDOWS)

# Landed inputs ------------------------------------------------------------

QUOTE_PAYLOADS = _schema(
    ("seq", LongType()), ("stock_code", StringType()), ("fetched_at", TimestampNTZType()),
    ("landed_at", TimestampNTZType()), ("body", StringType()),
)
HISTORY_PAYLOADS = _schema(
    ("seq", LongType()), ("stock_code", StringType()), ("month", DateType()),
    ("fetched_at", TimestampNTZType()), ("body", StringType()),
)
HOLIDAY_PAGES = _schema(
    ("page_id", LongType()), ("year", IntegerType()), ("fetched_at", TimestampNTZType()),
    ("html", StringType()),
)
LISTING_PAGES = _schema(
    ("page_id", LongType()), ("url", StringType()), ("fetched_at", TimestampNTZType()),
    ("html", StringType()),
)
HOLDINGS_PAGES = _schema(
    ("page_id", LongType()), ("fetched_at", TimestampNTZType()), ("html", StringType()),
)
VOLUME_THRESHOLDS = _schema(
    ("compare_with", IntegerType()), ("very_high", DoubleType()), ("high", DoubleType()),
    ("low", DoubleType()), ("very_low", DoubleType()),
)
WATCHLIST = _schema(("stock_code", StringType()), ("added_at", TimestampNTZType()))

# Stored market tables -----------------------------------------------------

BARS = _schema(
    ("stock_code", StringType()), ("date", DateType()), ("open", DoubleType()),
    ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("volume", LongType()), ("k_value", DoubleType()), ("d_value", DoubleType()),
    *[(c, DoubleType()) for c in MA_COLUMNS],
)
BAR_COLUMNS = tuple(f.name for f in BARS.fields)

CALENDAR = _schema(("date", DateType()), ("day_of_stock", IntegerType()), ("other", StringType()))

SECURITIES = _schema(
    ("stock_code", StringType()), ("name", StringType()), ("market", StringType()),
    ("category", StringType()), ("is_top_holding", BooleanType()),
)

# The eleven stored values of a quote record, compared by change detection.
QUOTE_RECORD_COLUMNS = (
    "stock_code", "date", "time", "volume", "turnover", "open", "high", "low", "close",
    "change", "trade_count",
)
QUOTES = _schema(
    ("stock_code", StringType()), ("date", DateType()), ("time", StringType()),
    ("volume", LongType()), ("turnover", DoubleType()), ("open", DoubleType()),
    ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("change", DoubleType()), ("trade_count", LongType()),
    *[(c, DoubleType()) for c in MA_COLUMNS],
    ("change_signed", DoubleType()), ("last_price", DoubleType()), ("seq", LongType()),
)

LANDED = {
    "quote_payloads": QUOTE_PAYLOADS,
    "history_payloads": HISTORY_PAYLOADS,
    "holiday_pages": HOLIDAY_PAGES,
    "listing_pages": LISTING_PAGES,
    "holdings_pages": HOLDINGS_PAGES,
    "volume_thresholds": VOLUME_THRESHOLDS,
    "watchlist": WATCHLIST,
    "ta_bars": BARS,
}
