"""Analytics callable from SQL: session functions over registered views.

``avg_price(stock_code, start_date, end_date)`` is a scalar SQL function;
``candle_trend_all(stock_code)`` and ``candle_trend_on(stock_code, date)``
are SQL table functions, usable with ``LATERAL``.  They are SQL-bodied
functions, so Catalyst inlines and decorrelates them like any subquery; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators.bars import distinct_bars
from marketspark.operators.calendar import open_days
from marketspark.operators.indicators import candle_trend, with_kd_signal

BARS_VIEW = "marketspark_bars"
CANDLES_VIEW = "marketspark_candles"


def register_sql_functions(spark: SparkSession, bars: DataFrame) -> None:
    """Register the bar views and the session SQL functions over them."""
    clean = distinct_bars(bars)
    clean.createOrReplaceTempView(BARS_VIEW)
    candle_trend(clean).createOrReplaceTempView(CANDLES_VIEW)
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION avg_price(code STRING, start_date DATE, end_date DATE)
        RETURNS DOUBLE
        RETURN SELECT CAST(avg(close) AS DOUBLE) FROM {BARS_VIEW}
               WHERE stock_code = code AND date BETWEEN start_date AND end_date
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION candle_trend_all(code STRING)
        RETURNS TABLE (stock_code STRING, date DATE, up_down INT)
        RETURN SELECT stock_code, date, up_down FROM {CANDLES_VIEW} WHERE stock_code = code
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION candle_trend_on(code STRING, on_date DATE)
        RETURNS TABLE (stock_code STRING, date DATE, up_down INT)
        RETURN SELECT stock_code, date, up_down FROM {CANDLES_VIEW}
               WHERE stock_code = code AND date = on_date
        """
    )


def avg_price_per_stock(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Call ``avg_price`` from SQL once per distinct stock of the bar view."""
    return spark.sql(
        f"""
        SELECT stock_code, avg_price(stock_code, DATE'{start}', DATE'{end}') AS avg_close
        FROM (SELECT DISTINCT stock_code FROM {BARS_VIEW})
        """
    )


def candle_trend_lateral(spark: SparkSession) -> DataFrame:
    """Apply ``candle_trend_all`` laterally to every distinct stock of the bar view."""
    return spark.sql(
        f"""
        SELECT t.stock_code, t.date, t.up_down
        FROM (SELECT DISTINCT stock_code FROM {BARS_VIEW}) s,
             LATERAL candle_trend_all(s.stock_code) t
        """
    )


CLEAN_BARS_VIEW = "marketspark_distinct_bars"
CROSSES_VIEW = "marketspark_kd_crosses"
OPEN_DAYS_VIEW = "marketspark_open_days"


def register_sql_procedures(spark: SparkSession, bars: DataFrame, calendar: DataFrame) -> None:
    """Register three SQL table functions for the session, each usable with ``LATERAL``.

    ``bars_in_range(stock_code, start_date, end_date)``;
    ``find_trading_days(start_date, days, include_today, direction)``, where
    'forward' (or 'past') looks back and any other word ahead;
    ``kd_cross(stock_code, start_date, end_date)`` with zones 20 and 80.
    """
    clean = distinct_bars(bars)
    clean.createOrReplaceTempView(CLEAN_BARS_VIEW)
    with_kd_signal(clean).where("result is not null").createOrReplaceTempView(CROSSES_VIEW)
    open_days(calendar).createOrReplaceTempView(OPEN_DAYS_VIEW)
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION bars_in_range(code STRING, start_date DATE, end_date DATE)
        RETURNS TABLE (stock_code STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT)
        RETURN SELECT stock_code, date, open, high, low, close, volume FROM {CLEAN_BARS_VIEW}
               WHERE stock_code = code AND date BETWEEN start_date AND end_date
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION kd_cross(code STRING, start_date DATE, end_date DATE)
        RETURNS TABLE (stock_code STRING, date DATE, result STRING)
        RETURN SELECT stock_code, date, result FROM {CROSSES_VIEW}
               WHERE stock_code = code AND date BETWEEN start_date AND end_date
        """
    )
    back = "lower(direction) IN ('forward', 'past')"
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION find_trading_days(
            start_date DATE, days INT, include_today BOOLEAN, direction STRING)
        RETURNS TABLE (date DATE, day_of_stock INT)
        RETURN SELECT date, day_of_stock
               FROM (SELECT date, day_of_stock, row_number() OVER (ORDER BY abs(datediff(date, start_date))) AS n
                     FROM {OPEN_DAYS_VIEW}
                     WHERE (include_today AND date = start_date)
                        OR ({back} AND date < start_date) OR (NOT {back} AND date > start_date))
               WHERE n <= days
        """
    )


def days_before_crosses(spark: SparkSession, start: str, end: str, days: int = 5) -> DataFrame:
    """Every stock's bars on the ``days`` open days that end at each of its KD crossings, in one SQL statement."""
    return spark.sql(
        f"""
        SELECT c.stock_code, c.date AS cross_date, c.result, b.date, d.day_of_stock, b.open, b.high, b.low, b.close, b.volume
        FROM (SELECT DISTINCT stock_code FROM {CLEAN_BARS_VIEW}) s,
             LATERAL kd_cross(s.stock_code, DATE'{start}', DATE'{end}') c,
             LATERAL find_trading_days(c.date, {days}, true, 'forward') d,
             LATERAL bars_in_range(c.stock_code, d.date, d.date) b
        """
    )
