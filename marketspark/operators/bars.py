"""Bar-table basics: de-duplication, ranges, chart series, averages, latest rows.

Bars are daily rows keyed by ``(stock_code, date)``.  Every per-stock step
here is partitioned by ``stock_code``; a stock holds at most one bar per
trading day, so no partition grows beyond one stock's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STOCK = "stock_code"


def distinct_bars(bars: DataFrame) -> DataFrame:
    """Bars with repeated copies counted once.

    Rows that share ``(stock_code, date)`` are copies of one bar, so the key
    decides.  The data is hash-partitioned by ``stock_code`` first: the
    de-duplication and every later per-stock window or aggregate then reuse
    this single exchange, and unused columns are pruned before it.
    """
    return bars.repartition(STOCK).dropDuplicates([STOCK, "date"])


def by_stock_date() -> Window:
    return Window.partitionBy(STOCK).orderBy("date")


def date_between(start: str, end: str, col: str = "date") -> Column:
    return F.col(col).between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))


def year_range(year: int) -> tuple[str, str]:
    return f"{year:04d}-01-01", f"{year:04d}-12-31"


def bars_in_range(bars: DataFrame, start: str, end: str, stock_code: str | None = None) -> DataFrame:
    """All bars dated in ``[start, end]``, unordered; optionally for one stock."""
    cond = date_between(start, end)
    if stock_code is not None:
        cond = cond & (F.col(STOCK) == stock_code)
    return distinct_bars(bars.where(cond))


def candle_color(open_: Column, close: Column) -> Column:
    """'red' when the close is above the open, otherwise 'green' (also for nulls)."""
    return F.when(close > open_, F.lit("red")).otherwise(F.lit("green"))


def kline_series(bars: DataFrame, year: int, stock_code: str | None = None) -> DataFrame:
    """Candlestick chart data for one year, ordered by stock and date, with a colour.

    With ``stock_code`` the series is that one stock's and the stock column
    is left out, as a chart of one stock needs only the date axis.
    """
    start, end = year_range(year)
    series = bars_in_range(bars, start, end, stock_code).withColumn("color", candle_color(F.col("open"), F.col("close")))
    cols = ["date", "open", "high", "low", "close", "volume", "color"]
    if stock_code is not None:
        return series.select(*cols).orderBy("date")
    return series.select(STOCK, *cols).orderBy(STOCK, "date")


def avg_price(bars: DataFrame, start: str, end: str, stock_code: str | None = None) -> DataFrame:
    """Mean close of every stock over ``[start, end]``: ``stock_code, avg_close``.

    Every stock of ``bars`` gets a row; it is null without closes in range.
    One pass: the range is a condition inside the aggregate.  With
    ``stock_code`` the result is that stock's single row, null when it has
    no bars at all (a global aggregate over the filtered bars).
    """
    in_range = F.when(date_between(start, end), F.col("close"))
    if stock_code is not None:
        one = bars.where((F.col(STOCK) == stock_code) & date_between(start, end))
        return distinct_bars(one).agg(F.avg("close").cast("double").alias("avg_close")).select(
            F.lit(stock_code).alias(STOCK), "avg_close"
        )
    return distinct_bars(bars).groupBy(STOCK).agg(F.avg(in_range).cast("double").alias("avg_close"))


def avg_price_by_year(bars: DataFrame) -> DataFrame:
    """Mean close and bar count per stock and calendar year."""
    return (
        distinct_bars(bars)
        .groupBy(STOCK, F.year("date").alias("year"))
        .agg(F.avg("close").cast("double").alias("avg_close"), F.count(F.lit(1)).alias("bars"))
        .select(STOCK, F.col("year").cast("int"), "avg_close", "bars")
    )


def latest_bars(bars: DataFrame, as_of: str, n: int, stock_code: str | None = None) -> DataFrame:
    """The last ``n`` bars per stock dated on or before ``as_of``, with ``rank`` 1 = latest.

    Dates are ranked before copies of a bar are dropped: Spark then cuts every
    scanned partition to ``n`` dates per stock, and only those are shuffled.
    """
    latest_first = Window.partitionBy(STOCK).orderBy(F.col("date").desc())
    cond = F.col("date") <= F.to_date(F.lit(as_of))
    if stock_code is not None:
        cond = cond & (F.col(STOCK) == stock_code)
    ranked = bars.where(cond).withColumn("rank", F.dense_rank().over(latest_first))
    return ranked.where(F.col("rank") <= n).dropDuplicates([STOCK, "date"])
