"""Analytics jobs over the landed tables, each a function of ``(spark, tables)``.

``tables`` is the folder holding the Parquet tables.  Each job binds the
parameters of its standard report and returns a lazy DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the tables
(registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions import sql as sqlfn
from marketspark.operators import bars as bar_ops
from marketspark.operators import calendar as cal_ops
from marketspark.operators import checks
from marketspark.operators import indicators as ind
from marketspark.operators import screens
from marketspark.plans import inputs
from marketspark.sources import history, pages
from marketspark.sources.tables import read_table

# Pages and calendar ---------------------------------------------------------


def page_table_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of every table of every landed page (holiday, listing, holdings)."""
    frames = [
        pages.page_table_rows(read_table(spark, tables, name).select("page_id", "html"), name)
        for name in ("holiday_pages", "listing_pages", "holdings_pages")
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def holiday_schedule(spark: SparkSession, tables: str) -> DataFrame:
    """Dated entries of each year's latest holiday page, with filled names and the last-session flag."""
    return inputs.schedule(spark, tables)


def top_holdings(spark: SparkSession, tables: str) -> DataFrame:
    """The fund's first ten holdings in page order (used to flag top-holding securities)."""
    return pages.top_holdings(read_table(spark, tables, "holdings_pages"))


def listing_section(spark: SparkSession, tables: str) -> DataFrame:
    """Listing-page rows strictly inside the stock section of each page."""
    return pages.listing_section(read_table(spark, tables, "listing_pages"))


def listing_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Stock-section rows that cannot be split into code, name, market and industry."""
    return pages.listing_rejects(pages.listing_section(read_table(spark, tables, "listing_pages")))


def trading_day_count(spark: SparkSession, tables: str) -> DataFrame:
    """Open trading days per calendar year of the trading calendar."""
    return cal_ops.trading_day_count(inputs.calendar(spark, tables))


def find_trading_days(spark: SparkSession, tables: str) -> DataFrame:
    """Five open days back from every date of 2025, the anchor included when open."""
    anchors = inputs.civil_dates(spark, "2025-01-01", "2025-12-31")
    return cal_ops.find_trading_days(inputs.calendar(spark, tables), anchors, 5, True, "forward")


def find_trading_days_future(spark: SparkSession, tables: str) -> DataFrame:
    """Three open days after every date of 2025 (the search called 'backward')."""
    anchors = inputs.civil_dates(spark, "2025-01-01", "2025-12-31")
    return cal_ops.find_trading_days(inputs.calendar(spark, tables), anchors, 3, False, "backward")


def open_day_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Bars dated on open trading days (dates absent from the calendar count as closed)."""
    return cal_ops.trading_day_filter(inputs.bars(spark, tables), inputs.calendar(spark, tables))


def closed_day_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Validation report: bars dated on closed days or on days the calendar lacks."""
    rows = cal_ops.closed_day_rows(inputs.bars(spark, tables), inputs.calendar(spark, tables))
    return rows.select("stock_code", "date", "reason")


# Bars -------------------------------------------------------------------------


def bars_in_range(spark: SparkSession, tables: str) -> DataFrame:
    """All bars of all stocks from 2023-10-20 to 2023-12-30, inclusive."""
    return bar_ops.bars_in_range(inputs.raw_bars(spark, tables), "2023-10-20", "2023-12-30")


def kline_chart_data(spark: SparkSession, tables: str) -> DataFrame:
    """Chart data for stock 3317 in 2025: daily candles in date order with a red/green colour."""
    return bar_ops.kline_series(inputs.raw_bars(spark, tables), 2025, stock_code="3317")


def kline_series_all(spark: SparkSession, tables: str) -> DataFrame:
    """Chart data for every stock in 2024, ordered by stock and date."""
    return bar_ops.kline_series(inputs.raw_bars(spark, tables), 2024)


def avg_price(spark: SparkSession, tables: str) -> DataFrame:
    """Mean close of every stock over 2023."""
    return bar_ops.avg_price(inputs.raw_bars(spark, tables), "2023-01-01", "2023-12-31")


def avg_price_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Mean close and bar count of every stock in every year it traded."""
    return bar_ops.avg_price_by_year(inputs.raw_bars(spark, tables))


def latest_bars(spark: SparkSession, tables: str) -> DataFrame:
    """The last five bars per stock up to 2025-06-30, ranked from the latest."""
    return bar_ops.latest_bars(inputs.raw_bars(spark, tables), "2025-06-30", 5)


# Indicators -------------------------------------------------------------------


def candle_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Candle class of every bar against the stock's previous bar."""
    return ind.candle_trend(inputs.bars(spark, tables))


def candle_trend_on(spark: SparkSession, tables: str) -> DataFrame:
    """Candle class of each stock on 2024-06-04 (previous bar found before the date filter)."""
    return ind.candle_trend_on(inputs.raw_bars(spark, tables), "2024-06-04")


def candle_class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of bars of each stock in each candle class."""
    return ind.candle_class_counts(ind.candle_trend(inputs.bars(spark, tables)))


def moving_averages(spark: SparkSession, tables: str) -> DataFrame:
    """The six calendar-day moving averages of close for every bar."""
    return ind.moving_averages(inputs.bars(spark, tables))


def kd_cross(spark: SparkSession, tables: str) -> DataFrame:
    """KD golden and death crosses from 2019 to 2025 (zones 20 and 80), ordered by stock and date."""
    return ind.kd_cross(inputs.bars(spark, tables), "2019-01-01", "2025-12-31", 20, 80).orderBy("stock_code", "date")


def volume_class(spark: SparkSession, tables: str) -> DataFrame:
    """Relative-volume class of every stock on 2025-12-10 among its last 20 bars."""
    return screens.volume_class(
        inputs.raw_bars(spark, tables), inputs.calendar(spark, tables), inputs.thresholds(spark, tables), 20, "2025-12-10"
    )


def volume_class_all_days(spark: SparkSession, tables: str) -> DataFrame:
    """Relative-volume class (20 bars) of every stock on every trading day of 2025."""
    return screens.volume_class_all_days(
        inputs.raw_bars(spark, tables), inputs.calendar(spark, tables), inputs.thresholds(spark, tables), 20, 2025
    )


def kd_cross_volume(spark: SparkSession, tables: str) -> DataFrame:
    """KD crossings together with the same day's relative-volume class (20 bars)."""
    return screens.kd_cross_volume(
        inputs.raw_bars(spark, tables), inputs.calendar(spark, tables), inputs.thresholds(spark, tables),
        20, "2019-01-01", "2025-12-31", 20, 80,
    )


# Screens ----------------------------------------------------------------------


def rising_stocks(spark: SparkSession, tables: str) -> DataFrame:
    """Stocks whose close rose on more than three of their last five bars up to 2025-12-31."""
    return screens.rising_stocks(inputs.raw_bars(spark, tables), "2025-12-31", 5, 3)


def rising_stocks_history(spark: SparkSession, tables: str) -> DataFrame:
    """The rising-stock screen as of every trading day of 2025, for back-testing."""
    return screens.rising_stocks_history(inputs.raw_bars(spark, tables), inputs.calendar(spark, tables), 2025, 5, 3)


def _gap_screen(spark: SparkSession, tables: str, ma1: str, ma2: str, date: str, days: int, pct: float,
                compare: str, fresh: bool) -> DataFrame:
    dates = screens.gap_window_dates(inputs.calendar(spark, tables), date, days)
    run = screens.ma_gap_screen_fresh if fresh else screens.ma_gap_screen
    return run(inputs.raw_bars(spark, tables), dates, ma1, ma2, pct, compare)


def ma_gap_screen(spark: SparkSession, tables: str) -> DataFrame:
    """Stored MA5 at least 3% above MA20 on any of the ten trading days to 2025-06-30."""
    return _gap_screen(spark, tables, "ma5", "ma20", "2025-06-30", 10, 3.0, "above", fresh=False)


def ma_gap_screen_below(spark: SparkSession, tables: str) -> DataFrame:
    """Stored MA10 at least 3% below MA60 on any of the ten trading days to 2025-09-30."""
    return _gap_screen(spark, tables, "ma10", "ma60", "2025-09-30", 10, 3.0, "below", fresh=False)


def ma_gap_screen_fresh(spark: SparkSession, tables: str) -> DataFrame:
    """Fresh MA5 at least 3% above fresh MA20 on any of the ten trading days to 2025-12-10."""
    return _gap_screen(spark, tables, "ma5", "ma20", "2025-12-10", 10, 3.0, "above", fresh=True)


def industry_breadth(spark: SparkSession, tables: str) -> DataFrame:
    """Per industry and day, how many listed stocks' candles rose, fell, stayed flat or are unclassed."""
    return screens.industry_breadth(ind.candle_trend(inputs.bars(spark, tables)), inputs.securities(spark, tables))


def top_holding_candles(spark: SparkSession, tables: str) -> DataFrame:
    """Candle class on 2025-12-10 of each security flagged as a top fund holding."""
    return screens.top_holding_candles(inputs.raw_bars(spark, tables), inputs.securities(spark, tables), "2025-12-10")


# SQL functions ----------------------------------------------------------------


def signal_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """How closes moved 5, 10 and 20 bars after each signal, compared with all bars."""
    row = inputs.thresholds(spark, tables).where("compare_with = 20").select("very_high").first()
    flagged = checks.signal_flags(inputs.bars(spark, tables), inputs.calendar(spark, tables), row[0] if row else None)
    return checks.later_returns(flagged)


def bar_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Stocks and days on which parsed history and vendor bars differ or one or both have no bar."""
    parsed = history.history_candidates(inputs.history_payloads(spark, tables))
    return checks.reconcile_bars(parsed, inputs.raw_bars(spark, tables), inputs.calendar(spark, tables))


def sql_procedures(spark: SparkSession, tables: str) -> DataFrame:
    """The five trading days up to each KD crossing of 2025, by three SQL table functions in one statement."""
    sqlfn.register_sql_procedures(spark, inputs.raw_bars(spark, tables), inputs.calendar(spark, tables))
    return sqlfn.days_before_crosses(spark, "2025-01-01", "2025-12-31")


def sql_avg_price(spark: SparkSession, tables: str) -> DataFrame:
    """Average price over 2023 through the session SQL scalar function, called per stock."""
    sqlfn.register_sql_functions(spark, inputs.raw_bars(spark, tables))
    return sqlfn.avg_price_per_stock(spark, "2023-01-01", "2023-12-31")


def sql_candle_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Candle classes through the session SQL table function, applied laterally per stock."""
    sqlfn.register_sql_functions(spark, inputs.raw_bars(spark, tables))
    return sqlfn.candle_trend_lateral(spark)


# Reference SQL ----------------------------------------------------------------
# Plain SQL over the tables registered as views under their own names.

_DISTINCT_BARS = "bars AS (SELECT DISTINCT * FROM ta_bars)"

BARS_IN_RANGE_SQL = f"""
WITH {_DISTINCT_BARS}
SELECT * FROM bars WHERE date BETWEEN DATE '2023-10-20' AND DATE '2023-12-30'
"""

AVG_PRICE_2023_SQL = f"""
WITH {_DISTINCT_BARS}
SELECT stock_code,
       CAST(avg(close) FILTER (WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31') AS DOUBLE) AS avg_close
FROM bars GROUP BY stock_code
"""

AVG_PRICE_BY_YEAR_SQL = f"""
WITH {_DISTINCT_BARS}
SELECT stock_code, CAST(year(date) AS INTEGER) AS year, CAST(avg(close) AS DOUBLE) AS avg_close,
       count(*) AS bars
FROM bars GROUP BY stock_code, year(date)
"""

LATEST_BARS_SQL = f"""
WITH {_DISTINCT_BARS},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY stock_code ORDER BY date DESC) AS INTEGER) AS rank
  FROM bars WHERE date <= DATE '2025-06-30'
)
SELECT * FROM ranked WHERE rank <= 5
"""

# Candle classes written with correlated lookups of the previous bar, over a
# CTE named ``bars`` (stock_code, date, open, high, low, close).
CANDLE_CLASS_SQL_BODY = """
paired AS (
  SELECT b.stock_code, b.date, b.open, b.high, b.low, b.close,
         p.open AS po, p.high AS ph, p.low AS pl, p.close AS pc
  FROM bars b
  LEFT JOIN bars p ON p.stock_code = b.stock_code
   AND p.date = (SELECT max(x.date) FROM bars x WHERE x.stock_code = b.stock_code AND x.date < b.date)
)
SELECT stock_code, date,
  CAST(CASE
    WHEN po IS NULL THEN 99
    WHEN low > ph THEN 3
    WHEN high < pl THEN -3
    WHEN open > po AND high > ph AND low > pl AND close > pc THEN 2
    WHEN open < po AND high < ph AND low < pl AND close < pc THEN -2
    WHEN close > pc THEN 1
    WHEN close < pc THEN -1
    WHEN close = pc THEN 0
    ELSE 99 END AS INTEGER) AS up_down
FROM paired
"""

CANDLE_TREND_SQL = f"WITH {_DISTINCT_BARS},{CANDLE_CLASS_SQL_BODY}"

CANDLE_TREND_ON_SQL = f"""
SELECT stock_code, date, up_down FROM ({CANDLE_TREND_SQL}) WHERE date = DATE '2024-06-04'
"""

CANDLE_CLASS_COUNTS_SQL = f"""
SELECT stock_code, up_down, count(*) AS bars FROM ({CANDLE_TREND_SQL}) GROUP BY stock_code, up_down
"""

# Moving averages as correlated averages over calendar-day ranges, over a CTE
# named ``bars`` (stock_code, date, close).
MOVING_AVERAGES_SQL_BODY = "SELECT b.stock_code, b.date,\n" + ",\n".join(
    f"""  (SELECT CAST(avg(round(x.close, 2)) AS DOUBLE) FROM bars x WHERE x.stock_code = b.stock_code
     AND x.date > b.date - INTERVAL {n} DAY AND x.date <= b.date) AS ma{n}"""
    for n in (5, 10, 20, 60, 120, 240)
) + "\nFROM bars b\n"

MOVING_AVERAGES_SQL = f"WITH {_DISTINCT_BARS}\n{MOVING_AVERAGES_SQL_BODY}"

KD_CROSS_SQL = f"""
WITH {_DISTINCT_BARS},
lagged AS (
  SELECT stock_code, date, k_value AS k, d_value AS d,
         lag(k_value) OVER (PARTITION BY stock_code ORDER BY date) AS pk,
         lag(d_value) OVER (PARTITION BY stock_code ORDER BY date) AS pd
  FROM bars
),
marked AS (
  SELECT stock_code, date,
    CASE WHEN k > d AND pk <= pd AND pk < 20 AND pd < 20 THEN 'golden_cross'
         WHEN k < d AND pk >= pd AND pk > 80 AND pd > 80 THEN 'death_cross' END AS result
  FROM lagged WHERE date BETWEEN DATE '2019-01-01' AND DATE '2025-12-31'
)
SELECT * FROM marked WHERE result IS NOT NULL ORDER BY stock_code, date
"""

RISING_STOCKS_SQL = f"""
WITH {_DISTINCT_BARS},
recent AS (
  SELECT stock_code, date, close,
         row_number() OVER (PARTITION BY stock_code ORDER BY date DESC) AS rn
  FROM bars WHERE date <= DATE '2025-12-31'
),
six AS (
  SELECT stock_code, date, close,
         lag(close) OVER (PARTITION BY stock_code ORDER BY date) AS prev_close
  FROM recent WHERE rn <= 6
)
SELECT stock_code, CAST(sum(CASE WHEN close > prev_close THEN 1 ELSE 0 END) AS INTEGER) AS days_price_up
FROM six GROUP BY stock_code
HAVING sum(CASE WHEN close > prev_close THEN 1 ELSE 0 END) > 3
"""

KLINE_CHART_DATA_SQL = f"""
WITH {_DISTINCT_BARS}
SELECT date, open, high, low, close, volume,
       CASE WHEN close > open THEN 'red' ELSE 'green' END AS color
FROM bars WHERE stock_code = '3317' AND date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
ORDER BY date
"""

KLINE_SERIES_ALL_SQL = f"""
WITH {_DISTINCT_BARS}
SELECT stock_code, date, open, high, low, close, volume,
       CASE WHEN close > open THEN 'red' ELSE 'green' END AS color
FROM bars WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
ORDER BY stock_code, date
"""

SQL_AVG_PRICE_SQL = AVG_PRICE_2023_SQL
SQL_CANDLE_TREND_SQL = CANDLE_TREND_SQL
