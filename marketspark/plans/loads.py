"""Load jobs: parse landed payloads and pages, quarantine what cannot be read,
and write the market tables.  Each is a function of ``(spark, tables)``.

Jobs write under a new folder of the session's shared checkpoint folder and
return what they wrote, read back from storage; the read-back also ends the
lineage, so later use never recomputes the parse.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketspark import schemas
from marketspark.operators.changes import changed_rows
from marketspark.operators.indicators import candle_trend, moving_averages, with_kd_values
from marketspark.operators.screens import volume_class
from marketspark.plans import analytics, inputs
from marketspark.session import run_dir, stored
from marketspark.sinks import analysis_table, storage
from marketspark.sinks.change_log import finished_batches
from marketspark.sources import history, pages, quotes
from marketspark.sources.tables import read_table, unread_payloads

HISTORY_START = "2019-01-01"
HISTORY_LAST_MONTH = "2025-12-01"


def calendar_load(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Build the calendar from the holiday pages; replace only the years they list."""
    location = location or os.path.join(run_dir(spark, "calendar"), "calendar")
    storage.replace_calendar_years(inputs.calendar(spark, tables), location)
    return storage.read_calendar(spark, location)


def security_master_load(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Build the security list, quarantine malformed rows, append to the securities table."""
    base = location or run_dir(spark, "securities")
    section = pages.listing_section(read_table(spark, tables, "listing_pages")).cache()
    holdings = pages.top_holdings(read_table(spark, tables, "holdings_pages"))
    storage.append_table(pages.listing_rejects(section), os.path.join(base, "listing_rejects"))
    storage.append_table(pages.security_master(section, holdings), os.path.join(base, "securities"))
    section.unpersist()
    return spark.read.schema(schemas.SECURITIES).parquet(os.path.join(base, "securities"))


def history_quotes(spark: SparkSession, tables: str, elements: DataFrame | None = None) -> DataFrame:
    """Parsed history rows with records equal to the stock's previous one dropped.

    Arrival order is split into slices as the number of rows asks for, so a
    stock with a large share of the payloads is compared across many tasks.
    """
    if elements is None:
        elements = parsed_elements(spark, tables)
    kept = changed_rows(history.candidates_of(elements), schemas.QUOTE_RECORD_COLUMNS, ["seq", "position"])
    return kept.select(*history.HISTORY_ROW_COLUMNS)


def parsed_elements(spark: SparkSession, tables: str) -> DataFrame:
    """History elements parsed once into a table in the shared checkpoint folder.

    Rejects, candidates and change detection (which reads the rows twice)
    all start from it, and a lost executor resumes from it.
    """
    return stored(history.history_elements(inputs.history_payloads(spark, tables)), "history-elements")


def daily_history_load(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Parse history payloads, quarantine bad elements, append changed rows to the quotes table."""
    base = location or run_dir(spark, "history")
    elements = parsed_elements(spark, tables)
    storage.append_table(history.rejects_of(elements), os.path.join(base, "history_rejects"))
    quotes_path = os.path.join(base, "quotes", "source=history")
    storage.append_quotes(history_quotes(spark, tables, elements), quotes_path)
    return spark.read.schema(schemas.QUOTES).parquet(quotes_path).select(*history.HISTORY_ROW_COLUMNS)


def history_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """History bodies and elements the daily history load cannot parse, with the first failed check."""
    return history.history_rejects(inputs.history_payloads(spark, tables))


def daily_history_upsert(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Merge parsed history into a bar table keyed by stock and date; a new snapshot.

    With the same ``location`` the next run merges into the snapshot of this one.
    """
    base = os.path.join(location or run_dir(spark, "history"), "history_bars")
    candidates = history.history_candidates(inputs.history_payloads(spark, tables))
    path = storage.upsert_bars(spark, candidates, base, storage.latest_snapshot(spark, base))
    return spark.read.parquet(path)


def backfill_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Every watched stock and month of 2019-2025, with landed payload counts and a data flag."""
    return history.backfill_manifest(
        inputs.watchlist(spark, tables), read_table(spark, tables, "history_payloads"),
        HISTORY_START, HISTORY_LAST_MONTH,
    )


# Reference SQL for backfill_manifest, over the landed tables registered as views.
BACKFILL_MANIFEST_SQL = """
WITH months AS (
  SELECT CAST(m AS DATE) AS month
  FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(m)
),
stocks AS (SELECT DISTINCT stock_code FROM watchlist),
landed AS (
  SELECT stock_code, month, count(DISTINCT seq) AS payloads,
         bool_or(CASE WHEN json_valid(body)
                      THEN coalesce(json_array_length(json_extract(body, '$.data')), 0) > 0
                      ELSE false END) AS has_data
  FROM history_payloads
  GROUP BY stock_code, month
)
SELECT s.stock_code, m.month, CAST(coalesce(l.payloads, 0) AS BIGINT) AS payloads,
       coalesce(l.has_data, false) AS has_data
FROM stocks s CROSS JOIN months m
LEFT JOIN landed l ON l.stock_code = s.stock_code AND l.month = m.month
"""


# Reference SQL for quote_rejects, over the landed tables registered as views.
QUOTE_REJECTS_SQL = r"""
WITH p AS (SELECT DISTINCT seq, stock_code, fetched_at, body FROM quote_payloads),
j AS (
  SELECT seq, stock_code, fetched_at, json_valid(body) AS ok,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.msgArray[0]') END AS q
  FROM p
),
r AS (
  SELECT seq, stock_code, fetched_at,
    CASE WHEN NOT ok THEN 'bad_json'
         WHEN q IS NULL OR json_type(q) <> 'OBJECT' THEN 'empty'
         WHEN NOT regexp_full_match(replace(coalesce(json_extract_string(q, '$.tv'), '0'), '-', '0'),
                                    '\s*[+-]?[0-9]+\s*') THEN 'bad_volume'
    END AS reason
  FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def _sql_field(key: str, default: str = "0") -> str:
    return f"coalesce(json_extract_string(q, '$.{key}'), '{default}')"


def _sql_safe_number(key: str) -> str:
    cleaned = f"replace(replace({_sql_field(key)}, ',', ''), '-', '0')"
    pattern = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"
    return (f"coalesce(CASE WHEN regexp_full_match({cleaned}, {pattern}) "
            f"THEN TRY_CAST(trim({cleaned}) AS DOUBLE) END, 0.0)")


# Reference SQL for quote_snapshots: the polls that are not rejects, typed.
QUOTE_SNAPSHOTS_SQL = f"""
WITH p AS (SELECT DISTINCT seq, stock_code, fetched_at, body FROM quote_payloads),
j AS (
  SELECT seq, stock_code, fetched_at, CASE WHEN json_valid(body) THEN json_extract(body, '$.msgArray[0]') END AS q
  FROM p
),
ok AS (
  SELECT * FROM j
  WHERE q IS NOT NULL AND json_type(q) = 'OBJECT'
    AND regexp_full_match(replace({_sql_field("tv")}, '-', '0'), '\\s*[+-]?[0-9]+\\s*')
)
SELECT seq, stock_code, fetched_at, CAST(fetched_at AS DATE) AS date,
       {_sql_field("t", "00:00:00")} AS time,
       CAST(trim(replace({_sql_field("tv")}, '-', '0')) AS BIGINT) AS volume,
       0.0::DOUBLE AS turnover,
       {_sql_safe_number("o")} AS open, {_sql_safe_number("h")} AS high, {_sql_safe_number("l")} AS low,
       {_sql_safe_number("y")} AS close,
       CASE WHEN {_sql_safe_number("z")} <> 0 THEN {_sql_safe_number("z")} - {_sql_safe_number("y")} ELSE 0.0 END
         AS change,
       CAST(trunc({_sql_safe_number("v")}) AS BIGINT) AS trade_count,
       {_sql_safe_number("z")} AS last_price
FROM ok
"""


# Parsed history elements with the first failed check, as SQL common table expressions.
_HISTORY_ELEMENTS_CTES = r"""
WITH p AS (SELECT DISTINCT seq, stock_code, month, body FROM history_payloads),
j AS (
  SELECT seq, stock_code, month, json_valid(body) AS ok,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.data') END AS data
  FROM p
),
el AS (
  SELECT seq, stock_code, month, CAST(i AS INTEGER) AS position, json_extract(data, '$[' || i || ']') AS e
  FROM j, range(0, CAST(CASE WHEN ok AND json_type(data) = 'ARRAY' THEN json_array_length(data) ELSE 0 END AS BIGINT)) t(i)
),
cells AS (
  SELECT *, json_extract_string(e, '$[0]') AS c0,
         replace(json_extract_string(e, '$[1]'), ',', '') AS c1,
         replace(json_extract_string(e, '$[8]'), ',', '') AS c8,
         regexp_extract(json_extract_string(e, '$[0]'), '^\s*([0-9]+)\s*/\s*([0-9]+)\s*/\s*([0-9]+)\s*$', ['y', 'm', 'd']) AS ymd
  FROM el
),
checked AS (
  SELECT seq, stock_code, month, position,
    CASE WHEN json_type(e) <> 'ARRAY' OR json_array_length(e) <> 9 THEN 'cell_count'
         WHEN c0 IS NULL OR ymd.y = ''
           OR try_strptime(printf('%04d-%02d-%02d', TRY_CAST(ymd.y AS BIGINT) + 1911, TRY_CAST(ymd.m AS BIGINT),
                                  TRY_CAST(ymd.d AS BIGINT)), '%Y-%m-%d') IS NULL THEN 'bad_date'
         WHEN c1 IS NULL OR c8 IS NULL OR NOT regexp_full_match(c1, '[+-]?[0-9]+')
           OR NOT regexp_full_match(c8, '[+-]?[0-9]+') THEN 'bad_integer'
    END AS reason
  FROM cells
)
"""

# Reference SQL for history_rejects.
HISTORY_REJECTS_SQL = _HISTORY_ELEMENTS_CTES + """
SELECT seq, stock_code, month, NULL::INTEGER AS position, 'bad_json' AS reason FROM j WHERE NOT ok
UNION ALL
SELECT seq, stock_code, month, position, reason FROM checked WHERE reason IS NOT NULL
"""


def _sql_cell_number(i: int) -> str:
    cleaned = f"replace(replace(coalesce(json_extract_string(e, '$[{i}]'), ''), ',', ''), '-', '0')"
    pattern = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"
    return (f"coalesce(CASE WHEN regexp_full_match({cleaned}, {pattern}) "
            f"THEN TRY_CAST(trim({cleaned}) AS DOUBLE) END, 0.0)")


# Typed daily rows of the elements that pass every check.
_HISTORY_CANDIDATES_CTES = _HISTORY_ELEMENTS_CTES + f""",
candidates AS (
  SELECT c.stock_code,
         CAST(try_strptime(printf('%04d-%02d-%02d', TRY_CAST(ymd.y AS BIGINT) + 1911, TRY_CAST(ymd.m AS BIGINT),
                                  TRY_CAST(ymd.d AS BIGINT)), '%Y-%m-%d') AS DATE) AS date,
         '00:00:00' AS time,
         CAST(c1 AS BIGINT) AS volume,
         {_sql_cell_number(2)} AS turnover,
         {_sql_cell_number(3)} AS open,
         {_sql_cell_number(4)} AS high,
         {_sql_cell_number(5)} AS low,
         {_sql_cell_number(6)} AS close,
         {_sql_cell_number(7)} AS change,
         CAST(c8 AS BIGINT) AS trade_count,
         CASE WHEN starts_with(json_extract_string(e, '$[7]'), '-') THEN -{_sql_cell_number(7)}
              ELSE {_sql_cell_number(7)} END AS change_signed,
         c.seq, c.position
  FROM cells c JOIN checked k USING (seq, position)
  WHERE k.reason IS NULL
)"""

# Reference SQL for daily_history_upsert: the latest payload's row per stock and date.
DAILY_HISTORY_UPSERT_SQL = _HISTORY_CANDIDATES_CTES + """
SELECT stock_code, date, volume, turnover, open, high, low, close, change, change_signed, trade_count, seq
FROM candidates
QUALIFY row_number() OVER (PARTITION BY stock_code, date ORDER BY seq DESC, position DESC) = 1
"""

# Reference SQL for daily_history_load: rows whose stored values differ from the stock's previous row.
DAILY_HISTORY_LOAD_SQL = _HISTORY_CANDIDATES_CTES + """
SELECT stock_code, date, time, volume, turnover, open, high, low, close, change, trade_count, change_signed, seq
FROM candidates
QUALIFY (stock_code, date, time, volume, turnover, open, high, low, close, change, trade_count)
        IS DISTINCT FROM lag((stock_code, date, time, volume, turnover, open, high, low, close, change, trade_count))
                         OVER (PARTITION BY stock_code ORDER BY seq, position)
"""


_HISTORY_BARS_CTES = _HISTORY_CANDIDATES_CTES + """,
bars AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY stock_code, date ORDER BY seq DESC, position DESC) = 1
)"""

# Reference SQL for the indicators over the parsed daily history.
CANDLE_TREND_HISTORY_SQL = _HISTORY_BARS_CTES + "," + analytics.CANDLE_CLASS_SQL_BODY
MOVING_AVERAGES_HISTORY_SQL = _HISTORY_BARS_CTES + "\n" + analytics.MOVING_AVERAGES_SQL_BODY


# Reference SQL for moving_average_refresh with every stock chosen: each stored
# row (repeats kept) with its averages recomputed over the distinct bars.
MOVING_AVERAGE_REFRESH_SQL = (
    "WITH bars AS (SELECT DISTINCT * FROM ta_bars),\nfresh AS (\n"
    + analytics.MOVING_AVERAGES_SQL_BODY
    + ")\nSELECT t.stock_code, t.date, t.open, t.high, t.low, t.close, t.volume, t.k_value, t.d_value,\n"
    + "       f.ma5, f.ma10, f.ma20, f.ma60, f.ma120, f.ma240\n"
    + "FROM ta_bars t JOIN fresh f ON f.stock_code = t.stock_code AND f.date = t.date\n"
)


def moving_average_refresh(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Recompute the averages of every stock of the bar table into a new snapshot."""
    base = location or run_dir(spark, "bars")
    path = storage.refresh_moving_averages(inputs.raw_bars(spark, tables), None, base)
    return spark.read.schema(schemas.BARS).parquet(path)


def kd_values(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """K and D of every bar, computed from prices; a new snapshot of the bar table gets those it lacks."""
    base = location or run_dir(spark, "bars")
    prices = inputs.bars(spark, tables).select("stock_code", "date", "high", "low", "close")
    fresh = stored(with_kd_values(prices).select("stock_code", "date", "k_value", "d_value"), "kd-values")
    storage.fill_kd_values(inputs.raw_bars(spark, tables), fresh, base)
    return fresh


def analysis_table_build(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Merge newly landed history into the analysis bar table at ``location``, with averages, K and D.

    A run takes the payloads whose ``seq`` follows that of earlier runs and works
    out only the indicators that their days change.
    """
    base = location or run_dir(spark, "analysis")
    done = finished_batches(spark, base, analysis_table.LAST)
    new, upto = unread_payloads(inputs.history_payloads(spark, tables), max(done, default=None))
    if upto is not None:
        analysis_table.update_analysis_table(history.history_candidates(new), base, upto)
    return analysis_table.read_analysis_table(spark, base)


def _history_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Daily bars from the parsed history: one per stock and date (see the upsert)."""
    candidates = history.history_candidates(inputs.history_payloads(spark, tables))
    return storage.merge_bars(None, candidates)


def candle_trend_history(spark: SparkSession, tables: str) -> DataFrame:
    """Candle classes over the parsed daily history (one bar per stock and date)."""
    return candle_trend(_history_bars(spark, tables))


def moving_averages_history(spark: SparkSession, tables: str) -> DataFrame:
    """Calendar-day moving averages over the parsed daily history closes."""
    return moving_averages(_history_bars(spark, tables))


def volume_class_history_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Relative-volume class of every stock on 2025-12-10 over the parsed daily history (20 bars)."""
    bars = stored(_history_bars(spark, tables).select("stock_code", "date", "volume"), "history-volumes")
    return volume_class(bars, inputs.calendar(spark, tables), inputs.thresholds(spark, tables), 20, "2025-12-10")


def quote_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Typed snapshots of every landed live-quote poll (no watchlist, calendar or change filter).

    Landed copies (same ``seq``) are dropped after parsing, shuffling the
    typed rows rather than the raw bodies.
    """
    return quotes.quote_snapshots(inputs.quote_payloads(spark, tables)).dropDuplicates(["seq"])


def quote_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Validation report: landed polls that yield no snapshot, with the reason (copies once)."""
    return quotes.quote_rejects(inputs.quote_payloads(spark, tables)).dropDuplicates(["seq"])
