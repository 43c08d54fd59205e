"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import duckdb
import pytest

from compare import assert_same_rows, rows_of
from marketspark.plans import analytics, loads

CASES = {
    "bars_in_range": analytics.BARS_IN_RANGE_SQL,
    "avg_price": analytics.AVG_PRICE_2023_SQL,
    "avg_price_by_year": analytics.AVG_PRICE_BY_YEAR_SQL,
    "latest_bars": analytics.LATEST_BARS_SQL,
    "candle_trend": analytics.CANDLE_TREND_SQL,
    "candle_trend_on": analytics.CANDLE_TREND_ON_SQL,
    "candle_class_counts": analytics.CANDLE_CLASS_COUNTS_SQL,
    "moving_averages": analytics.MOVING_AVERAGES_SQL,
    "kd_cross": analytics.KD_CROSS_SQL,
    "rising_stocks": analytics.RISING_STOCKS_SQL,
    "kline_chart_data": analytics.KLINE_CHART_DATA_SQL,
    "kline_series_all": analytics.KLINE_SERIES_ALL_SQL,
    "sql_avg_price": analytics.SQL_AVG_PRICE_SQL,
    "sql_candle_trend": analytics.SQL_CANDLE_TREND_SQL,
}


VIEWS = ("ta_bars", "history_payloads", "watchlist", "quote_payloads")
JOBS = {name: getattr(analytics, name) for name in CASES}
CASES["backfill_manifest"] = loads.BACKFILL_MANIFEST_SQL
JOBS["backfill_manifest"] = loads.backfill_manifest
CASES["quote_rejects"] = loads.QUOTE_REJECTS_SQL
JOBS["quote_rejects"] = loads.quote_rejects
CASES["quote_snapshots"] = loads.QUOTE_SNAPSHOTS_SQL
JOBS["quote_snapshots"] = loads.quote_snapshots
for _name in ("history_rejects", "daily_history_upsert", "daily_history_load", "candle_trend_history",
              "moving_averages_history", "moving_average_refresh"):
    CASES[_name] = getattr(loads, _name.upper() + "_SQL")
    JOBS[_name] = getattr(loads, _name)


@pytest.mark.parametrize("job", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, job):
    con = duckdb.connect()
    for view in VIEWS:
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{tables}/{view}.parquet')")
    expected = con.execute(CASES[job]).fetchall()
    columns = [d[0] for d in con.description]
    got = JOBS[job](spark, tables)
    assert got.columns == columns
    assert_same_rows(rows_of(got), expected)
