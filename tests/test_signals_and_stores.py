"""K and D, the analysis table, candles, reconciliation, the signal test and SQL procedures against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import brute
import pandas as pd
import pytest
from compare import assert_same_rows, rows_of
from pyspark.sql import functions as F

from marketspark.operators.indicators import with_kd_values
from marketspark.plans import analytics, loads
from marketspark.sinks import storage

PRICES = ("open", "high", "low", "close")


def plain_kd(bars: list[dict]) -> list[tuple]:
    k = d = 50.0
    out = []
    for i, bar in enumerate(bars):
        if i < 8 or pd.isna(bar["close"]):
            out.append((None, None))
            continue
        low = min(b["low"] for b in bars[i - 8 : i + 1])
        high = max(b["high"] for b in bars[i - 8 : i + 1])
        place = 50.0 if high == low else 100 * (bar["close"] - low) / (high - low)
        k = k * 2 / 3 + place / 3
        d = d * 2 / 3 + k / 3
        out.append((k, d))
    return out


def assert_close(got: dict, want: dict) -> None:
    assert got.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(got[key], values, strict=True):
            assert a == b or (a is not None and b is not None and a == pytest.approx(b, abs=1e-9)), (key, got[key], values)


def linked_tables(tables: str, folder, *without: str) -> str:
    folder.mkdir()
    for name in os.listdir(tables):
        if name.split(".")[0] not in without:
            (folder / name).symlink_to(os.path.join(tables, name))
    return str(folder)


def test_kd_values(spark, tables, tmp_path):
    want = {}
    for code, g in brute.bars_by_stock(tables).items():
        bars = g.to_dict("records")
        want |= {(code, bar["date"]): kd for bar, kd in zip(bars, plain_kd(bars), strict=True)}
    got = loads.kd_values(spark, tables, str(tmp_path))
    assert_close({(r.stock_code, r.date): (r.k_value, r.d_value) for r in got.collect()}, want)
    # The snapshot has the same rows, with K and D only where they were missing.
    old = spark.read.parquet(f"{tables}/ta_bars.parquet")
    new = spark.read.parquet(storage.latest_snapshot(spark, str(tmp_path)))
    rest = [c for c in old.columns if c not in ("k_value", "d_value")]
    assert_same_rows(rows_of(new, rest), rows_of(old, rest))
    had, keys = old.where("k_value is not null and d_value is not null"), ["stock_code", "date", "k_value", "d_value"]
    assert had.select(keys).exceptAll(new.select(keys)).isEmpty()
    assert new.where("k_value is null").count() <= old.where("k_value is null").count()


def test_scaled_prices_have_the_same_kd(spark):
    start = dt.date(2020, 1, 1)
    rows = [("a", start + dt.timedelta(i), 10.0 + i % 7, 9.0 - i % 3, 9.5 + i % 5 / 4) for i in range(2500)] + [("b", start, 1.0, 1.0, 1.0)]
    bars = spark.createDataFrame(rows, "stock_code string, date date, high double, low double, close double")
    scaled = bars.select("stock_code", "date", *(F.col(c) * 1024 for c in ("high", "low", "close"))).toDF(*bars.columns)
    assert_same_rows(rows_of(with_kd_values(scaled), ["stock_code", "date", "k_value"]), rows_of(with_kd_values(bars), ["stock_code", "date", "k_value"]))


def plain_analysis(tables: str) -> dict:
    stocks = defaultdict(list)
    for row in brute.history_upsert(tables).values():
        if min(row[c] for c in PRICES) > 0:
            stocks[row["stock_code"]].append(row)
    want = {}
    for code, bars in stocks.items():
        bars.sort(key=lambda bar: bar["date"])
        means = zip(*(brute.calendar_ma(pd.DataFrame(bars), n) for n in (5, 10, 20, 60, 120, 240)), strict=True)
        for bar, kd, ma in zip(bars, plain_kd(bars), means, strict=True):
            want[code, bar["date"]] = (*(bar[c] for c in (*PRICES, "volume")), *kd, *ma)
    return want


def test_analysis_table_over_several_runs(spark, small_tables, tmp_path):
    want = plain_analysis(small_tables)
    as_dict = lambda frame: {tuple(r[:2]): tuple(r[2:]) for r in frame.collect()}
    assert_close(as_dict(loads.analysis_table_build(spark, small_tables)), want)
    tables, store = linked_tables(small_tables, tmp_path / "tables", "history_payloads"), str(tmp_path / "store")
    payloads = spark.read.parquet(f"{small_tables}/history_payloads.parquet")
    cuts = [*payloads.approxQuantile("seq", [0.3, 0.6], 0.01), None]
    for cut in cuts:
        part = payloads if cut is None else payloads.where(F.col("seq") <= cut)
        part.write.mode("overwrite").parquet(f"{tables}/history_payloads.parquet")
        got = loads.analysis_table_build(spark, tables, store)
    assert_close(as_dict(got), want)
    folders = os.listdir(store)
    assert len(folders) == 3
    assert_close(as_dict(loads.analysis_table_build(spark, tables, store)), want)
    assert os.listdir(store) == folders


def test_bar_reconciliation(spark, tables):
    ours = brute.history_upsert(tables)
    theirs = {(code, bar["date"]): bar for code, g in brute.bars_by_stock(tables).items() for bar in g.to_dict("records")}
    dates = defaultdict(list)
    for code, date in {*ours, *theirs}:
        dates[code].append(date)
    number = lambda x: None if x is None or pd.isna(x) else x
    want = []
    for key in {*ours, *theirs}:
        a, b = ours.get(key), theirs.get(key)
        value = lambda bar, c: None if number(bar[c]) is None else round(bar[c], 2)
        differing = [c for c in (*PRICES, "volume") if a and b and value(a, c) != value(b, c)]
        if not a or not b or differing:
            status = "only_bars" if not a else "only_history" if not b else "differs"
            want.append((*key, status, differing, a and a["close"], b and number(b["close"])))
    for day, (of_year, _) in brute.calendar(tables).items():
        if of_year != -1:
            want += [(code, day, "no_bar", [], None, None) for code, held in dates.items() if min(held) < day < max(held) and day not in set(held)]
    got = analytics.bar_reconciliation(spark, tables)
    assert got.columns == ["stock_code", "date", "status", "differing", "history_close", "bar_close"]
    assert_same_rows(rows_of(got), want)


def test_signal_backtest(spark, tables):
    cal, limits = brute.calendar(tables), brute.thresholds(tables, 20)
    sums = defaultdict(list)
    for g in brute.bars_by_stock(tables).values():
        candles, short, long = brute.candle_classes(g), brute.calendar_ma(g, 5), brute.calendar_ma(g, 20)
        bars = g.to_dict("records")
        up = [i > 0 and bars[i]["close"] > bars[i - 1]["close"] for i in range(len(bars))]
        for i, bar in enumerate(bars):
            k, d, pk, pd_ = bar["k_value"], bar["d_value"], *((bars[i - 1]["k_value"], bars[i - 1]["d_value"]) if i else (None, None))
            known = i > 0 and not any(pd.isna(x) for x in (k, d, pk, pd_))
            is_open = cal.get(bar["date"], (-1,))[0] != -1
            holds = {
                "golden_cross": known and k > d and pk <= pd_ and max(pk, pd_) < 20,
                "death_cross": known and k < d and pk >= pd_ and min(pk, pd_) > 80,
                "gap_up": candles[i] == 3, "gap_down": candles[i] == -3,
                "very_high_volume": brute.volume_class(brute.volume_rank(g, i, 20), 20, is_open, limits) == 2,
                "rising": sum(up[max(0, i - 4) : i + 1]) > 3, "ma_gap": brute.gap_hit(short[i], long[i], 3.0, "above"), "all": True,
            }
            for h in (5, 10, 20):
                later = bars[i + h]["close"] if i + h < len(bars) else None
                if later and bar["close"] and not pd.isna(later) and not pd.isna(bar["close"]):
                    for name in (name for name, held in holds.items() if held):
                        sums[name, h].append((later / bar["close"] - 1, later > bar["close"]))
    want = {}
    for name in ("golden_cross", "death_cross", "gap_up", "gap_down", "very_high_volume", "rising", "ma_gap", "all"):
        for h in (5, 10, 20):
            found = sums[name, h]
            n = len(found)
            want[name, h] = (n, sum(x for x, _ in found) / n if n else None, sum(u for _, u in found) / n if n else None)
    got = analytics.signal_backtest(spark, tables)
    assert_close({tuple(r[:2]): tuple(r[2:]) for r in got.collect()}, want)


def test_sql_procedures(spark, tables):
    cal = brute.calendar(tables)
    bars = {(code, bar["date"]): bar for code, g in brute.bars_by_stock(tables).items() for bar in g.to_dict("records")}
    want = []
    for r in spark.read.parquet(f"{tables}/ta_bars.parquet").transform(lambda b: analytics.ind.kd_cross(
            analytics.bar_ops.distinct_bars(b), "2025-01-01", "2025-12-31")).collect():
        for _, _, day, of_year in brute.find_trading_days(cal, [r.date], 5, True, "forward"):
            if (r.stock_code, day) in bars:
                bar = bars[r.stock_code, day]
                want.append((r.stock_code, r.date, r.result, day, of_year, *(bar[c] for c in (*PRICES, "volume"))))
    assert_same_rows(rows_of(analytics.sql_procedures(spark, tables)), want)
    for direction, include in (("forward", False), ("backward", True)):
        for day in ("2025-01-02", "2025-06-07"):
            got = spark.sql(f"SELECT * FROM find_trading_days(DATE'{day}', 4, {include}, '{direction}')")
            found = brute.find_trading_days(cal, [dt.date.fromisoformat(day)], 4, include, direction)
            assert_same_rows(rows_of(got), [x[2:] for x in found])
