"""Reports and studies against plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import brute
import numpy as np
import pandas as pd
from compare import assert_same_rows, rows_of
from pyspark.sql import functions as F
from test_signals_and_stores import assert_close, linked_tables, plain_analysis

from marketspark.operators import charts, trading
from marketspark.plans import loads, reports
from marketspark.sinks.storage import latest_snapshot

REPORT_DAY = dt.date(2025, 12, 10)


def crossing(k, d, pk, pd_, low=20, high=80):
    if any(x is None or pd.isna(x) for x in (k, d, pk, pd_)):
        return None
    if k > d and pk <= pd_ and pk < low and pd_ < low:
        return "golden_cross"
    if k < d and pk >= pd_ and pk > high and pd_ > high:
        return "death_cross"
    return None


def as_dict(frame, keys: int) -> dict:
    rows = frame.collect()
    found = {tuple(r[:keys]): tuple(r[keys:]) for r in rows}
    assert len(found) == len(rows)
    return found


def traded(stocks: list[list[dict]], low: int, high: int) -> dict:
    """Each stock traded bar by bar: {year of purchase: [(bought, sold or None)]}."""
    deals = defaultdict(list)
    for bars in stocks:
        owned = None
        for i in range(1, len(bars) - 1):
            bar, before, after = bars[i], bars[i - 1], bars[i + 1]
            signal = crossing(bar["k_value"], bar["d_value"], before["k_value"], before["d_value"], low, high)
            if signal == "golden_cross" and owned is None:
                owned = after
            elif signal == "death_cross" and owned is not None:
                deals[owned["date"].year].append((owned["open"], after["open"]))
                owned = None
        if owned is not None:
            deals[owned["date"].year].append((owned["open"], None))
    return {year: kept for year, pairs in deals.items() if (kept := [p for p in pairs if p[0] > 0])}


def plain_sweep(stocks: list[list[dict]]) -> dict:
    want = {}
    for low in range(10, 51, 5):
        for high in range(50, 91, 5):
            for year, pairs in traded(stocks, low, high).items():
                gains = [sold / bought - 1 for bought, sold in pairs if sold is not None]
                share = lambda xs: sum(xs) / len(xs) if xs else None
                want[low, high, year] = (len(gains), len(pairs) - len(gains), share(gains), share([g > 0 for g in gains]))
    return want


def test_kd_threshold_sweep(spark, tables):
    want = plain_sweep([g.to_dict("records") for g in brute.bars_by_stock(tables).values()])
    assert want
    assert_close(as_dict(reports.kd_threshold_sweep(spark, tables), 3), want)


def test_sweep_of_crossings_in_a_row(spark):
    # K and D made up so that crossings repeat, follow each other on neighbouring bars and end on the last bar.
    rng = np.random.default_rng(5)
    rows = []
    for code in ("a", "b", "c"):
        for i in range(300):
            k, d = (float(x) for x in rng.choice([5.0, 12.0, 30.0, 49.0, 51.0, 70.0, 88.0, 95.0], 2))
            rows.append((code, dt.date(2023, 6, 1) + dt.timedelta(i), float(rng.choice([0.0, 8.0, 10.0, 12.0])), k, None if i % 50 == 0 else d))
    frame = spark.createDataFrame(rows, "stock_code string, date date, open double, k_value double, d_value double")
    stocks = [[dict(zip(frame.columns, r, strict=True)) for r in rows if r[0] == code] for code in ("a", "b", "c")]
    assert_close(as_dict(trading.kd_threshold_sweep(frame), 3), plain_sweep(stocks))
    assert trading.kd_threshold_sweep(frame.limit(0)).count() == 0


def plain_matches(stocks: dict, watched, length: int = 20, later: int = 20, best: int = 10) -> dict:
    want = {}
    shapes = lambda closes: len(closes) == length and not any(pd.isna(x) for x in closes) and min(closes) < max(closes)
    for asking in set(watched) & set(stocks):
        asked = [b["close"] for b in stocks[asking][-length:]]
        if not shapes(asked):
            continue
        found = []
        for code, bars in stocks.items():
            top = None
            for end in range(length - 1, len(bars) - later):
                chart = [b["close"] for b in bars[end - length + 1 : end + 1]]
                if shapes(chart):
                    alike = round(float(np.corrcoef(asked, chart)[0, 1]), 11)
                    if top is None or alike >= top[0]:
                        top = (alike, end)
            if top:
                then, after = bars[top[1]]["close"], bars[top[1] + later]["close"]
                known = then and after and not pd.isna(after)
                found.append((-top[0], code, bars[top[1]]["date"], after / then - 1 if known else None))
        for rank, (alike, code, end, change) in enumerate(sorted(found, key=lambda x: x[:2])[:best], 1):
            want[asking, rank] = (code, end, -alike, change)
    return want


def test_similar_charts(spark):
    # Prices made up in few steps, so that equal shapes and ties are common; one stock is flat, one short, one has gaps.
    rng = np.random.default_rng(3)
    prices = {code: rng.choice([10.0, 11.0, 12.0], 90).tolist() for code in "abcdefgh"}
    prices |= {"scaled": [x * 7 for x in prices["a"]], "flat": [5.0] * 90, "short": [1.0, 2.0] * 9, "middle": [1.0, 2.0] * 17}
    prices["gaps"] = [None if i % 31 == 0 else x for i, x in enumerate(prices["b"])]
    prices["zero"] = [0.0 if i % 9 == 0 else x for i, x in enumerate(prices["c"])]
    day = dt.date(2024, 1, 1)
    rows = [(code, day + dt.timedelta(i), x) for code, closes in prices.items() for i, x in enumerate(closes)]
    bars = spark.createDataFrame(rows, "stock_code string, date date, close double")
    stocks = {code: [{"date": day + dt.timedelta(i), "close": x} for i, x in enumerate(closes)] for code, closes in prices.items()}
    watched = [*prices, "a", "unknown"]
    want = plain_matches(stocks, watched)
    assert want
    asked = spark.createDataFrame([(code,) for code in watched], "stock_code string")
    assert_close(as_dict(charts.similar_charts(bars, asked), 2), want)
    assert charts.similar_charts(bars, asked.limit(0)).count() == 0
    assert charts.similar_charts(bars.limit(0), asked).count() == 0


def test_similar_charts_of_the_watchlist(spark, odd_tables):
    stocks = {code: g.to_dict("records") for code, g in list(brute.bars_by_stock(odd_tables).items())}
    watched = [code for code in brute.load(odd_tables, "watchlist").stock_code if code in stocks][:2]
    want = plain_matches(stocks, watched)
    got = as_dict(reports.similar_charts(spark, odd_tables), 2)
    assert_close({key: got[key] for key in got if key[0] in watched}, want)


def test_trend_forecast(spark, tables, tmp_path):
    learn, tested = [], {}
    for code, g in brute.bars_by_stock(tables).items():
        averages, classes, bars = [brute.calendar_ma(g, n) for n in (5, 20, 60)], brute.candle_classes(g), g.to_dict("records")
        for i, bar in enumerate(bars):
            close, after = bar["close"], bars[i + 1] if i + 1 < len(bars) else None
            inputs = [bar["k_value"], bar["d_value"], classes[i], *(close / ma[i] if ma[i] else None for ma in averages)]
            if classes[i] == 99 or any(x is None or pd.isna(x) for x in inputs):
                continue
            went_up = None if after is None or pd.isna(after["close"]) else after["close"] > close
            if went_up is not None and after["date"] < dt.date(2025, 1, 1):
                learn.append((inputs, went_up))
            if bar["date"] >= dt.date(2025, 1, 1):
                tested[code, bar["date"]] = (inputs, went_up)
    x, y = np.array([i for i, _ in learn]), np.array([u for _, u in learn], float)
    mean, scale = x.mean(0), x.std(0)
    ready = lambda rows: np.hstack([np.ones((len(rows), 1)), (np.array(rows) - mean) / scale])
    x, w = ready(x), np.zeros(x.shape[1] + 1)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    chance = 1 / (1 + np.exp(-ready([i for i, _ in tested.values()]) @ w))
    want = {key: (p, went_up) for (key, (_, went_up)), p in zip(tested.items(), chance.tolist(), strict=True)}
    assert_close(as_dict(reports.trend_forecast(spark, tables, str(tmp_path)), 2), want)
    accuracy = spark.read.parquet(latest_snapshot(spark, str(tmp_path / "accuracy")))
    known = [(p > 0.5) == up for p, up in want.values() if up is not None]
    right = accuracy.agg(F.sum("forecasts"), F.sum(F.col("forecasts") * F.col("came_true"))).first()
    assert right[0] == len(known) and round(right[1]) == sum(known)


def test_forecast_without_both_outcomes(spark):
    days = [dt.date(2024, 12, 1) + dt.timedelta(i) for i in range(40)]
    rows = [("a", day, 10.0 + i, 11.0 + i, 9.0 + i, 10.5 + i, 50.0, 50.0) for i, day in enumerate(days)]
    bars = spark.createDataFrame(rows, "stock_code string, date date, open double, high double, low double, close double, k_value double, d_value double")
    got = reports.forecast.trend_forecast(reports.forecast.forecast_inputs(bars), "2025-01-01").collect()
    assert len(got) == 9 and all(r.p_up is None for r in got)
    assert [r.went_up for r in sorted(got, key=lambda r: r.date)] == [True] * 8 + [None]


def test_evening_report(spark, tables, tmp_path):
    cal, limits = brute.calendar(tables), brute.thresholds(tables, 20)
    stocks = defaultdict(list)
    for (code, day), (o, h, lo, c, volume, k, d, *_) in sorted(plain_analysis(tables).items()):
        stocks[code].append({"date": day, "open": o, "high": h, "low": lo, "close": c, "volume": volume, "k": k, "d": d})
    days = [d for *_, d, _ in brute.find_trading_days(cal, [REPORT_DAY], 10, True, "forward")]
    want = {}
    for code, name, _, category, top in brute.security_master(tables)[0]:
        bars = [b for b in stocks[code] if b["date"] <= REPORT_DAY]
        if (code,) in want:
            continue
        want[code,] = (name, category, top, *[None] * 7)
        if bars and bars[-1]["date"] == REPORT_DAY:
            g, now, before = pd.DataFrame(bars), bars[-1], bars[-2] if len(bars) > 1 else None
            ups = [a["close"] < b["close"] for a, b in zip(bars[-6:], bars[-5:], strict=False)] if len(bars) > 5 else [
                a["close"] < b["close"] for a, b in zip(bars, bars[1:], strict=False)]
            short, long = brute.calendar_ma(g, 5), brute.calendar_ma(g, 20)
            want[code,] = (
                name, category, top, now["close"], 100 * (now["close"] / before["close"] - 1) if before else None,
                brute.candle_classes(g)[-1], crossing(now["k"], now["d"], before["k"], before["d"]) if before else None,
                brute.volume_class(brute.volume_rank(g, len(bars) - 1, 20), 20, cal[REPORT_DAY][0] != -1, limits),
                sum(ups) > 3, any(b["date"] in days and brute.gap_hit(s, n, 3.0, "above") for b, s, n in zip(bars, short, long, strict=True)),
            )
    assert any(row[3] for row in want.values())
    got = reports.evening_report(spark, tables, str(tmp_path))
    assert got.columns == ["stock_code", "name", "category", "is_top_holding", "close", "change_pct", "up_down", "kd_result",
                           "volume_class", "rising", "ma_gap"]
    assert_close(as_dict(got, 1), want)


def test_reports_are_kept_by_date(spark, small_tables, tmp_path):
    store = str(tmp_path)
    first = rows_of(reports.evening_report(spark, small_tables, store))
    assert reports.evening_report(spark, small_tables, store, "2025-12-07").count() == 0  # a Sunday
    reports.evening_report(spark, small_tables, store, "2025-12-09")
    assert_same_rows(rows_of(reports.stored_report(spark, store, "2025-12-10")), first)
    assert_same_rows(rows_of(reports.evening_report(spark, small_tables, store)), first)


def plain_live_signals(tables: str) -> list[tuple]:
    cal, watched = brute.calendar(tables), set(brute.load(tables, "watchlist").stock_code)
    stocks, days = {code: g.to_dict("records") for code, g in brute.bars_by_stock(tables).items()}, defaultdict(list)
    for _, s, reason in brute.quote_rows(tables):
        if reason is None and s["stock_code"] in watched and cal.get(s["date"], (-1,))[0] != -1:
            if min(s[c] for c in ("open", "high", "low", "last_price")) > 0:
                days[s["stock_code"], s["date"]].append(s)
    want = []
    for (code, day), polls in days.items():
        bars = [b for b in stocks.get(code, []) if b["date"] < day]
        polls.sort(key=lambda s: (s["fetched_at"], s["seq"]))
        seen = defaultdict(list)
        for s in polls if bars else []:
            last, held = bars[-1], []
            held += ["gap_up"] * (s["low"] > last["high"]) + ["gap_down"] * (s["high"] < last["low"])
            if len(bars) >= 8 and not pd.isna(last["k_value"]) and not pd.isna(last["d_value"]):
                low, high = min(b["low"] for b in [*bars[-8:], s]), max(b["high"] for b in [*bars[-8:], s])
                place = 100 * (s["last_price"] - low) / (high - low) if high > low else 50.0
                k = last["k_value"] * 2 / 3 + place / 3
                held.append(crossing(k, last["d_value"] * 2 / 3 + k / 3, last["k_value"], last["d_value"]))
            for name in held:
                if name:
                    seen[name].append(s)
        want += [(code, day, name, p[0]["fetched_at"], p[-1]["fetched_at"], len(p), p[-1] is polls[-1]) for name, p in seen.items()]
    return want


def test_live_signals(spark, tables):
    want = plain_live_signals(tables)
    assert want
    assert_same_rows(rows_of(reports.live_signals(spark, tables)), want)


def test_late_polls_correct_live_signals(spark, small_tables, tmp_path):
    tables = linked_tables(small_tables, tmp_path / "tables", "quote_payloads")
    polls = spark.read.parquet(f"{small_tables}/quote_payloads.parquet")
    for turn in (1, 0):
        part = polls.where(F.pmod(F.xxhash64("seq"), F.lit(2)) == turn)
        part.repartition(10).write.mode("append").parquet(f"{tables}/quote_payloads.parquet")
        got = reports.live_signals(spark, tables, str(tmp_path / "store"))
    assert_same_rows(rows_of(got), plain_live_signals(small_tables))


def test_volume_class_over_history(spark, tables):
    cal, limits = brute.calendar(tables), brute.thresholds(tables, 20)
    stocks = defaultdict(list)
    for (code, day), row in sorted(brute.history_upsert(tables).items()):
        stocks[code].append({"date": day, "volume": row["volume"]})
    want = []
    for code, bars in stocks.items():
        g = pd.DataFrame([b for b in bars if b["date"] <= REPORT_DAY])
        rank = brute.volume_rank(g, len(g) - 1, 20) if len(g) and g.date.iloc[-1] == REPORT_DAY else None
        want.append((code, rank, brute.volume_class(rank, 20, cal[REPORT_DAY][0] != -1, limits)))
    assert_same_rows(rows_of(loads.volume_class_history_bars(spark, tables)), want)
