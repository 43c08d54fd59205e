"""Bar indicators and screens against plain-Python versions, plus golden cases."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

import brute
from compare import assert_same_rows, rows_of
from marketspark.operators import indicators as ind
from marketspark.operators import screens
from marketspark.plans import analytics, inputs, loads
from marketspark.schemas import BARS, MA_COLUMNS


def _bars(spark, rows):
    # Bars made up for the test: the given columns, the rest null.
    cols = [f.name for f in BARS.fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, BARS)


def _day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


# Golden cases -----------------------------------------------------------------


@pytest.mark.parametrize(
    "today,expected",
    [
        ((13, 14, 12.5, 13.5), 3), ((8, 8.5, 7, 7.5), -3), ((12, 14, 12, 13), 2), ((9, 11, 8, 10), -2),
        ((10, 12, 9, 11.5), 1), ((10, 12, 9, 10), -1), ((10, 12, 9, 11), 0), ((10, 12, 9, None), 99),
    ],
)
def test_candle_class_golden(spark, today, expected):
    o, h, lo, c = today
    bars = _bars(spark, [
        dict(stock_code="2330", date=_day("2024-01-02"), open=10.0, high=12.0, low=9.0, close=11.0, volume=1),
        dict(stock_code="2330", date=_day("2024-01-03"), open=float(o), high=float(h), low=float(lo),
             close=None if c is None else float(c), volume=1),
    ])
    got = {r.date: r.up_down for r in ind.candle_trend(bars).collect()}
    assert got == {_day("2024-01-02"): 99, _day("2024-01-03"): expected}


def test_moving_average_calendar_days(spark):
    closes = {"2024-01-02": 10, "2024-01-03": 11, "2024-01-04": 11, "2024-01-05": 12, "2024-01-08": 16}
    bars = _bars(spark, [dict(stock_code="1", date=_day(d), open=1.0, high=1.0, low=1.0, close=float(c), volume=1)
                         for d, c in closes.items()])
    got = {r.date.isoformat(): r.ma5 for r in ind.moving_averages(bars, (5,)).collect()}
    assert got == pytest.approx({"2024-01-02": 10, "2024-01-03": 10.5, "2024-01-04": 32 / 3, "2024-01-05": 11,
                                 "2024-01-08": 13})


@pytest.mark.parametrize(
    "prev,today,expected",
    [((15, 18), (22, 19), "golden_cross"), ((18, 18), (19, 18.5), "golden_cross"), ((15, 20), (25, 21), None),
     ((85, 82), (78, 81), "death_cross"), ((80, 80), (70, 75), None)],
)
def test_kd_cross_golden(spark, prev, today, expected):
    bars = _bars(spark, [
        dict(stock_code="1", date=_day("2024-01-02"), open=1.0, high=1.0, low=1.0, close=1.0, volume=1,
             k_value=float(prev[0]), d_value=float(prev[1])),
        dict(stock_code="1", date=_day("2024-01-03"), open=1.0, high=1.0, low=1.0, close=1.0, volume=1,
             k_value=float(today[0]), d_value=float(today[1])),
    ])
    got = [r.result for r in ind.kd_cross(bars, "2024-01-03", "2024-01-03").collect()]
    assert got == ([] if expected is None else [expected])


@pytest.mark.parametrize(
    "closes,expected",
    [([10, 11, 12, 11, 12, 13], 4), ([13, 12, 11, 12, 13, 14], None), ([10, 11, 12, 13, 14], 4)],
)
def test_rising_stocks_golden(spark, closes, expected):
    start = _day("2024-01-01")
    bars = _bars(spark, [dict(stock_code="1", date=start + dt.timedelta(days=i), open=1.0, high=1.0, low=1.0,
                              close=float(c), volume=1) for i, c in enumerate(closes)])
    got = [r.days_price_up for r in screens.rising_stocks(bars, "2024-12-31").collect()]
    assert got == ([] if expected is None else [expected])


def test_ma_gap_golden(spark):
    rows = [(105, 100, "above"), (95, 100, "below"), (104, 100, None), (5, 0, None)]
    for i, (a, b, hit) in enumerate(rows):
        bars = _bars(spark, [dict(stock_code="1", date=_day("2024-01-02"), open=1.0, high=1.0, low=1.0, close=1.0,
                                  volume=1, ma5=float(a), ma20=float(b))])
        for compare in ("above", "below"):
            got = screens.ma_gap_screen(bars, [_day("2024-01-02")], "ma5", "ma20", 5.0, compare).count()
            assert got == (1 if hit == compare else 0), (a, b, compare)
    with pytest.raises(ValueError):
        screens.ma_gap_screen(bars, [], "ma7", "ma20", 5.0, "above")
    with pytest.raises(ValueError):
        screens.ma_gap_screen(bars, [], "ma5", "ma20", 5.0, "sideways")


# Against plain Python over the tables -----------------------------------------


def test_open_and_closed_day_bars(spark, tables):
    cal = brute.calendar(tables)
    bars = brute.load(tables, "ta_bars").drop_duplicates(["stock_code", "date"])
    opened = [r for r in bars.itertuples(index=False) if r.date in cal and cal[r.date][0] != -1]
    closed = [(r.stock_code, r.date, "absent" if r.date not in cal else "closed")
              for r in bars.itertuples(index=False) if r.date not in cal or cal[r.date][0] == -1]
    assert_same_rows(rows_of(analytics.open_day_bars(spark, tables), list(bars.columns)), [tuple(r) for r in opened])
    assert_same_rows(rows_of(analytics.closed_day_bars(spark, tables)), closed)


def test_volume_class_all_days_and_single_day(spark, tables):
    cal = brute.calendar(tables)
    th = brute.thresholds(tables, 20)
    by_stock = brute.bars_by_stock(tables)
    days = sorted(d for d, (dos, _) in cal.items() if dos != -1 and d.year == 2025)
    expected = []
    for code, g in by_stock.items():
        index = {d: i for i, d in enumerate(g.date)}
        for d in days:
            rank = brute.volume_rank(g, index[d], 20) if d in index else None
            expected.append((code, d, rank, brute.volume_class(rank, 20, True, th)))
    assert_same_rows(rows_of(analytics.volume_class_all_days(spark, tables)), expected)
    target = _day("2025-12-10")
    single = []
    for code, g in by_stock.items():
        cut = g[g.date <= target].reset_index(drop=True)
        i = len(cut) - 1
        rank = brute.volume_rank(cut, i, 20) if i >= 0 and cut.date.iloc[i] == target else None
        is_open = target in cal and cal[target][0] != -1
        single.append((code, rank, brute.volume_class(rank, 20, is_open, th)))
    assert_same_rows(rows_of(analytics.volume_class(spark, tables)), single)


def test_kd_cross_volume(spark, tables):
    cal = brute.calendar(tables)
    th = brute.thresholds(tables, 20)
    kd = {(r.stock_code, r.date): r.result for r in analytics.kd_cross(spark, tables).collect()}
    expected = []
    for code, g in brute.bars_by_stock(tables).items():
        for i, d in enumerate(g.date):
            if (code, d) in kd:
                rank = brute.volume_rank(g, i, 20)
                is_open = d in cal and cal[d][0] != -1
                expected.append((code, d, kd[(code, d)], brute.volume_class(rank, 20, is_open, th)))
    assert_same_rows(rows_of(analytics.kd_cross_volume(spark, tables)), expected)


def test_rising_stocks_history(spark, tables):
    cal = brute.calendar(tables)
    days = sorted(d for d, (dos, _) in cal.items() if dos != -1 and d.year == 2025)
    expected = []
    for code, g in brute.bars_by_stock(tables).items():
        for d in days:
            cut = g[g.date <= d].tail(6)
            c = list(cut.close)
            ups = sum(1 for a, b in zip(c, c[1:]) if not pd.isna(a) and not pd.isna(b) and b > a)
            if ups > 3:
                expected.append((d, code, ups))
    assert_same_rows(rows_of(analytics.rising_stocks_history(spark, tables)), expected)


@pytest.mark.parametrize(
    "job,ma1,ma2,date,compare,fresh",
    [
        ("ma_gap_screen", "ma5", "ma20", "2025-06-30", "above", False),
        ("ma_gap_screen_below", "ma10", "ma60", "2025-09-30", "below", False),
        ("ma_gap_screen_fresh", "ma5", "ma20", "2025-12-10", "above", True),
    ],
)
def test_ma_gap_screens(spark, tables, job, ma1, ma2, date, compare, fresh):
    cal = brute.calendar(tables)
    window = {d for _, _, d, _ in brute.find_trading_days(cal, [_day(date)], 10, True, "forward")}
    hits = set()
    for code, g in brute.bars_by_stock(tables).items():
        if fresh:
            g = g.assign(**{ma1: brute.calendar_ma(g, int(ma1[2:])), ma2: brute.calendar_ma(g, int(ma2[2:]))})
        for r in g.itertuples(index=False):
            if r.date in window and brute.gap_hit(getattr(r, ma1), getattr(r, ma2), 3.0, compare):
                hits.add((code,))
    assert_same_rows(rows_of(getattr(analytics, job)(spark, tables)), hits)


def test_industry_breadth_and_top_holdings(spark, tables):
    good, _ = brute.security_master(tables)
    cats = {(s, c) for s, _, _, c, _ in good}
    tops = {s for s, _, _, _, top in good if top}
    counts = {}
    top_rows = []
    for code, g in brute.bars_by_stock(tables).items():
        classes = brute.candle_classes(g)
        for d, cls in zip(g.date, classes):
            for s, c in cats:
                if s == code:
                    k = counts.setdefault((c, d), [0, 0, 0, 0])
                    k[0 if 1 <= cls <= 3 else 1 if -3 <= cls <= -1 else 2 if cls == 0 else 3] += 1
            if code in tops and d == _day("2025-12-10"):
                top_rows.append((code, cls))
    expected = [(c, d, *v) for (c, d), v in counts.items()]
    assert_same_rows(rows_of(analytics.industry_breadth(spark, tables)), expected)
    assert_same_rows(rows_of(analytics.top_holding_candles(spark, tables)), top_rows)


def test_history_indicators(spark, small_tables):
    bars = pd.DataFrame(list(brute.history_upsert(small_tables).values())).sort_values(["stock_code", "date"])
    candles, mas = [], []
    for code, g in bars.groupby("stock_code"):
        g = g.reset_index(drop=True)
        candles += [(code, d, c) for d, c in zip(g.date, brute.candle_classes(g))]
        per_n = [brute.calendar_ma(g, int(m[2:])) for m in MA_COLUMNS]
        mas += [(code, d, *vals) for d, *vals in zip(g.date, *per_n)]
    assert_same_rows(rows_of(loads.candle_trend_history(spark, small_tables)), candles)
    assert_same_rows(rows_of(loads.moving_averages_history(spark, small_tables)), mas)


def test_moving_average_refresh_keeps_every_row(spark, tables, tmp_path):
    raw = brute.load(tables, "ta_bars")
    fresh = {}
    for code, g in brute.bars_by_stock(tables).items():
        per_n = [brute.calendar_ma(g, int(m[2:])) for m in MA_COLUMNS]
        for d, *vals in zip(g.date, *per_n):
            fresh[(code, d)] = vals
    cols = [f.name for f in BARS.fields]
    expected = [tuple(getattr(r, c) for c in cols[:9]) + tuple(fresh[(r.stock_code, r.date)])
                for r in raw.itertuples(index=False)]
    got = loads.moving_average_refresh(spark, tables, str(tmp_path / "bars"))
    assert_same_rows(rows_of(got, cols), expected)


def test_moving_average_refresh_leaves_other_stocks(spark, small_tables, tmp_path):
    from marketspark.sinks.storage import refresh_moving_averages

    raw = inputs.raw_bars(spark, small_tables)
    codes = sorted({r.stock_code for r in raw.select("stock_code").distinct().collect()})
    chosen, others = codes[:1], codes[1:]
    path = refresh_moving_averages(raw, chosen, str(tmp_path / "bars"))
    snap = spark.read.parquet(path)
    cols = [f.name for f in BARS.fields]
    assert_same_rows(rows_of(snap.where(snap.stock_code.isin(others)), cols),
                     rows_of(raw.where(raw.stock_code.isin(others)), cols))
    assert snap.count() == raw.count()


def test_avg_price_for_one_stock(spark, small_tables):
    from marketspark.operators.bars import avg_price

    bars = inputs.raw_bars(spark, small_tables)
    every = {r.stock_code: r.avg_close for r in avg_price(bars, "2023-01-01", "2023-12-31").collect()}
    code = sorted(every)[0]
    one = avg_price(bars, "2023-01-01", "2023-12-31", stock_code=code).collect()
    assert [(r.stock_code, r.avg_close) for r in one] == [(code, every[code])]
    missing = avg_price(bars, "2023-01-01", "2023-12-31", stock_code="no-such-code").collect()
    assert [(r.stock_code, r.avg_close) for r in missing] == [("no-such-code", None)]


def test_one_stock_filters_match_all_stocks(spark, small_tables):
    from pyspark.sql import functions as F

    bars = inputs.bars(spark, small_tables)
    code = sorted(r.stock_code for r in bars.select("stock_code").distinct().collect())[0]
    one = F.col("stock_code") == code
    assert_same_rows(rows_of(ind.candle_trend(bars, stock_code=code)), rows_of(ind.candle_trend(bars).where(one)))
    assert_same_rows(rows_of(ind.moving_averages(bars, stock_code=code)), rows_of(ind.moving_averages(bars).where(one)))
    assert_same_rows(rows_of(ind.kd_cross(bars, "2019-01-01", "2025-12-31", stock_code=code)),
                     rows_of(ind.kd_cross(bars, "2019-01-01", "2025-12-31").where(one)))
    assert_same_rows(rows_of(ind.candle_trend_on(bars, "2024-06-04", stock_code=code)),
                     rows_of(ind.candle_trend_on(bars, "2024-06-04").where(one)))
