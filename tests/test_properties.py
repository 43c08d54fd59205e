"""Properties: slicing, input order and partitioning do not change results."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from marketspark.operators.changes import drop_unchanged, order_slices

record = st.tuples(st.sampled_from(["1101", "1102", "3317"]), st.integers(0, 2), st.one_of(st.none(), st.integers(0, 1)))


def _expected(rows):
    last, out = {}, []
    for seq, (code, a, b) in enumerate(rows):
        if last.get(code, object()) != (a, b):
            out.append(seq)
        last[code] = (a, b)
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(record, min_size=1, max_size=40), st.integers(1, 9))
def test_slicing_does_not_change_the_result(spark, rows, width):
    # Records made up for the test: a stock code and two small values per arrival.
    df = spark.createDataFrame(
        [(seq, code, a, b) for seq, (code, a, b) in enumerate(rows)], "seq long, stock_code string, a int, b int"
    )
    plain = sorted(r.seq for r in drop_unchanged(df, ["a", "b"], ["seq"]).collect())
    sliced = sorted(r.seq for r in drop_unchanged(df, ["a", "b"], ["seq"], bucket=(df.seq / width).cast("long")).collect())
    quantiles = sorted(r.seq for r in drop_unchanged(df, ["a", "b"], ["seq"], bucket=order_slices(df, "seq", 4)).collect())
    assert plain == sliced == quantiles == _expected(rows)


def test_indicators_ignore_input_order_and_partitioning(spark, small_tables):
    from compare import assert_same_rows, rows_of
    from marketspark.operators import indicators as ind
    from marketspark.operators.bars import distinct_bars
    from marketspark.plans import inputs

    raw = inputs.raw_bars(spark, small_tables)
    shuffled = raw.repartition(7).orderBy("volume")
    for op in (ind.candle_trend, ind.moving_averages):
        assert_same_rows(rows_of(op(distinct_bars(raw))), rows_of(op(distinct_bars(shuffled))))


@settings(max_examples=6, deadline=None)
@given(st.dates(min_value=dt.date(2019, 1, 1), max_value=dt.date(2025, 12, 31)))
def test_candle_on_a_date_equals_filtered_classes(spark, small_tables, day):
    from compare import assert_same_rows, rows_of
    from marketspark.operators import indicators as ind
    from marketspark.plans import inputs

    bars = inputs.bars(spark, small_tables)
    on_day = rows_of(ind.candle_trend_on(bars, day.isoformat()))
    filtered = rows_of(ind.candle_trend(bars).where(f"date = DATE'{day.isoformat()}'"))
    assert_same_rows(on_day, filtered)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="0123456789,.-+ eX/", max_size=12), min_size=1, max_size=60))
def test_number_and_date_parsing_match_python(spark, texts):
    # Cell texts made up for the test from the characters that occur in exchange numbers and dates.
    import brute
    from pyspark.sql import functions as F

    from marketspark.functions.text import integer_text, roc_date, safe_number

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", safe_number(F.col("t")).alias("n"), integer_text(F.col("t")).alias("k"),
                    roc_date(F.col("t")).alias("d")).orderBy("i").collect()
    def python_number(text):
        try:
            return float(text.replace(",", "").replace("-", "0"))
        except ValueError:
            return 0.0

    for row, text in zip(got, texts):
        assert row.n == python_number(text) == brute.safe_number(text), text
        assert row.k == brute.int_text(text), text
        assert row.d == brute.roc_date(text), text


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.booleans(), min_size=1, max_size=40),
    st.lists(st.integers(-5, 45), min_size=1, max_size=6),
    st.integers(0, 4),
    st.booleans(),
    st.sampled_from(["forward", "backward"]),
)
def test_trading_day_search_on_any_calendar(spark, opens, offsets, days, include, direction):
    # A calendar made up for the test: consecutive days from 2024-01-01, open or closed at random;
    # anchors may fall before, inside or after it.
    import brute

    from compare import assert_same_rows, rows_of
    from marketspark.operators.calendar import find_trading_days

    start = dt.date(2024, 1, 1)
    cal = {}
    n = 0
    for i, is_open in enumerate(opens):
        n += is_open
        cal[start + dt.timedelta(days=i)] = (n if is_open else -1, "")
    cal_df = spark.createDataFrame([(d, dos, o) for d, (dos, o) in cal.items()], "date date, day_of_stock int, other string")
    anchors = sorted({start + dt.timedelta(days=k) for k in offsets})
    anchor_df = spark.createDataFrame([(a,) for a in anchors], "anchor date")
    got = rows_of(find_trading_days(cal_df, anchor_df, days, include, direction), ["anchor", "n", "date", "day_of_stock"])
    assert_same_rows(got, brute.find_trading_days(cal, anchors, days, include, direction))
