"""Page parsing, security master and trading calendar against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import brute
from compare import assert_same_rows, rows_of
from marketspark.operators import calendar as cal_ops
from marketspark.plans import analytics, inputs, loads
from marketspark.sources import pages


def test_page_table_rows(spark, tables):
    got = rows_of(analytics.page_table_rows(spark, tables))
    assert_same_rows(got, brute.page_table_rows(tables))


def test_holiday_schedule(spark, tables):
    got = rows_of(analytics.holiday_schedule(spark, tables), ["year", "date", "name", "is_last_session"])
    assert_same_rows(got, brute.holiday_schedule(tables))


def test_calendar_load_and_counts(spark, tables):
    expected = brute.calendar(tables)
    got = rows_of(loads.calendar_load(spark, tables), ["date", "day_of_stock", "other"])
    assert_same_rows(got, [(d, dos, name) for d, (dos, name) in expected.items()])
    counts = rows_of(analytics.trading_day_count(spark, tables), ["year", "open_days"])
    by_year = {}
    for d, (dos, _) in expected.items():
        by_year[d.year] = max(by_year.get(d.year, 0), dos)
    assert_same_rows(counts, list(by_year.items()))


def test_calendar_load_keeps_years_without_dates(spark, small_tables, tmp_path):
    location = str(tmp_path / "calendar")
    loads.calendar_load(spark, small_tables, location)
    years_before = sorted(os.listdir(location))
    # A rerun with no dated pages rewrites nothing.
    empty = inputs.schedule(spark, small_tables).where("false")
    from marketspark.sinks.storage import replace_calendar_years

    replace_calendar_years(cal_ops.trading_calendar(empty), location)
    assert sorted(os.listdir(location)) == years_before
    assert loads.calendar_load(spark, small_tables, location).count() == len(brute.calendar(small_tables))


@pytest.mark.parametrize("days,include,direction", [(5, True, "forward"), (3, False, "backward"), (2, False, "past"),
                                                    (4, True, "future"), (0, True, "forward")])
def test_find_trading_days(spark, small_tables, days, include, direction):
    cal = inputs.calendar(spark, small_tables)
    anchors = inputs.civil_dates(spark, "2018-12-20", "2026-01-10")
    got = rows_of(cal_ops.find_trading_days(cal, anchors, days, include, direction), ["anchor", "n", "date", "day_of_stock"])
    all_days = [dt.date(2018, 12, 20) + dt.timedelta(days=i) for i in range((dt.date(2026, 1, 10) - dt.date(2018, 12, 20)).days + 1)]
    expected = brute.find_trading_days(brute.calendar(small_tables), all_days, days, include, direction)
    assert_same_rows(got, expected)


def test_find_trading_days_rejects_unknown_direction(spark, small_tables):
    cal = inputs.calendar(spark, small_tables)
    with pytest.raises(ValueError):
        cal_ops.find_trading_days(cal, inputs.civil_dates(spark, "2025-01-01", "2025-01-02"), 3, True, "sideways")


def test_top_holdings_and_listing(spark, tables):
    assert_same_rows(rows_of(analytics.top_holdings(spark, tables)), brute.top_holdings(tables))
    assert_same_rows(rows_of(analytics.listing_section(spark, tables)), brute.listing_section(tables))
    good, bad = brute.security_master(tables)
    assert_same_rows(rows_of(loads.security_master_load(spark, tables)), good)
    assert_same_rows(rows_of(analytics.listing_rejects(spark, tables)), bad)


def _page(rows_html: str, cls: str = "h4") -> str:
    return f"<html><body><table class='{cls}'><tr><td>header</td></tr>{rows_html}</table></body></html>"


def _rows(*cells0):
    return "".join(f"<tr><td>{c}</td><td>x</td><td>y</td><td>上市</td><td>業</td></tr>" for c in cells0)


@pytest.mark.parametrize(
    "cells0,expected",
    [
        (["other", "股票", "1101　甲", "1102　乙", "特別股", "1103　丙"], ["1101　甲", "1102　乙"]),
        (["股票", "1101　甲", "特別股"], ["1101　甲"]),
        (["股票", "1101　甲", "1102　乙"], []),
    ],
)
def test_listing_section_markers(spark, cells0, expected):
    # Pages made up for the test: header row 0, then the given cell-0 texts.
    page = spark.createDataFrame(
        [(1, "https://example.test/list?mode=4", _page(_rows(*cells0)))], "page_id long, url string, html string"
    )
    got = [r.cells[0] for r in pages.listing_section(page).orderBy("row_no").collect()]
    assert got == expected


def test_cell_text_cleaning(spark):
    # Markup made up for the test: entities, unclosed tags, full-width and no-break spaces.
    html = ("<table class='t'><tr><th>h</th><td>&nbsp;1月2日&#12288;</td><td><b> 股票 <b>&amp;&#x41;</td>"
            "<td>\n  a  b 　</td><td></td><td>&lpar;1&ampx&nbsp</td></tr><tr></tr></table>")
    page = spark.createDataFrame([(7, html)], "page_id long, html string")
    got = [tuple(r.cells) for r in pages.page_table_rows(page, "p").orderBy("row_no").collect()]
    assert got == [("1月2日", "股票 &A", "a  b", "", "(1&x"), ()]
