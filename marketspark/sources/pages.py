"""Landed HTML pages as table rows, and the loaders built on them.

The pages are parsed with Java regular expressions inside Spark SQL: tables,
then rows, then cells.  Each page is handled independently, so this scales
with the number of pages without a shuffle.  Flat tables are supported;
nested tables are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.joins import small_side
from marketspark.functions.text import cell_texts, month_day_date, strip_unicode

_TABLE = r"(?is)<table\b[^>]*>.*?(?:</table\s*>|$)"
_TABLE_OPEN = r"(?is)^<table\b[^>]*>"
_CLASS_ATTR = r"""(?is)\sclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
_ROW = r"(?is)<tr\b[^>]*>.*?(?=<tr\b|</table\s*>|$)"
_CELL = r"(?is)<td\b[^>]*>(.*?)(?=</td\s*>|<t[dh]\b|</tr\s*>|$)"

# Text markers of the listing and holiday pages (exact exchange wording).
STOCK_SECTION_START = "股票"  # "stocks": the section header row
LISTED_SECTION_END = "上市認購(售)權證"  # listed-market warrants follow the stocks
OTC_SECTION_END = "特別股"  # preferred shares follow the stocks on OTC pages
NEW_YEAR_OPENING = "國曆新年開始交易日"  # first trading day of the year
LUNAR_NEW_YEAR_REOPENING = "農曆春節後開始交易日"  # first trading day after Lunar New Year
LUNAR_NEW_YEAR_LAST_SESSION = "農曆春節前最後交易日"  # last trading day before Lunar New Year

HOLDINGS_TABLE_CLASS = "cm-table__table"
LISTING_TABLE_CLASS = "h4"


def _class_value(table_html: Column) -> Column:
    open_tag = F.regexp_extract(table_html, _TABLE_OPEN, 0)
    value = F.concat(*[F.regexp_extract(open_tag, _CLASS_ATTR, g) for g in (1, 2, 3)])
    return F.when(open_tag.rlike(_CLASS_ATTR), value)


def page_table_rows(pages: DataFrame, source: str | Column | None = None) -> DataFrame:
    """One row per ``<tr>`` of every ``<table>`` of every page.

    ``pages`` needs ``page_id`` and ``html``; ``source`` names the page table
    (a literal or a column).  Output: ``source, page_id, table_no, table_class,
    row_no, cells`` where ``cells`` are the cleaned ``<td>`` texts (``<th>``
    cells excluded) and numbering starts at 0 in document order.
    """
    if source is None:
        src = F.col("source") if "source" in pages.columns else F.lit(None).cast("string")
    elif isinstance(source, str):
        src = F.lit(source)
    else:
        src = source
    tables = pages.select(
        src.alias("source"),
        "page_id",
        F.posexplode(F.regexp_extract_all("html", F.lit(_TABLE), 0)).alias("table_no", "table_html"),
    )
    rows = tables.select(
        "source",
        "page_id",
        F.col("table_no").cast("int").alias("table_no"),
        _class_value(F.col("table_html")).alias("table_class"),
        F.posexplode(F.regexp_extract_all("table_html", F.lit(_ROW), 0)).alias("row_no", "row_html"),
    )
    return rows.select(
        "source",
        "page_id",
        "table_no",
        "table_class",
        F.col("row_no").cast("int").alias("row_no"),
        cell_texts(F.regexp_extract_all("row_html", F.lit(_CELL), 1)).alias("cells"),
    )


def _has_class(class_col: Column, wanted: str) -> Column:
    tokens = F.split(F.coalesce(class_col, F.lit("")), r"(?U)\s+")
    return F.array_contains(tokens, wanted)


def first_table_rows(rows: DataFrame, table_class: str) -> DataFrame:
    """Rows of each page's first table whose class list contains ``table_class``."""
    marked = rows.where(_has_class(F.col("table_class"), table_class))
    first = F.min("table_no").over(Window.partitionBy("page_id"))
    return marked.withColumn("_first", first).where(F.col("table_no") == F.col("_first")).drop("_first")


def cell(i: int) -> Column:
    return F.get(F.col("cells"), i)


# Holiday pages -----------------------------------------------------------


def latest_page_per_year(holiday_pages: DataFrame) -> DataFrame:
    """The most recently fetched page of each year (ties: highest page_id)."""
    w = Window.partitionBy("year").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return holiday_pages.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def holiday_schedule(holiday_pages: DataFrame) -> DataFrame:
    """Dated entries of each year's holiday page: ``year, date, name, is_last_session``.

    Rows with at least two ``<td>`` cells are read in page order.  A blank name
    inherits the previous non-blank one (starting from ''), also across rows
    whose date cannot be read.  The date is the first ``M月D日`` of cell 0 in the
    page's year.  For a repeated date the last name wins.  ``is_last_session``
    marks the first dated row whose name says it is the last session before
    Lunar New Year; the flag stays with that date.
    """
    pages = latest_page_per_year(holiday_pages)
    rows = page_table_rows(pages.select("page_id", "html"), "holiday_pages").where(F.size("cells") >= 2)
    rows = rows.join(pages.select("page_id", "year"), "page_id")
    page_order = Window.partitionBy("page_id").orderBy("table_no", "row_no")
    name = strip_unicode(cell(1))
    filled = F.coalesce(
        F.last(F.when(F.length(name) > 0, name), ignorenulls=True).over(
            page_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        F.lit(""),
    )
    dated = (
        rows.withColumn("name", filled)
        .withColumn("date", month_day_date(cell(0), F.col("year")))
        .where(F.col("date").isNotNull())
    )
    whole_page = page_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last_session_date = F.first(
        F.when(F.col("name").contains(LUNAR_NEW_YEAR_LAST_SESSION), F.col("date")), ignorenulls=True
    ).over(whole_page)
    latest_for_date = Window.partitionBy("page_id", "date").orderBy(
        F.col("table_no").desc(), F.col("row_no").desc()
    )
    return (
        dated.withColumn("is_last_session", F.coalesce(F.col("date") == last_session_date, F.lit(False)))
        .withColumn("_rn", F.row_number().over(latest_for_date))
        .where("_rn = 1")
        .select(F.col("year").cast("int"), "date", "name", "is_last_session")
    )


# Holdings page -----------------------------------------------------------


def top_holdings(holdings_pages: DataFrame, n: int = 10) -> DataFrame:
    """The fund's first ``n`` holdings in page order: ``page_id, row_no, stock_code``.

    Rows 1..n of the first ``cm-table__table`` are the slots; a slot row
    without ``<td>`` cells (an ad row) uses its slot and yields nothing.
    """
    rows = page_table_rows(holdings_pages.select("page_id", "html"), "holdings_pages")
    table = first_table_rows(rows, HOLDINGS_TABLE_CLASS)
    return table.where(F.col("row_no").between(1, n) & (F.size("cells") > 0)).select(
        "page_id", "row_no", cell(0).alias("stock_code")
    )


# Listing pages -----------------------------------------------------------


def _end_marker(url: Column) -> Column:
    mode = F.regexp_extract(url, r"[?&]mode=([0-9]+)", 1)
    return F.when(mode == "2", F.lit(LISTED_SECTION_END)).when(mode == "4", F.lit(OTC_SECTION_END))


def listing_section(listing_pages: DataFrame) -> DataFrame:
    """Rows strictly inside each listing page's stock section: ``page_id, row_no, cells``.

    The section ends before the first row (from row 2 on) whose cell 0
    contains the market's end marker, a plain substring.  It starts after the
    last row from row 2 to the end row whose cell 0 contains the start marker,
    or at row 2.  A page without an end marker has no section.
    """
    rows = page_table_rows(listing_pages.select("page_id", "html"), "listing_pages")
    table = first_table_rows(rows, LISTING_TABLE_CLASS).join(
        listing_pages.select("page_id", _end_marker(F.col("url")).alias("_end_marker")), "page_id"
    )
    c0 = F.coalesce(cell(0), F.lit(""))
    per_page = Window.partitionBy("page_id")
    from_row_2 = F.col("row_no") >= 2
    end_row = F.min(F.when(from_row_2 & c0.contains(F.col("_end_marker")), F.col("row_no"))).over(per_page)
    with_end = table.withColumn("_end", end_row)
    start_row = F.max(
        F.when(
            from_row_2 & (F.col("row_no") <= F.col("_end")) & c0.contains(STOCK_SECTION_START),
            F.col("row_no") + 1,
        )
    ).over(per_page)
    bounded = with_end.withColumn("_start", F.coalesce(start_row, F.lit(2)))
    return bounded.where(
        F.col("_end").isNotNull() & (F.col("row_no") >= F.col("_start")) & (F.col("row_no") < F.col("_end"))
    ).select("page_id", "row_no", "cells")


def _split_code_name(section: DataFrame) -> DataFrame:
    tokens = F.split(F.coalesce(cell(0), F.lit("")), r"(?U)\s+")
    tokens = F.filter(tokens, lambda t: F.length(t) > 0)
    return section.withColumn("_tokens", tokens)


def listing_rejects(section: DataFrame) -> DataFrame:
    """Section rows that cannot be split: fewer than five cells or two tokens in cell 0."""
    split = _split_code_name(section)
    reason = F.when(F.size("cells") < 5, F.lit("cell_count")).when(F.size("_tokens") < 2, F.lit("tokens"))
    return split.select("page_id", "row_no", cell(0).alias("cell0"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def security_master(section: DataFrame, holdings: DataFrame) -> DataFrame:
    """Securities from listing sections, flagged when among the fund's top holdings; repeated codes stay."""
    return placed_securities(section, holdings).drop("page_id", "row_no")


def placed_securities(section: DataFrame, holdings: DataFrame) -> DataFrame:
    """:func:`security_master` with each row's place on the pages (``page_id``, ``row_no``).

    ``holdings`` is the :func:`top_holdings` output: at most ten codes per
    holdings page, so it is broadcast (after a row-count check).
    """
    split = _split_code_name(section).where((F.size("cells") >= 5) & (F.size("_tokens") >= 2))
    top = small_side(holdings.select(F.col("stock_code").alias("_top")).distinct())
    securities = split.select(
        F.get(F.col("_tokens"), 0).alias("stock_code"),
        F.get(F.col("_tokens"), 1).alias("name"),
        cell(3).alias("market"),
        cell(4).alias("category"),
        "page_id",
        "row_no",
    )
    return securities.join(top, securities["stock_code"] == top["_top"], "left").select(
        "stock_code", "name", "market", "category", F.col("_top").isNotNull().alias("is_top_holding"), "page_id", "row_no"
    )
