"""Trading calendar: build it, count it, search it and filter by it.

The calendar holds one row per civil day of each year with a holiday page
(at most 366 rows per year), so it is small by construction; where it meets
bar or quote data it is broadcast after a row-count check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.joins import small_side
from marketspark.sources.pages import (
    LUNAR_NEW_YEAR_REOPENING,
    NEW_YEAR_OPENING,
)

PAST_WORDS = ("forward", "past")
FUTURE_WORDS = ("backward", "future")


def trading_calendar(schedule: DataFrame) -> DataFrame:
    """Every civil day of each year listed in ``schedule``, open or closed.

    ``schedule`` is :func:`marketspark.sources.pages.holiday_schedule`.  The
    first rule that holds decides: a listed opening session is open; the
    year's flagged last session before Lunar New Year is open; other listed
    dates are closed; Saturdays and Sundays are closed; other days are open.
    ``day_of_stock`` numbers open days 1, 2, ... per year, closed days get -1;
    ``other`` is the listed name, '' when unlisted.
    """
    years = schedule.select("year").distinct()
    days = years.select(
        "year",
        F.explode(F.sequence(F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31)))).alias(
            "date"
        ),
    )
    listed = schedule.select("date", F.col("name").alias("_name"), "is_last_session")
    joined = days.join(small_side(listed), "date", "left")
    name = F.col("_name")
    is_open = (
        F.when(name.contains(NEW_YEAR_OPENING) | name.contains(LUNAR_NEW_YEAR_REOPENING), True)
        .when(F.col("is_last_session"), True)
        .when(name.isNotNull(), False)
        .when(F.dayofweek("date").isin(1, 7), False)
        .otherwise(True)
    )
    by_year = Window.partitionBy("year").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_no = F.sum(F.when(F.col("_open"), 1).otherwise(0)).over(by_year)
    return joined.withColumn("_open", is_open).select(
        "date",
        F.when(F.col("_open"), open_no).otherwise(F.lit(-1)).cast("int").alias("day_of_stock"),
        F.coalesce(name, F.lit("")).alias("other"),
    )


def is_open_day(day_of_stock: Column) -> Column:
    return day_of_stock != -1


def open_days(calendar: DataFrame) -> DataFrame:
    return calendar.where(is_open_day(F.col("day_of_stock"))).select("date", "day_of_stock")


def trading_day_count(calendar: DataFrame) -> DataFrame:
    """Number of open days per calendar year: ``year, open_days``."""
    return calendar.groupBy(F.year("date").alias("year")).agg(
        F.count_if(is_open_day(F.col("day_of_stock"))).alias("open_days")
    )


def trading_day_filter(df: DataFrame, calendar: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows of ``df`` dated on an open day; dates absent from the calendar count as closed."""
    days = small_side(open_days(calendar).select(F.col("date").alias("_open_date")))
    return df.join(days, df[date_col] == days["_open_date"], "left_semi")


def closed_day_rows(df: DataFrame, calendar: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows of ``df`` on closed days (``reason`` 'closed') or unknown days ('absent')."""
    cal = small_side(calendar.select(F.col("date").alias("_cal_date"), F.col("day_of_stock").alias("_dos")))
    joined = df.join(cal, df[date_col] == cal["_cal_date"], "left")
    reason = F.when(F.col("_cal_date").isNull(), F.lit("absent")).when(F.col("_dos") == -1, F.lit("closed"))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_cal_date", "_dos")


def _direction_is_past(direction: str) -> bool:
    word = direction.lower()
    if word in PAST_WORDS:
        return True
    if word in FUTURE_WORDS:
        return False
    raise ValueError(f"direction must be one of {PAST_WORDS + FUTURE_WORDS}, got {direction!r}")


def find_trading_days(
    calendar: DataFrame,
    anchors: DataFrame,
    days: int,
    include_today: bool,
    direction: str,
) -> DataFrame:
    """The ``days`` open days before or after each anchor date.

    Direction words are reversed from their English sense: ``'forward'`` (or
    ``'past'``) searches earlier dates, ``'backward'`` (or ``'future'``) later ones.  An
    open anchor counts only with ``include_today``; a closed or unknown anchor
    never counts.  Fewer days come back where the calendar ends.

    ``anchors`` has a date column ``anchor``.  Open days get one global number
    across years; each anchor becomes a range of those numbers, which is
    exploded and joined back to the (broadcast) open days.  Output:
    ``anchor, n, date, day_of_stock`` with ``n`` = 1 nearest the anchor.
    """
    past = _direction_is_past(direction)
    # One global number per open day, across years (an unpartitioned window
    # over the calendar, which holds at most 366 rows per year).
    numbered = open_days(calendar).withColumn("g", F.row_number().over(Window.orderBy("date")).cast("int"))
    if days <= 0:
        return numbered.select(
            F.col("date").alias("anchor"), F.lit(0).alias("n"), "date", "day_of_stock"
        ).where(F.lit(False))

    # Open days on or before each distinct anchor date: merge the anchor dates
    # into the open-day sequence (calendar rows sort before anchors of the same
    # date) and run a count.  Both sides are bounded by the number of dates.
    anchor_dates = anchors.select(F.col("anchor").alias("date")).distinct()
    marks = numbered.select("date", F.lit(1).alias("_is_open_day"), F.lit(0).alias("_is_anchor")).unionByName(
        anchor_dates.select("date", F.lit(0).alias("_is_open_day"), F.lit(1).alias("_is_anchor"))
    )
    running = Window.orderBy("date", "_is_anchor").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (
        marks.withColumn("cum", F.sum("_is_open_day").over(running))
        .where("_is_anchor = 1")
        .select(F.col("date").alias("anchor"), "cum")
    )
    open_dates = numbered.select(F.col("date").alias("anchor"), F.lit(1).alias("_anchor_open"))
    anchor_info = cum.join(open_dates, "anchor", "left").withColumn(
        "_anchor_open", F.coalesce("_anchor_open", F.lit(0))
    )
    counts_anchor = F.lit(1 if include_today else 0) * F.col("_anchor_open")
    if past:
        hi = F.col("cum") - F.col("_anchor_open") + counts_anchor
        first, last = hi, hi - days + 1
    else:
        lo = F.col("cum") + 1 - counts_anchor
        first, last = lo, lo + days - 1
    step = F.lit(-1 if past else 1)
    ranges = anchor_info.select(
        "anchor",
        F.posexplode(F.sequence(first.cast("int"), last.cast("int"), step)).alias("_pos", "g"),
    ).select("anchor", (F.col("_pos") + 1).cast("int").alias("n"), "g")
    found = ranges.join(small_side(numbered), "g")
    return found.select("anchor", "n", "date", F.col("day_of_stock").cast("int"))
