"""Landed stock-month daily history: parse, quarantine, and list what is missing.

A history payload is the exchange's JSON for one stock and month:
``{"stat", "date", "title", "data": [[9 cells], ...]}`` with cells ROC date,
shares, turnover, open, high, low, close, change and trade count, numbers as
text with thousands commas.  Each landed row is parsed on its own, so the
work is narrow.  Landed copies (same ``seq``) are identical rows; each
consumer drops them after parsing, where rows are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import evaluate_once, integer_text, json_body, json_value, not_json, roc_date, safe_number

_FIELDS = "data: array<string>"

HISTORY_ROW_COLUMNS = (
    "stock_code", "date", "time", "volume", "turnover", "open", "high", "low", "close", "change",
    "trade_count", "change_signed", "seq",
)


def cell(i: int) -> Column:
    return F.get(F.col("cells"), i)


def parsed_history(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``_json`` (the parsed body) and ``_bad_json``."""
    parsed = evaluate_once(payloads, _json=json_body(F.col("body"), _FIELDS))
    return parsed.withColumn("_bad_json", not_json(F.col("body"), F.col("_json")))


def has_data(body: Column) -> Column:
    """True when ``body`` is JSON with a non-empty ``data`` array."""
    parsed = json_body(body, _FIELDS)
    return F.coalesce(~not_json(body, parsed) & (F.size(json_value(parsed).data) > 0), F.lit(False))


def history_elements(payloads: DataFrame) -> DataFrame:
    """One row per data element: ``seq, stock_code, month, position, cells, reason``.

    ``reason`` is null for an element that parses, else the first failed
    check: ``cell_count`` (not nine cells), ``bad_date`` (cell 0 not a valid
    ``yyy/mm/dd`` ROC date), ``bad_integer`` (shares or trade count not an
    optional sign and digits once commas are removed).  A body that is not
    JSON gives one row with null position and cells and reason ``bad_json``;
    a body without data gives nothing.  Each body is parsed once.
    """
    parsed = parsed_history(payloads)
    entries = F.when(
        F.col("_bad_json"), F.array(F.lit(None).cast("string"))
    ).otherwise(json_value(F.col("_json")).data)
    elements = parsed.select(
        "seq", "stock_code", "month", "_bad_json",
        F.posexplode(entries).alias("position", "_element"),
    )
    # Each element is read on its own, so a malformed one leaves its neighbours alone.
    elements = evaluate_once(elements, cells=F.from_json("_element", "array<string>"))
    reason = (
        F.when(F.col("_bad_json"), F.lit("bad_json"))
        .when(F.coalesce(F.size("cells"), F.lit(-1)) != 9, F.lit("cell_count"))
        .when(roc_date(cell(0)).isNull(), F.lit("bad_date"))
        .when(integer_text(cell(1)).isNull() | integer_text(cell(8)).isNull(), F.lit("bad_integer"))
    )
    position = F.when(~F.col("_bad_json"), F.col("position").cast("int"))
    return elements.select("seq", "stock_code", "month", position.alias("position"), "cells", reason.alias("reason"))


def rejects_of(elements: DataFrame) -> DataFrame:
    """The failing rows of :func:`history_elements`: ``seq, stock_code, month, position, reason``.

    Landed copies of a payload (same ``seq``) give the same rejects; they
    are counted once.
    """
    failed = elements.where(F.col("reason").isNotNull())
    return failed.select("seq", "stock_code", "month", "position", "reason").dropDuplicates(["seq", "position"])


def candidates_of(elements: DataFrame) -> DataFrame:
    """Typed daily rows from the passing rows of :func:`history_elements`, with ``position``.

    Prices and turnover are 'safe numbers' (so a change of ``-1.50`` reads
    1.5); ``change_signed`` restores the sign from the text.
    """
    change = safe_number(cell(7))
    return elements.where(F.col("reason").isNull()).select(
        "stock_code",
        roc_date(cell(0)).alias("date"),
        F.lit("00:00:00").alias("time"),
        integer_text(cell(1)).alias("volume"),
        safe_number(cell(2)).alias("turnover"),
        safe_number(cell(3)).alias("open"),
        safe_number(cell(4)).alias("high"),
        safe_number(cell(5)).alias("low"),
        safe_number(cell(6)).alias("close"),
        change.alias("change"),
        integer_text(cell(8)).alias("trade_count"),
        F.when(cell(7).startswith("-"), -change).otherwise(change).alias("change_signed"),
        "seq",
        "position",
    )


def history_rejects(payloads: DataFrame) -> DataFrame:
    """Bodies that are not JSON (position null, ``bad_json``) and elements that fail a check."""
    return rejects_of(history_elements(payloads))


def history_candidates(payloads: DataFrame) -> DataFrame:
    """Typed daily rows from every element of ``payloads`` that parses."""
    return candidates_of(history_elements(payloads))


def backfill_manifest(watchlist: DataFrame, payloads: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Every watched stock and month in range, with landed payload counts and a data flag.

    Output: ``stock_code, month, payloads, has_data``.  Only bodies of watched
    stocks and months in range are parsed.  The per-(stock, month) counts are
    aggregated first (map-side combined), then joined to the watchlist grid;
    stocks never landed still get a row per month.
    """
    first, last = F.to_date(F.lit(first_month)), F.to_date(F.lit(last_month))
    watched = watchlist.select("stock_code").distinct()
    grid = watched.select("stock_code", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    wanted = payloads.where(F.col("month").between(first, last)).join(watched, "stock_code", "left_semi")
    per_seq = wanted.groupBy("stock_code", "month", "seq").agg(F.max(has_data(F.col("body"))).alias("_has"))
    landed = per_seq.groupBy("stock_code", "month").agg(
        F.count(F.lit(1)).alias("payloads"), F.max("_has").alias("has_data")
    )
    return grid.join(landed, ["stock_code", "month"], "left").select(
        "stock_code",
        "month",
        F.coalesce("payloads", F.lit(0)).cast("bigint").alias("payloads"),
        F.coalesce("has_data", F.lit(False)).alias("has_data"),
    )
