"""Column expressions for cleaning landed text: HTML cells, numbers, dates.

The helpers return JVM-side Column expressions, so they stay inside
whole-stage code generation.  Only HTML character references are decoded in
Python, a batch of cells at a time.
"""

from __future__ import annotations

import html

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Java regex fragments.  (?U) makes \s match every Unicode white-space
# character (U+3000, U+00A0, newlines, ...), which plain trim() misses.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_TAG = r"(?s)<[^>]*>"


@F.arrow_udf(ArrayType(StringType()))
def decode_entities(texts: pa.Array) -> pa.Array:
    """Arrays of texts with all HTML character references decoded, also those without a semicolon."""
    flat = texts.flatten()
    marked = pc.match_substring(flat, "&").fill_null(False)
    decoded = [html.unescape(t) for t in flat.filter(marked).to_pylist()]
    flat = pc.replace_with_mask(flat, marked, pa.array(decoded, flat.type))
    ends = np.cumsum(pc.list_value_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), flat, mask=texts.is_null())


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` computed exactly once per row.

    Catalyst inlines a projected expression into every later filter and
    projection that refers to it, so an expensive parse (``from_json``) that
    is referred to several times would run several times.  Columns produced
    by a generator are not inlined; wrapping them in a one-element ``inline``
    keeps each parse to one evaluation per row.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode white space, keep inner spacing."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def cell_texts(raw_html: Column) -> Column:
    """Visible texts of an array of HTML fragments: tags removed, entities decoded, edges trimmed."""
    plain = F.transform(raw_html, lambda c: F.regexp_replace(c, _TAG, ""))
    return F.transform(decode_entities(plain), strip_unicode)


# Numbers -----------------------------------------------------------------

# Text accepted as a decimal number once commas are gone: optional sign,
# digits with an optional fraction, optional exponent, surrounding spaces.
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INTEGER = r"^[+-]?[0-9]+$"


def safe_number(text: Column) -> Column:
    """Exchange 'safe number': drop commas, turn every '-' into '0', parse, else 0.0.

    A negative change such as ``-1.50`` therefore reads as 1.5 and ``--`` as 0.0;
    this is the stored behaviour, the signed value is derived separately.
    """
    cleaned = F.translate(text, "-,", "0")
    parsed = F.when(cleaned.rlike(_DECIMAL), F.trim(cleaned).try_cast("double"))
    return F.coalesce(parsed, F.lit(0.0))


def integer_text(text: Column) -> Column:
    """Integer value of ``text`` with commas removed; null unless sign and digits only."""
    cleaned = F.regexp_replace(text, ",", "")
    return F.when(cleaned.rlike(_INTEGER), cleaned.try_cast("bigint"))


# Dates -------------------------------------------------------------------

_ROC_DATE = r"^\s*([0-9]+)\s*/\s*([0-9]+)\s*/\s*([0-9]+)\s*$"


def roc_date(text: Column) -> Column:
    """Date from Republic-of-China era text ``yyy/mm/dd`` (year + 1911); null if invalid."""
    year = F.regexp_extract(text, _ROC_DATE, 1).try_cast("int") + 1911
    month = F.regexp_extract(text, _ROC_DATE, 2).try_cast("int")
    day = F.regexp_extract(text, _ROC_DATE, 3).try_cast("int")
    iso = F.concat_ws(
        "-", F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"),
        F.lpad(day.cast("string"), 2, "0"),
    )
    ok = text.rlike(_ROC_DATE) & (month.between(1, 12)) & (day.between(1, 31)) & (year <= 9999)
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def month_day_date(text: Column, year: Column) -> Column:
    """Date of the first ``M月D日`` in ``text`` within ``year``; null if absent or invalid."""
    pattern = r"([0-9]{1,2})月([0-9]{1,2})日"
    month = F.regexp_extract(text, pattern, 1)
    day = F.regexp_extract(text, pattern, 2)
    iso = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))


def json_body(body: Column, fields: str) -> Column:
    """``body`` parsed as one JSON object with ``fields``: a struct for :func:`json_value` and :func:`not_json`.

    The parser stops after the first value, so a body is parsed as the only
    element of an array with a field after it, and text behind it is an error.
    A text that begins with a bracket gets a mark, so that it isn't taken for
    the array or object that it spells.
    """
    kind = f"struct<body: array<struct<{fields}>>, after: int, _corrupt_record: string>"
    return F.from_json(_framed(body), kind, {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"})


def _framed(body: Column) -> Column:
    marked = F.regexp_replace(body, r'"(\s*[\[{])', '"\ufffd$1')
    return F.concat(F.lit('{"body":['), marked, F.lit('],"after":1}'))


def json_value(parsed: Column) -> Column:
    """The object that :func:`json_body` found, null without one."""
    return F.get(parsed["body"], 0)


def not_json(body: Column, parsed: Column) -> Column:
    """True when ``body`` is not one JSON value; ``parsed`` is what :func:`json_body` made of it.

    Valid JSON of another shape than asked for also counts as corrupt there, so
    such bodies are parsed once more.
    """
    clean = parsed["_corrupt_record"].isNull() & (parsed["after"] == 1) & (F.size(parsed["body"]) == 1)
    other = F.try_parse_json(_framed(body))
    part = lambda path, kind="variant": F.try_variant_get(other, path, kind)
    one = (part("$.after", "int") == 1) & part("$.body[0]").isNotNull() & part("$.body[1]").isNull()
    return ~(F.coalesce(clean, F.lit(False)) | F.coalesce(one, F.lit(False)))
