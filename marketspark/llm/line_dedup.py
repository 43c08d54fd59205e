"""Dropping lines that many documents share.

Lines are compared by a key: the line without ASCII white space at both ends
and with A-Z as a-z.  Only 128-bit hashes of the keys are exploded and counted;
the texts move once, to meet the list of their lines to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.session import stored

_BLANK = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_BLANK))
    # lower() would also fold letters outside A-Z, and translate() is slower.
    ascii_only = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(ascii_only, F.lower(trimmed)).otherwise(F.translate(trimmed, _UPPER, _LOWER))


def _hashes(text: Column, min_chars: int) -> Column:
    """For each long enough line: its position and two independent hashes of its key."""
    placed = F.transform(_lines(text), lambda line, i: F.struct(i.alias("at"), _key(line).alias("key")))
    long_enough = F.filter(placed, lambda x: F.char_length(x["key"]) >= min_chars)
    return F.transform(
        long_enough,
        lambda x: F.struct(
            x["at"].alias("at"), F.xxhash64(x["key"]).alias("h1"), F.xxhash64(F.lit(1), x["key"]).alias("h2")
        ),
    )


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """``docs`` with ``text`` without shared lines, and with ``n_lines`` (before) and ``n_dropped``.

    A line is shared when its key has ``min_chars`` characters or more and at
    least ``min_docs`` different documents hold it.  All its lines go, except
    in the document with the largest id.  The other lines keep their order.
    Null and empty texts are one empty line.  Rows with the same id count as one
    document; a null id is kept as it is, and neither counts nor loses lines.  Other columns
    stay; columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.explode(_hashes(F.col("text"), min_chars)).alias("line")
    ).select("doc_id", "line.*")
    # Distinct (line, document) first, then partial counts: a line in every document stays cheap.
    shared = (
        lines.select("h1", "h2", "doc_id").distinct()
        .groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs).drop("docs")
    )
    # Read from storage, the join stands alone, and Spark splits a key that most documents hold.
    shared = stored(shared, "shared-lines")
    drops = (
        lines.join(shared, ["h1", "h2"]).where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id").agg(F.collect_set("at").alias("gone"))
    )
    lines, gone = _lines(F.col("text")), F.col("_gone")
    every = F.sequence(F.lit(0), F.size(lines) - 1)
    kept = F.transform(F.array_except(every, gone), lambda i: F.get(lines, i))
    met = docs.join(drops.withColumnRenamed("gone", "_gone"), "doc_id", "left")
    return met.withColumns({
        "text": F.array_join(F.when(gone.isNull(), lines).otherwise(kept), "\n"),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.when(gone.isNull(), 0).otherwise(F.size(gone)).cast("long"),
    }).drop("_gone")
