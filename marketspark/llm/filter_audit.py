"""How corpus filters overlap, and what each one removes in every order of applying them.

A document is reduced to the filters that it fails.  All documents of a part
that fail the same ones form a cell, so a part has at most 32 cells for five
filters, whatever its size.  Each cell is folded along every order of the
filters: the first filter that it fails removes it, later ones find it gone.
That gives one struct for each order and step, weighted by the cell's documents;
the structs of a part's cells are then added up element by element.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions of a text's own words and characters (null counts as empty).

    A: under 200 words.  B: under half of the words are distinct.  C: over 3 % of
    the characters are A-Z.  D: it holds one of ``#$%&*|``.  Words lie between ASCII white space.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 50 * F.size(words).cast("long"),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 3 * F.char_length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, filters: Mapping[str, Column], copies: str, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` (their ``lang``) and the filters they fail (``fails``, a string of letters).

    ``filters`` depend on the text alone; the further filter named ``copies``
    fails a document whose text a smaller ``doc_id`` of the table has too.  Columns
    ``docs``, ``good`` and ``toxic`` count all documents of a cell and those labelled so.

    Equal texts are counted together before any of them meet, and no text is
    shuffled.  A null ``lang`` is the part ''; a null ``doc_id`` is above all others;
    of rows that repeat the smallest ``doc_id`` of a text, one passes ``copies``.
    """
    fails = F.concat(*(F.when(condition, F.lit(name)).otherwise("") for name, condition in filters.items()))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_key"), fails.alias("fails")
    )
    flag = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(name)
    marked = labels.groupBy("doc_id").agg(flag("quality"), flag("toxic"))
    rows = rows.join(marked, "doc_id", "left").fillna(False, ["quality", "toxic"])
    kinds = ["part", "fails", "quality", "toxic"]
    same = rows.groupBy("text_key", *kinds).agg(F.count("*").alias("docs"), F.min("doc_id").alias("first"))
    # A text has at most one row for each kind here, so the window stays small.
    order = Window.partitionBy("text_key").orderBy(F.col("first").asc_nulls_last(), *kinds)
    head = F.when(F.row_number().over(order) == 1, 1).otherwise(0)
    cells = same.withColumn("head", head).groupBy(*kinds).agg(F.sum("docs").alias("docs"), F.sum("head").alias("heads"))
    split = F.explode(
        F.array(
            F.struct(F.col("fails"), F.col("heads").alias("docs")),
            F.struct(F.concat("fails", F.lit(copies)).alias("fails"), (F.col("docs") - F.col("heads")).alias("docs")),
        )
    )
    rows = cells.select("part", "quality", "toxic", split.alias("cell")).select("part", "quality", "toxic", "cell.*")
    count = lambda keep, name: F.sum(F.when(keep, F.col("docs")).otherwise(0)).alias(name)
    return rows.groupBy("part", "fails").agg(count(F.lit(True), "docs"), count(F.col("quality"), "good"), count(F.col("toxic"), "toxic"))


def _fold(order: Column) -> Column:
    """One struct for each step of ``order``: what becomes of the documents of this row's cell."""

    def step(state: Column, name: Column) -> Column:
        fails = F.contains("fails", name)
        here = state.there & fails
        count = lambda condition, value="docs": F.when(condition, F.col(value)).otherwise(F.lit(0)).cast("long")
        found = F.struct(
            count(state.there & ~fails).alias("kept"),
            count(here).alias("removed"),
            count(~state.there & fails).alias("redundant"),
            count(F.col("fails") == name).alias("unique_fails"),
            count(here, "good").alias("good_lost"),
            count(here, "toxic").alias("toxic_lost"),
        )
        return F.struct((state.there & ~fails).alias("there"), F.concat(state.steps, F.array(found)).alias("steps"))

    kind = "array<struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">>"
    start = F.struct(F.lit(True).alias("there"), F.array().cast(kind).alias("steps"))
    return F.aggregate(F.split(order, ""), start, step, lambda state: state.steps)


def audit_orders(cells: DataFrame, filters: str) -> DataFrame:
    """What every filter removes at its place in every order of ``filters`` (one letter each).

    One row per ``part``, ``filter_order`` and ``step`` (from 1) with counts of documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter
    but removed before), ``unique_fails`` (failing its filter alone), ``good_lost``
    and ``toxic_lost`` (removed by it and labelled so), and ``shapley``, what
    its filter removes summed over all orders.  Cells without documents add
    nothing, and no cells give no rows.
    """
    names = ["".join(order) for order in permutations(filters)]
    orders = F.array(*map(F.lit, names))
    folded = cells.select("part", F.flatten(F.transform(orders, _fold)).alias("steps"))
    add = lambda a, b: F.struct(*((a[name] + b[name]).alias(name) for name in COUNTS))
    merged = folded.groupBy("part").agg(F.collect_list("steps").alias("all"))  # an array for each cell of the part
    summed = F.aggregate(F.slice("all", 2, F.size("all")), F.col("all")[0], lambda total, steps: F.zip_with(total, steps, add))
    at = F.col("place")
    placed = merged.select("part", summed.alias("steps")).select("part", F.posexplode("steps").alias("place", "found"))
    rows = placed.select(
        "part",
        F.element_at(orders, (F.floor(at / len(filters)) + 1).cast("int")).alias("filter_order"),
        (at % len(filters) + 1).cast("int").alias("step"),
        "found.*",
    )
    same_filter = Window.partitionBy("part", F.expr("substring(filter_order, step, 1)"))
    return rows.withColumn("shapley", F.sum("removed").over(same_filter))
