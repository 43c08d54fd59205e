"""Document fingerprints from closed syncmers, in built-in Spark functions only.

A run of ``WINDOW`` words is a closed syncmer if its smallest word (by hash) is
its first or last.  Whether a run is chosen depends on its own words alone, not
on what surrounds it, so shared passages choose the same anchors wherever they
stand.  Six or seven words can be without one; all their runs are then chosen.
A fingerprint holds the ``SIZE`` smallest anchor hashes of a text, enough to
estimate how alike two whole texts are.  A passage that long texts share is
found by ``shared``, which compares all anchors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 5
SIZE = 64
_SPACE = r"[\x20\x09-\x0D]+"


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also when a lambda in ``use`` needs it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hashes(text: Column) -> Column:
    words = F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _starts(words: Column, window: int) -> Column:
    """Positions of the chosen runs: all if none is closed; a text shorter than a run is chosen whole."""
    last = F.size(words) - window
    runs = F.sequence(F.lit(0), F.greatest(last, F.lit(0)))

    def closed(i: Column) -> Column:
        run = [F.get(words, i + j) for j in range(window)]
        inner = reduce(F.least, run[1:-1])
        return (run[0] <= F.least(inner, run[-1])) | (run[-1] <= F.least(inner, run[0]))

    return (
        F.when(last > 0, _with(F.filter(runs, closed), lambda some: F.when(F.size(some) > 0, some).otherwise(runs)))
        .when(F.size(words) > 0, F.array(F.lit(0)))
        .otherwise(F.array().cast("array<int>"))
    )


def anchors(text: Column, window: int = WINDOW) -> Column:
    """Array of (``at``, ``key``): first word and hash of every closed syncmer, for matching by position."""
    return _with(
        _hashes(text),
        lambda words: F.transform(
            _starts(words, window), lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i + 1, window)).alias("key"))
        ),
    )


def shared(found: Column, keys: Column) -> Column:
    """First word positions, in order, of the distinct anchors in ``found`` whose hash is also in ``keys``.

    Both sides are sorted together, so the cost grows little faster than their length.
    """
    other = F.transform(F.array_distinct(keys), lambda key: F.struct(key.alias("key"), F.lit(-1).alias("at")))
    own = F.transform(found, lambda x: F.struct(x["key"].alias("key"), x["at"].alias("at")))

    def met(both: Column) -> Column:
        def follows(x: Column, i: Column) -> Column:
            before = F.get(both, i - 1)
            return (x["at"] >= 0) & (before["at"] < 0) & (before["key"] == x["key"])

        return F.transform(F.filter(both, follows), lambda x: x["at"])

    return F.sort_array(_with(F.sort_array(F.concat(other, own)), met))


def smallest(keys: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct hashes of an array, in order."""
    return F.slice(F.sort_array(F.array_distinct(keys)), 1, size)


def sketch(text: Column, window: int = WINDOW, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct anchor hashes in order; empty for null texts and texts without words."""
    return smallest(anchors(text, window)["key"], size)


def fingerprint(sketched: Column) -> Column:
    """A sketch as text, 16 hexadecimal digits for each anchor."""
    return F.array_join(F.transform(sketched, lambda key: F.lpad(F.hex(key), 16, "0")), "")


def likeness(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of anchors that two sketched texts have in common: 1 for equal sketches, 0 if one is empty."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    common = F.size(F.array_intersect(smallest, F.array_intersect(a, b)))
    return F.when(F.size(smallest) == 0, 1.0).otherwise(common / F.size(smallest))
