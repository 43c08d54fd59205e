"""Change detection: keep a record only when it differs from its stock's previous one.

A record equal to the previous emitted record is dropped.  Because a dropped
record equals the last emitted one, "differs from the last emitted record"
is the same as "differs from the immediately preceding record", so the test
is a ``lag`` over each stock's records in arrival order: A, A, B, A keeps
A, B, A.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.partitions import dealt


def drop_unchanged(
    df: DataFrame,
    value_cols: Sequence[str],
    order_cols: Sequence[str],
    key: str = "stock_code",
    bucket: Column | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Rows of ``df`` whose ``value_cols`` differ (null-safe) from the previous row of their key.

    ``order_cols`` give the arrival order; they must be unique per key,
    except between identical rows (landed copies), which then drop out as
    unchanged.

    Without ``bucket`` each key's rows are ordered in one window partition.
    A key may be hot (one stock can hold a large share of all polls), so
    ``bucket`` splits each key's rows into ordered slices: an expression that
    never decreases along ``order_cols`` (see :func:`order_slices`).
    Each (key, slice) is compared inside its own partition; the first row of
    a slice is compared with the last row of the key's previous non-empty
    slice, looked up in a small per-slice summary.  Results are identical.
    With ``rows``, the number of rows of ``df``, the slices are dealt to as many
    tasks as it asks for.
    """
    record = F.struct(*[F.col(c) for c in value_cols])
    order = [F.col(c) for c in order_cols]
    if bucket is None:
        w = Window.partitionBy(key).orderBy(*order)
        flagged = df.withColumn("_changed", ~record.eqNullSafe(F.lag(record).over(w)))
        return flagged.where("_changed").drop("_changed")

    sliced = df.withColumn("_slice", bucket).withColumn("_record", record)
    if rows is not None:
        sliced = dealt(sliced, rows, key, "_slice")
    in_slice = Window.partitionBy(key, "_slice").orderBy(*order)
    with_prev = sliced.withColumn("_prev", F.lag("_record").over(in_slice)).withColumn(
        "_is_last", F.lead(F.lit(True)).over(in_slice).isNull()
    )

    # The last record of each slice comes from the same windowed rows, then
    # moves one slice forward along each key.  Both branches read ``df``, so
    # callers materialise an expensive input first (the jobs checkpoint the
    # parsed rows).
    summary = with_prev.where("_is_last").select(key, "_slice", F.col("_record").alias("_last"))
    across = Window.partitionBy(key).orderBy("_slice")
    boundary = summary.select(key, "_slice", F.lag("_last").over(across).alias("_prev_slice_last"))

    joined = with_prev.join(boundary, [key, "_slice"], "left")
    previous = F.when(F.col("_prev").isNull(), F.col("_prev_slice_last")).otherwise(F.col("_prev"))
    return joined.where(~F.col("_record").eqNullSafe(previous)).select(*df.columns)


def order_slices(df: DataFrame, order_col: str, slices: int) -> Column:
    """An ordered slice number for :func:`drop_unchanged`, from quantiles of ``order_col``.

    The ``slices - 1`` cut points are approximate quantiles of the whole
    column (one small aggregation, at most ``slices`` values come back), so
    every slice holds about the same share of rows, and a key that owns many
    rows is spread over many slices.  The slice never decreases along
    ``order_col``, which is all exactness needs.
    """
    probs = [i / slices for i in range(1, slices)]
    cuts = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * slices)))) if slices > 1 else []
    if not cuts:
        return F.lit(0)
    bounds = F.array(*[F.lit(c) for c in cuts])
    return F.size(F.filter(bounds, lambda b: b <= F.col(order_col)))


SLICE_ROWS = 1_000_000


def changed_rows(
    stored: DataFrame, value_cols: Sequence[str], order_cols: Sequence[str], key: str = "stock_code"
) -> DataFrame:
    """:func:`drop_unchanged` over stored rows, in as many slices as their number asks for."""
    rows = stored.count()
    slices = -(-rows // SLICE_ROWS)
    bucket = order_slices(stored, order_cols[0], slices) if slices > 1 else None
    return drop_unchanged(stored, value_cols, order_cols, key, bucket, rows)
