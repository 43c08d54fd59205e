"""Searching all price history for charts like a stock's latest one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.joins import small_side
from marketspark.operators.bars import STOCK

ASKED_TOGETHER = 512  # charts searched for in one pass over a stock
BROADCAST_BLOCKS = 64  # of about 100 KB each
# Correlations that agree to this many decimals are ties: beyond them lie rounding errors.
DECIMALS = 12

_FOUND = "stock_code string, match_code string, match_end date, similarity double, later_return double"


def _shapes(charts: np.ndarray) -> np.ndarray:
    """Charts moved to mean 0 and scaled to length 1, so that inner products are correlations."""
    moved = charts / np.abs(charts).max(1, keepdims=True)
    moved = moved - moved.mean(1, keepdims=True)
    return moved / np.sqrt((moved**2).sum(1, keepdims=True))


def _usable(charts: np.ndarray) -> np.ndarray:
    return np.isfinite(charts).all(1) & (charts.max(1) > charts.min(1))


def similar_charts(bars: DataFrame, watched: DataFrame, length: int = 20, later: int = 20, best: int = 10) -> DataFrame:
    """The ``best`` stocks with a chart most like the latest one of each stock in ``watched``, ranked from 1.

    A chart is the closes of ``length`` consecutive bars; one with a null close or
    only equal closes is no chart.  Charts are compared by Pearson correlation with all that
    end at least ``later`` bars before their stock's last bar, the asking stock's own included.  Each
    compared stock counts with its most similar chart (of ties the latest); ties
    between stocks go to the smaller code.  ``later_return`` is what the price did over the
    ``later`` bars after the match, null if a price is null or 0.

    ``bars`` has one row per stock and date.  A task holds one stock's closes and a
    block of the charts asked for, so memory follows neither table.
    """
    series = bars.groupBy(STOCK).agg(F.sort_array(F.collect_list(F.struct("date", "close"))).alias("_bars"))
    series = series.select(STOCK, F.col("_bars.date").alias("dates"), F.col("_bars.close").alias("closes"))
    asked = (
        series.join(watched.select(STOCK).distinct(), STOCK, "left_semi").where(F.size("closes") >= length)
        .select(F.col(STOCK).alias("asking"), F.slice("closes", -length, length).alias("chart"))
        .where(~F.exists("chart", lambda x: x.isNull()))
    )
    count = watched.select(STOCK).distinct().count()
    block = F.pmod(F.xxhash64("asking"), F.lit(-(-count // ASKED_TOGETHER) or 1))
    blocks = asked.groupBy(block.alias("_block")).agg(F.collect_list(F.struct("asking", "chart")).alias("_asked"))
    blocks = blocks.select(F.col("_asked.asking").alias("asking"), F.flatten("_asked.chart").alias("charts"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                code, dates, closes, asking, charts = (batch.column(name)[i] for name in (STOCK, "dates", "closes", "asking", "charts"))
                closes = closes.values.to_numpy(zero_copy_only=False).astype(float)
                charts = charts.values.to_numpy(zero_copy_only=False).reshape(-1, length)
                if len(closes) < length + later:
                    continue
                past = np.lib.stride_tricks.sliding_window_view(closes, length)[: len(closes) - length - later + 1]
                starts, wanted = np.flatnonzero(_usable(past)), np.flatnonzero(_usable(charts))
                if not len(starts) or not len(wanted):
                    continue
                alike = np.round(_shapes(charts[wanted]) @ _shapes(past[starts]).T, DECIMALS)
                latest = alike.shape[1] - 1 - alike[:, ::-1].argmax(1)
                ends = starts[latest] + length - 1
                then, after = closes[ends], closes[ends + later]
                known = np.isfinite(after) & (then != 0) & (after != 0)
                change = np.divide(after, then, out=np.ones(len(then)), where=known) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        asking.values.take(pa.array(wanted)), pa.array([code.as_py()] * len(wanted), pa.string()),
                        dates.values.take(pa.array(ends)), pa.array(alike[np.arange(len(wanted)), latest]), pa.array(change, mask=~known),
                    ],
                    ["stock_code", "match_code", "match_end", "similarity", "later_return"],
                )

    found = series.crossJoin(small_side(blocks, BROADCAST_BLOCKS)).mapInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy(STOCK).orderBy(F.desc("similarity"), "match_code"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= best)
    return ranked.select(STOCK, "rank", "match_code", "match_end", "similarity", "later_return")
