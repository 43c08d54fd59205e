"""Trading the KD crossings with many thresholds at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.operators.bars import STOCK, by_stock_date

LOWS, HIGHS = tuple(range(10, 51, 5)), tuple(range(50, 91, 5))


def kd_threshold_sweep(bars: DataFrame, lows: Sequence[int] = LOWS, highs: Sequence[int] = HIGHS) -> DataFrame:
    """What trading the KD crossings paid with each pair of thresholds: one row per pair and year of purchase.

    A stock is bought after a golden cross below ``low`` and sold after the next
    death cross above ``high``, each at the next bar's open; crossings that find it
    already bought or sold do nothing.  ``trades`` were sold again, ``unsold`` were
    not; ``mean_return`` and ``win_share`` cover the trades.  Purchases at a price
    of 0 or less are left out.  ``bars`` has one row per stock and date.

    Only crossings are spread over the pairs, within the partitions that the
    bars already have by stock.
    """
    w = by_stock_date()
    k, d = F.col("k_value"), F.col("d_value")
    lines = bars.select(
        STOCK, "date", k, d, F.lag(k).over(w).alias("pk"), F.lag(d).over(w).alias("pd"),
        F.lead("open").over(w).alias("price"), F.lead("date").over(w).alias("day"),
    )
    golden, death = (k > d) & (F.col("pk") <= F.col("pd")), (k < d) & (F.col("pk") >= F.col("pd"))
    crossings = lines.where((golden | death) & F.col("day").isNotNull()).withColumn("buy", golden)
    pairs = F.array(*(F.struct(F.lit(low).alias("low"), F.lit(high).alias("high")) for low in lows for high in highs))
    counts = lambda pair: F.when(F.col("buy"), F.greatest("pk", "pd") < pair.low).otherwise(F.least("pk", "pd") > pair.high)
    signals = crossings.select(STOCK, "date", "buy", "price", "day", F.inline(F.filter(pairs, counts)))

    in_turn = Window.partitionBy(STOCK, "low", "high").orderBy("date")
    owned = F.coalesce(F.lag("buy").over(in_turn), F.lit(False))
    deals = signals.withColumn("_owned", owned).where(F.col("buy") != F.col("_owned"))
    bought = deals.withColumn("sold", F.lead("price").over(in_turn)).where("buy and price > 0")
    gain = F.col("sold") / F.col("price") - 1
    return bought.groupBy("low", "high", F.year("day").alias("year")).agg(
        F.count("sold").alias("trades"), F.count_if(F.col("sold").isNull()).alias("unsold"),
        F.avg(gain).alias("mean_return"), F.avg((gain > 0).cast("double")).alias("win_share"),
    )
