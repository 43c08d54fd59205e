"""Positions in a global order, found without bringing the rows together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.session import stored

_ROW_BITS = 33  # monotonically_increasing_id: partition above, row in the partition below


def part_offsets(spark: SparkSession, parts: DataFrame) -> DataFrame:
    """Sum of ``size`` over all lower ``part`` values, one row per part, marked for broadcast.

    ``parts`` are numbers of Spark partitions, so the driver sees at most one
    small row for each partition, whatever the number of rows.
    """
    before, out = 0, []
    for part, size in sorted(parts.groupBy("part").agg(F.sum("size")).collect()):
        out.append((part, before))
        before += size
    return F.broadcast(spark.createDataFrame(out, "part long, part_start long"))


def number_rows(rows: DataFrame, *order: str, name: str = "row") -> DataFrame:
    """``rows`` with their 0-based global position by ``order`` in the column ``name``, which is replaced if there is one.

    Pass only the columns needed later: they are sorted across the cluster and
    stored.  Nulls come first; rows equal in ``order`` follow each other.
    """
    kept = [c for c in rows.columns if c != name]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.select(F.struct(*kept).alias("kept"), F.monotonically_increasing_id().alias("at")), "numbered")
    part = F.shiftright("at", _ROW_BITS).alias("part")
    sizes = placed.groupBy(part).agg(F.count("*").alias("size"))
    inside = F.col("at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    found = placed.select("kept", inside.alias("inside"), part).join(part_offsets(rows.sparkSession, sizes), "part")
    return found.select("kept.*", (F.col("inside") + F.col("part_start")).alias(name))
