"""Broadcast only after the row-count check."""

from __future__ import annotations

from marketspark.functions.joins import small_side


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_broadcasts_only_within_the_limit(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(big.join(small_side(small, max_rows=10), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(small_side(small, max_rows=9), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
