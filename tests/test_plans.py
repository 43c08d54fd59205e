"""Plan shape: one exchange per per-stock indicator, broadcast calendar joins, pushdown, no Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketspark.functions import partitions
from marketspark.operators import changes
from marketspark.plans import analytics, inputs, loads, reports
from marketspark.sinks import analysis_table, change_log
from marketspark.streaming import signals


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") + plan.count(
        "Exchange SinglePartition"
    )


@pytest.mark.parametrize("job", ["candle_trend", "moving_averages", "kd_cross", "candle_trend_on"])
def test_per_stock_indicators_use_one_exchange(spark, small_tables, job):
    plan = _plan(getattr(analytics, job)(spark, small_tables))
    assert _exchanges(plan) - plan.count("rangepartitioning") == 1, plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_calendar_joins_are_broadcast(spark, small_tables):
    for job in (analytics.open_day_bars, analytics.closed_day_bars):
        plan = _plan(job(spark, small_tables))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_tables):
    plan = _plan(analytics.bars_in_range(spark, small_tables))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2023-10-20)" in plan
    pruned = _plan(analytics.candle_trend(spark, small_tables))
    assert "k_value" not in pruned.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", ["latest_bars", "candle_trend_on", "rising_stocks", "volume_class", "top_holding_candles"])
def test_bars_are_cut_to_the_latest_before_the_shuffle(spark, small_tables, job):
    plan = _plan(getattr(analytics, job)(spark, small_tables))
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any(line.rstrip().endswith("Partial") for line in limits), plan


def test_analysis_bars_are_shuffled_once_to_tasks_of_bounded_size(spark, small_tables, monkeypatch):
    monkeypatch.setattr(partitions, "TASK_ROWS", 100)
    days = inputs.bars(spark, small_tables)
    since = days.groupBy("stock_code").agg(F.min("date").alias("_since"))
    fresh = analysis_table._recomputed(days, since, 3000)
    assert "hashpartitioning(stock_code" in _plan(fresh) and _plan(fresh).count("REPARTITION_BY_NUM") == 1
    assert fresh.rdd.getNumPartitions() == 30


def test_sliced_change_detection_uses_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(partitions, "TASK_ROWS", 50)
    monkeypatch.setattr(changes, "SLICE_ROWS", 200)
    rows = spark.range(1000).select(F.lit("1101").alias("stock_code"), F.col("id").alias("seq"), (F.col("id") / 3).cast("long").alias("v"))
    kept = changes.changed_rows(rows, ["v"], ["seq"])
    assert "_slice" in _plan(kept) and ", 20), REPARTITION_BY_NUM" in _plan(kept)
    assert sorted(r.seq for r in kept.collect()) == list(range(0, 1000, 3))


def test_last_records_are_found_without_sorting_all_rows(spark):
    rows = spark.createDataFrame([("a", 1, 0), ("a", 2, 0), ("a", 2, 1), (None, 5, 0), (None, 4, 0)], "k string, seq long, position int")
    for end, want in ((F.max, {("a", 2, 0), ("a", 2, 1), (None, 5, 0)}), (F.min, {("a", 1, 0), (None, 4, 0)})):
        found = change_log._at_end(rows, "k", "seq", end)
        assert {tuple(r) for r in found.collect()} == want
        assert "Sort" not in _plan(found)


def test_live_signals_parse_each_poll_once(spark, small_tables, monkeypatch):
    plans, found = [], signals.poll_signals
    monkeypatch.setattr(signals, "poll_signals", lambda polls, bars: plans.append(_plan(polls)) or found(polls, bars))
    reports.live_signals(spark, small_tables)
    assert plans and not any("from_json" in plan for plan in plans)


def test_evening_report_deals_its_bars_by_their_number(spark, small_tables, monkeypatch):
    dealt = []
    count = lambda df, rows, *keys: dealt.append(rows) or partitions.dealt(df, rows, *keys)
    monkeypatch.setattr(analysis_table, "dealt", count)
    reports.evening_report(spark, small_tables)
    assert dealt == [loads.daily_history_upsert(spark, small_tables).count()]


def test_evening_report_joins_stored_signals(spark, small_tables, monkeypatch):
    plans, joined = [], reports.report.evening_report

    def note(*parts):
        plans.append(_plan(lines := joined(*parts)))
        return lines

    monkeypatch.setattr(reports.report, "evening_report", note)
    reports.evening_report(spark, small_tables)
    assert len(plans) == 1 and "Join" in plans[0] and "windowspecdefinition(stock_code" not in plans[0], plans
