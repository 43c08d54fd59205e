"""History and quote ingest, change detection and streams against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os
import random

import brute

from compare import assert_same_rows, rows_of
from marketspark.operators.changes import drop_unchanged
from marketspark.plans import loads
from marketspark.sinks import change_log
from marketspark.sources import history

HISTORY_COLS = list(loads.history.HISTORY_ROW_COLUMNS)


def test_history_rejects(spark, tables):
    expected = [(s, c, m, p, r) for s, c, m, p, _, r in brute.history_elements(tables) if r is not None]
    assert_same_rows(rows_of(loads.history_rejects(spark, tables)), expected)


def test_daily_history_load(spark, tables):
    kept = brute.drop_unchanged(brute.history_candidates(tables), order=lambda r: (r["seq"], r["position"]))
    expected = [tuple(r[c] for c in HISTORY_COLS) for r in kept]
    assert_same_rows(rows_of(loads.daily_history_load(spark, tables), HISTORY_COLS), expected)


def test_daily_history_upsert_is_idempotent(spark, tables, tmp_path):
    cols = list(loads.storage.MERGED_BAR_COLUMNS)
    expected = [tuple(r[c] for c in cols) for r in brute.history_upsert(tables).values()]
    got = loads.daily_history_upsert(spark, tables, str(tmp_path / "bars"))
    assert_same_rows(rows_of(got, cols), expected)
    # Merging the same input again into the stored snapshot changes nothing.
    first = loads.storage.upsert_bars(
        spark, history.history_candidates(loads.inputs.history_payloads(spark, tables)), str(tmp_path / "b2")
    )
    again = loads.storage.upsert_bars(
        spark, history.history_candidates(loads.inputs.history_payloads(spark, tables)), str(tmp_path / "b2"), first
    )
    assert_same_rows(rows_of(spark.read.parquet(again), cols), expected)


def test_backfill_manifest(spark, tables):
    got = rows_of(loads.backfill_manifest(spark, tables))
    payloads = brute.load(tables, "history_payloads").drop_duplicates("seq")
    stocks = sorted(set(brute.load(tables, "watchlist").stock_code))
    months = [dt.date(y, m, 1) for y in range(2019, 2026) for m in range(1, 13)]
    expected = []
    for s in stocks:
        for m in months:
            rows = payloads[(payloads.stock_code == s) & (payloads.month == m)]
            has = False
            for body in rows.body:
                try:
                    import json

                    b = json.loads(body)
                    has = has or bool(isinstance(b, dict) and b.get("data"))
                except ValueError:
                    pass
            expected.append((s, m, len(rows), has))
    assert_same_rows(got, expected)


def test_late_records_change_only_what_follows_them(spark, tmp_path):
    rng = random.Random(7)
    rows = [(i, rng.choice("ab"), rng.choice([1, 2]), None if rng.random() < 0.9 else "bad") for i in range(120)]
    order = rng.sample(rows, len(rows))
    schema = "seq long, stock_code string, value int, reject_reason string"
    store = str(tmp_path / "log")
    for n, at in enumerate(range(0, 120, 30)):
        batch = order[at : at + 30] + order[:3]  # three landed again
        for _ in range(2):  # the second time finds the batch finished
            change_log.record_batch(spark.createDataFrame(batch, schema), store, n, ["value"], ["seq"])
    want, last = [], {}
    for seq, code, value, reason in rows:
        if reason is None and last.get(code) != value:
            want.append((seq, code, value))
            last[code] = value
    assert sorted(map(tuple, change_log.changed_records(spark, store, ["seq"]).collect())) == want
