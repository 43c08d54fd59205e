"""The command-line runner finds jobs by name and stores their result."""

from __future__ import annotations

import pytest

from marketspark.__main__ import job_named, main
from marketspark.plans import analytics, loads


def test_job_lookup():
    assert job_named("avg_price") is analytics.avg_price
    assert job_named("daily_history_load") is loads.daily_history_load
    with pytest.raises(SystemExit):
        job_named("no_such_job")


def test_run_writes_parquet(spark, small_tables, tmp_path):
    out = str(tmp_path / "out")
    main(["avg_price", small_tables, out])
    assert spark.read.parquet(out).count() == analytics.avg_price(spark, small_tables).count()
