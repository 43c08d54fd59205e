"""Run one job from the command line and store its result.

    python -m marketspark JOB TABLES OUTPUT
    spark-submit --py-files marketspark.zip marketspark/__main__.py JOB TABLES OUTPUT

``JOB`` is a job function of :mod:`marketspark.plans.analytics`,
:mod:`~marketspark.plans.loads`, :mod:`~marketspark.plans.streams` or
:mod:`~marketspark.plans.reports`;
``TABLES`` the folder with the landed and vendor tables; ``OUTPUT`` the
Parquet folder to (over)write with the job's result.  Load and stream jobs
keep their tables and checkpoints under ``--store``, so the next run with the
same folder goes on from there.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from marketspark.plans import analytics, loads, reports, streams


def job_named(name: str):
    for module in (analytics, loads, reports, streams):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and inspect.signature(fn).parameters.get("tables"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketspark", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    parser.add_argument("--store", help="folder where a load or stream job keeps its tables between runs")
    args = parser.parse_args(argv)
    job = job_named(args.job)
    if args.store and "location" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no tables; leave --store out")
    kept = {"location": args.store} if args.store else {}
    builder = SparkSession.builder.appName(f"marketspark-{args.job}")
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    job(spark, args.tables, **kept).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
