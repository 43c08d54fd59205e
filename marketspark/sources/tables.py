"""Scanning stored and landed tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketspark import schemas


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location``: ``<name>.parquet`` if present, else ``<name>``."""
    candidate = os.path.join(location, f"{name}.parquet")
    if "://" in location or os.path.exists(candidate):
        return candidate
    return os.path.join(location, name)


def read_table(
    spark: SparkSession,
    location: str,
    name: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan a stored table with its declared schema.

    Known landed tables get their schema from :mod:`marketspark.schemas`, so no
    file is sampled and codes keep leading zeros.  ``fmt`` may be any
    DataFrameReader format; parquet scans get filter and column pushdown.
    For ``jdbc`` the ``location`` is the connection URL and ``name`` the
    table; ``options`` carry the rest (driver, user, partitioning columns).
    """
    schema = schema or schemas.LANDED.get(name)
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "jdbc":
        return reader.option("url", location).option("dbtable", name).load()
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(location, name))


def read_bars(spark: SparkSession, location: str, name: str = "ta_bars") -> DataFrame:
    return read_table(spark, location, name, schemas.BARS)


def unread_payloads(payloads: DataFrame, last_seq: int | None) -> tuple[DataFrame, int | None]:
    """(payloads that arrived after ``last_seq``, the last ``seq`` among them); (none, None) if there are no new ones."""
    new = payloads if last_seq is None else payloads.where(F.col("seq") > last_seq)
    upto = new.agg(F.max("seq")).first()[0]
    return new.where(F.col("seq") <= F.lit(upto)), upto
