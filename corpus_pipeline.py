"""A training corpus from raw documents: filter, deduplicate and pack.

Each stage takes the documents that the one before kept and is written as
Parquet before the next begins, so a lost executor never costs an earlier stage.
Null texts and texts without a letter go in the first stage; rows that repeat a
document are near duplicates of it; an empty table gives no sequences.  Where
nothing is labelled, the filters that learn from labels keep every document.

    corpus_pipeline.run(spark, "/data/tables").write.parquet("/data/packed")
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm import language, line_dedup, near_dedup, packing, quality, queries
from marketspark.session import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a letter and those in none of the languages that ``docs`` are labelled with.

    Without labels nothing is known of languages, and all documents stay.
    """
    model = language.fit(docs.where(~queries.held_out()))
    if model is None:
        return docs
    found = F.col("_language")
    known = (found.lang_pred != language.UNKNOWN) & (found.familiar >= language.MIN_FAMILIARITY)
    return docs.withColumn("_language", language.labeller(model)("text")).where(known).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are not predicted to be of high quality."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    measured = stored(docs.withColumn("features", quality.text_statistics("text")), "statistics")
    score = quality.scorer(queries.quality_model(measured.select("doc_id", "features"), labels))
    return measured.where(score("features") >= queries.MIN_QUALITY).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that five or more documents share, but for one copy of each."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the tokens of the documents into sequences of 4096."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"), end_id=2, capacity=4096)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``tables``."""
    docs = queries.documents(spark, tables)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
