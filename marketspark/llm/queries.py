"""Ready-made jobs over a folder of tables: ``documents``, ``labels`` and ``embeddings``.

Each is a function ``(spark, tables)`` that runs one operator of this
subpackage with its production settings over a whole table and returns
one digest row per document, piece or hit.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm import alignment, byte_pairs, filter_audit, language, line_dedup, near_dedup, packing
from marketspark.llm import pieces, quality, sharding, token_files, vector_search
from marketspark.session import run_dir, stored

MIN_QUALITY = 0.7  # lowest score of a document that counts as good


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def documents_without_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Drop lines found in five or more documents and digest what stays of each document."""
    kept = line_dedup.drop_shared_lines(documents(spark, tables))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_file_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as grammar-compressed token files, read them back, and digest each document's ids."""
    location = run_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, tables), location, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, location).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shuffled_document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Place every document in one of eight shards by a reproducible shuffle with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, tables).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shuffled_shards(rows, "doc_id", shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose five-word shingles agree by 75 percent or more."""
    return near_dedup.near_duplicates(documents(spark, tables))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Discriminant | None:
    """Fit on ``docs`` (``doc_id``, ``features``) that are labelled and not held out."""
    known = docs.where(~held_out()).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    return quality.fit(known)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for quality, learning from the labelled ones that are not held out."""
    docs = documents(spark, tables).select("doc_id", quality.text_statistics("text").alias("features"))
    docs = stored(docs, "statistics")
    model = quality_model(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.scorer(model)("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Name the language of every document, learning from those that are not held out."""
    docs = documents(spark, tables)
    label = language.labeller(language.fit(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), label("text").alias("found")).select("doc_id", "held_out", "found.lang_pred", "found.score")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 4096."""
    return packing.pack(documents(spark, tables), tokenizer_file("word_bpe_49k.json"), end_id=2, capacity=4096)


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document with a SentencePiece model, decode it again, and digest both."""
    found = pieces.encode_documents(documents(spark, tables), tokenizer_file("piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth one, on components scaled to integers."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = vectors.where(finite).select("vec_id", F.transform("x", lambda v: F.floor(v * 64)).alias("vector"))
    return vector_search.top_k(scaled, F.col("vec_id") % 20 == 0, k=20)


def filter_order_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove, alone and after one another, in each of their 120 orders, per language."""
    docs = documents(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    cells = filter_audit.failure_cells(docs, filter_audit.text_filters(F.col("text")), "E", labels)
    return filter_audit.audit_orders(cells, "ABCDE")


def byte_pair_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document by the ranks of a byte-level vocabulary, decode it again, and digest both."""
    found = byte_pairs.encode_documents(documents(spark, tables), tokenizer_file("byte_bpe_50k.tiktoken"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_token_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Link the tokens of a byte-level and a SentencePiece tokenizer in every document and count the links corpus-wide."""
    return alignment.link_statistics(
        documents(spark, tables), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
