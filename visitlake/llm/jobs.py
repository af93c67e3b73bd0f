"""The corpus jobs over a folder of tables.

Each job takes ``(spark, tables)``, where ``tables`` is a folder that holds
``documents.parquet`` and the other tables that the job names, and returns
one row per document or query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm import (
    decontamination,
    line_chunks,
    mixing,
    neighbours,
    personal_data_scan,
    repeated_text,
    secret_scan,
    sharding,
    similar_texts,
    token_counts,
    toxicity,
)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def token_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary in ``$TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(table(spark, tables, "documents"), vocabulary)


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is benchmark text."""
    return decontamination.contamination(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """What a training run takes of every document, by the default curriculum, sorted by when it first reaches them."""
    plan = mixing.mix(table(spark, tables, "documents"))
    return plan.withColumn("moment", F.get("moments", F.lit(0))).drop("moments").orderBy(F.asc_nulls_last("moment"), "doc_id")


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.summary(secret_scan.find_secrets(table(spark, tables, "documents")))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_scan.summary(personal_data_scan.find_personal_data(table(spark, tables, "documents")))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from the table of labels."""
    return toxicity.score_documents(table(spark, tables, "documents"), table(spark, tables, "labels"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similar_texts.similar_documents(table(spark, tables, "documents"), n=3, similarity="0.9")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector."""
    return neighbours.nearest(table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages of several lines that others hold too."""
    cut = line_chunks.with_remaining(table(spark, tables, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "remaining.n_lines", "remaining.n_removed", "remaining.text")


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What every document repeats of earlier ones, by strings of 50 bytes."""
    return repeated_text.with_removed(table(spark, tables, "documents"))


def shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in one of 24 shards of equal document counts."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.with_shards(docs, 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
