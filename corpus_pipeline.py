"""Clean a corpus and plan its use in training, stage by stage.

Each stage takes the documents that the one before it kept.  All but the last
return them with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlake.llm import decontamination, line_chunks, mixing, similar_texts, toxicity
from visitlake.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop toxic documents; the table ``labels`` teaches which those are."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove passages of several lines that an earlier document holds too."""
    return line_chunks.without_repeats(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word sequences."""
    return similar_texts.without_similar(docs, n=5, similarity="0.8")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which a twentieth or more is text of the table ``benchmark``."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put the documents in training order, by the curriculum's weights."""
    return mixing.in_training_order(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
