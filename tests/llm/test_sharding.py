"""Shards on a bounded ring: whole, equal and steady."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from visitlake.llm import sharding


def check_whole(rows, keys, shards, most):
    """Every row has one place, slots have no gaps, and no shard exceeds ``most`` rows."""
    assert sorted(r["doc_id"] is not None and r["doc_id"] for r in rows) == sorted(k is not None and k for k in keys)
    counts = Counter(r["shard"] for r in rows)
    assert all(0 <= s < shards and n <= most for s, n in counts.items())
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, k) for s in sorted(counts) for k in range(counts[s])]
    return counts


@pytest.mark.parametrize(
    ("keys", "shards"),
    [
        ([*range(5000)], 24),
        ([*range(7)], 24),
        ([7] * 1000 + [None] * 40 + [*range(1960)], 9),  # a third of all rows has one key
        ([3] * 10, 1),
        ([], 5),
    ],
)
def test_counts_differ_by_one_at_most(spark, keys, shards):
    docs = spark.createDataFrame([(k, "s", "x") for k in keys], "doc_id bigint, slot string, place string").repartition(5)
    found = sharding.with_shards(docs, shards)
    assert found.columns == ["doc_id", "place", "shard", "slot"]
    counts = check_whole(found.collect(), keys, shards, -(-len(keys) // shards))
    assert all(counts[s] >= len(keys) // shards for s in range(shards))


def test_few_documents_move_to_one_more_shard(spark):
    docs = spark.range(12_000).withColumnRenamed("id", "doc_id")
    for slack, most_moved in ((0.0, 0.25), (0.25, 0.1)):
        old = sharding.with_shards(docs, 24, slack=slack)
        check_whole(old.collect(), range(12_000), 24, 12_000 / 24 * (1 + slack) + 1)
        new = sharding.with_shards(docs, 25, slack=slack).select("doc_id", F.col("shard").alias("new"))
        moved = old.join(new, "doc_id").where("shard != new").count() / 12_000
        print(slack, moved)
        assert 1 / 25 * 0.5 < moved < most_moved


def test_shards_are_written_in_order(spark, scratch):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    sharding.write_shards(sharding.with_shards(docs, 3), f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert {r["shard"]: r["n"] for r in back.groupBy("shard").agg(F.count("*").alias("n")).collect()} == {0: 167, 1: 167, 2: 166}
