"""Erasing visitors from stored tables; all ids and rows are made up for the tests."""

from __future__ import annotations

import hashlib
from pathlib import Path

from visitlake.plans.erasure import erase_visitors
from visitlake.plans.star import period_dimension_of, visitor_dimension_of
from visitlake.plans.warehouse import  start_warehouse
from visitlake.sources.erasure import rows_left

VISITS = [
    ("v-1-20240301.json", "7", "2024-03-01 10:00:00", "deu", None),
    ("v-1-20240301.json", " 7.0\t", "2024-03-01 11:00:00", "fra", None),
    ("v-1-20240301.json", "77", "2024-03-01 12:00:00", "ita", None),
    ("v-1-20240301.json", None, None, None, None),
    ("v-2-20240301.json", "7.00", "2024-03-01 12:00:00", "ita", None),
    ("v-3-.json", "7", "2024-03-02 12:00:00", "ita", None),  # a file without a stamp that loses all rows
    ("v-4-a+b c.json", "7", "2024-03-02 12:00:00", "esp", None),
    ("v-5-20240302.json", None, None, None, '{"visitor_id": 7, "visit'),
    ("v-5-20240302.json", None, None, None, '{"visitor_id": 17, "visit'),
]
SEARCHES = [("s-1-20240301.json", i, "2024-03-01T10:00:00.000Z") for i in ("7", "77", "8")]


def digests(root: str) -> dict[str, str]:
    return {str(p): hashlib.sha256(p.read_bytes()).hexdigest() for p in Path(root).rglob("*.parquet")}


def test_kept_rows_are_not_shuffled(spark, scratch):
    spark.range(10).selectExpr("id", "concat('f', id % 3) AS _folder", "id < 5 AS _gone").write.parquet(f"{scratch}/marked")
    kept = rows_left(spark.read.parquet(f"{scratch}/marked"), ["f0", "f1"])
    assert sorted(r.id for r in kept.collect()) == [6, 7, 9]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
