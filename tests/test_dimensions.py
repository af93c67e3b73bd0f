"""Surrogate keys: dense, repeatable and independent of partitioning."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from visitlake.operators.dimensions import build_dimension, extend_dimension, number_in_order


def _ids(spark, n=500, seed=7):
    rnd = random.Random(seed)
    # Made-up ids: digits, padded forms, unicode and an anonymous placeholder.
    pool = [str(rnd.randint(1, 10**6)) for _ in range(n)] + ["na", "", "é", "Z", "a", "12\t", "12.0"]
    return spark.createDataFrame([(x,) for x in pool], "visitor_id string").distinct()


def test_number_in_order_equals_row_number(spark):
    ids = _ids(spark)
    want = ids.withColumn("k", F.row_number().over(Window.orderBy("visitor_id"))).collect()
    want = {r.visitor_id: r.k for r in want}
    for ranges in (1, 3, 7, 16):
        got = number_in_order(ids.repartition(5), ["visitor_id"], "k", ranges=ranges).collect()
        assert {r.visitor_id: r.k for r in got} == want


def test_build_dimension_tiers(spark):
    visits = spark.createDataFrame([("b",), ("a",), ("a",), ("c",)], "visitor_id string")
    searches = spark.createDataFrame([("z",), ("a",), ("y",), (None,)], "visitor_id string")
    got = dict(build_dimension(visits, searches, "visitor_id", "k").collect())
    assert got == {"a": 1, "b": 2, "c": 3, None: 4, "y": 5, "z": 6}
    got = dict(build_dimension(visits, searches, "visitor_id", "k", drop_null=True).collect())
    assert got == {"a": 1, "b": 2, "c": 3, "y": 4, "z": 5}


def test_extend_keeps_keys(spark):
    existing = spark.createDataFrame([("m", 40), ("a", 7)], "visitor_id string, k long")
    visits = spark.createDataFrame([("b",), ("a",)], "visitor_id string")
    searches = spark.createDataFrame([("c",), ("m",), ("0",)], "visitor_id string")
    got = {r.visitor_id: (r.k, r.is_new) for r in extend_dimension(existing, visits, searches, "visitor_id", "k").collect()}
    assert got == {"m": (40, False), "a": (7, False), "b": (41, True), "0": (42, True), "c": (43, True)}


def test_extend_empty_starts_at_one(spark):
    existing = spark.createDataFrame([], "visitor_id string, k long")
    visits = spark.createDataFrame([("b",)], "visitor_id string")
    searches = spark.createDataFrame([("a",)], "visitor_id string")
    got = {r.visitor_id: r.k for r in extend_dimension(existing, visits, searches, "visitor_id", "k").collect()}
    assert got == {"b": 1, "a": 2}


def test_window_latest_equals_join_back(spark):
    from visitlake.operators.latest import latest_by_join_back, latest_per_group

    # Made-up visits: ties, exact repeats, a NULL time and a NULL place.
    rows = [("1", "d1", 5, "esp", "co"), ("1", "d1", 5, "esp", "co"), ("1", "d1", 5, "fra", None),
            ("1", "d1", 3, "ita", "rm"), ("2", "d1", None, "deu", "be"), ("2", "d2", 1, None, None)]
    df = spark.createDataFrame(rows, "visitor_id string, date string, visit_start int, country string, region string")
    a = sorted(tuple(r) for r in latest_per_group(df).collect())
    b = sorted(tuple(r) for r in latest_by_join_back(df).collect())
    assert a == b and len(a) == 4
