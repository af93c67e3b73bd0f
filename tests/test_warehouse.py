"""Daily loads into a stored star schema, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from visitlake.operators.quality import ReconciliationError
from visitlake.plans.warehouse import fact_keys, load_files, start_warehouse

D1, D2, D3 = (dt.date(2024, 3, day) for day in (1, 2, 3))


def test_loads_append_and_change_no_key(spark, scratch):
    def rows(*values):
        return spark.createDataFrame(values, "source_file string, visitor_id string, date date")

    root = f"{scratch}/warehouse"
    visitors = spark.createDataFrame([("b", 1), ("x", 9)], "visitor_id string, visitorkey bigint")
    dates = spark.createDataFrame([(D1, 5)], "date date, datekey bigint")
    first = rows(("v-1-20240301.json", "b", D1), ("v-1-20240301.json", "b", None))
    start_warehouse(visitors, dates, first, rows(("s-1-20240301.json", "x", D1)), root)
    visits = rows(("v-2-20240302.json", "c", D3), ("v-2-20240302.json", "b", D1), ("v-1-20240301.json", "b", D1))
    searches = rows(("s-2-20240301.json", "a", D2), ("s-2-20240301.json", "a", D2))
    expected = {
        ("visitors", "b", D1, 1, 5, False), ("visitors", "b", None, 1, None, False), ("searches", "x", D1, 9, 5, False),
        ("visitors", "c", D3, 10, 6, True), ("visitors", "b", D1, 1, 5, True), ("searches", "a", D2, 11, 7, True),
    }
    for _ in range(2):
        load_files(spark, visits, searches, root, "second")
        found = [tuple(r) for r in fact_keys(spark, root, "second").drop("source_file").collect()]
        assert len(found) == 7 and set(found) == expected


def test_any_stamp_loads_once(spark, scratch):
    def rows(*names):
        return spark.createDataFrame([(n, "b", D1) for n in names], "source_file string, visitor_id string, date date")

    root = f"{scratch}/warehouse"
    visitors = spark.createDataFrame([("b", 1)], "visitor_id string, visitorkey bigint")
    dates = spark.createDataFrame([(D1, 5)], "date date, datekey bigint")
    start_warehouse(visitors, dates, rows("v-20240301.json"), rows("s-0240301.json"), root)
    for _ in range(2):
        load_files(spark, rows("v-extra.json", "v-.json", "v-20240301.json", "v-0240301.json"), rows("s-240301.json"), root, "next")
        found = sorted((r.source_file, r.is_new) for r in fact_keys(spark, root, "next").collect())
        assert found == [
            ("s-0240301.json", False), ("s-240301.json", True),
            ("v-.json", True), ("v-0240301.json", True), ("v-20240301.json", False), ("v-extra.json", True),
        ]


def test_a_load_that_multiplies_rows_changes_no_fact(spark, scratch):
    def rows(*names):
        return spark.createDataFrame([(n, "b", D1) for n in names], "source_file string, visitor_id string, date date")

    root = f"{scratch}/warehouse"
    visitors = spark.createDataFrame([("b", 1)], "visitor_id string, visitorkey bigint")
    dates = spark.createDataFrame([(D1, 5)], "date date, datekey bigint")
    start_warehouse(visitors, dates, rows("v-1.json"), rows("s-1.json"), root)
    # A second key for the same visitor, as a faulty run might leave it.
    spark.createDataFrame([("b", 2)], "visitor_id string, visitorkey bigint").write.mode("append").parquet(f"{root}/visitor_dimension")
    with pytest.raises(ReconciliationError, match="differ"):
        load_files(spark, rows("v-2.json"), rows("s-2.json"), root, "next")
    assert sorted(r.source_file for r in fact_keys(spark, root, "next").collect()) == ["s-1.json", "v-1.json"]
