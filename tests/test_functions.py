"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from visitlake import functions as fx


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_normalize_id(spark):
    got = _one_col(spark, [" 12 ", "12", "12\t", "12.0", "", None, "na", " NA "], fx.normalize_id)
    assert got == ["12", "12", "12\t", "12.0", "", "na", "na", "NA"]


def test_fill_missing_id(spark):
    assert _one_col(spark, [None, " 1 ", ""], fx.fill_missing_id) == ["na", " 1 ", ""]


def test_to_int(spark):
    values = ["3", "3.7", "-2.5", ".5", "-.5", " 7 ", "+4", "3.", ".", "", "x", "n/a", "1e3", "99999999999",
              "2147483647", "-2147483648", "2147483648", "007", None, "3.0", "\t5"]
    want = [3, 3, -2, 0, 0, 7, 4, None, None, None, None, None, None, None,
            2147483647, -2147483648, None, 7, None, 3, None]
    assert _one_col(spark, values, fx.to_int) == want


def test_to_boolean(spark):
    values = ["true", "false", "1", "0", "2", "no", "yes", "Yes ", " T", "F", "y", "N", "x", "", None]
    want = [True, False, True, False, None, False, True, True, True, False, True, False, None, None, None]
    assert _one_col(spark, values, fx.to_boolean) == want


def test_repair_year(spark):
    values = ["24-03-05 10:00:00", "99-03-05 10:00:00", "2024-03-05 10:00:00", "unknown", "ab", "é1-03", None]
    want = ["2024-03-05 10:00:00", "2099-03-05 10:00:00", "2024-03-05 10:00:00", "unknown", "20ab", "20é1-03", None]
    assert _one_col(spark, values, fx.repair_year) == want


def test_parse_visit_time(spark):
    values = ["2024-03-05 10:00:00", "24-03-05 23:59:59", "2024-03-05T10:00:00", "2024-03-05 10:00", "unknown",
              "2024-02-30 10:00:00", None]
    want = [dt.datetime(2024, 3, 5, 10), dt.datetime(2024, 3, 5, 23, 59, 59), None, None, None, None, None]
    assert _one_col(spark, values, fx.parse_visit_time) == want


def test_parse_search_time_and_day(spark):
    values = ["2024-03-05T23:59:59.999Z", "2024-03-05T10:00:00Z", "2024-03-05T10:00:00.123456Z", "unknown", None]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(fx.parse_search_time("x").alias("t")).select("t", fx.event_date("t").alias("d")).collect()
    assert rows[0].t == dt.datetime(2024, 3, 5, 23, 59, 59, 999000)
    assert rows[0].d == dt.date(2024, 3, 5)
    assert [r.t for r in rows[1:]] == [None, None, None, None]


def test_file_names(spark):
    names = ["visitor-log-00012-20240305.json", "v-00012-0240305.json", "s-00012-2024-03-05.json",
             "visitor_00012_20240305.json", "placeholder.txt", "x-1-20240305.json.tmp", "plain"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = df.select(fx.batch_stamp("n").alias("b"), fx.source_stem("n").alias("s"), fx.is_feed_file("n").alias("f")).collect()
    assert [r.b for r in rows] == ["20240305", "0240305", "05", "visitor_00012_20240305", "placeholder", "20240305", "plain"]
    assert [r.s for r in rows] == ["visitor-log-00012-20240305", "v-00012-0240305", "s-00012-2024-03-05",
                                   "visitor_00012_20240305", "placeholder", "x-1-20240305", "plain"]
    assert [r.f for r in rows] == [True, True, True, True, False, True, False]


def test_stamp_date(spark):
    got = _one_col(spark, ["20240305", "0240305", "20240230", "2024030x", None], fx.stamp_date)
    assert got == [dt.date(2024, 3, 5), None, None, None, None]
