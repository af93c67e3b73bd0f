"""Reports around the daily search report, on small made-up feeds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from visitlake.plans import insights

DAY = dt.datetime(2024, 3, 5, 10)


@pytest.fixture(scope="module")
def feeds(spark):
    """Made-up visits and searches, already cleaned."""

    def at(hour: int | None) -> dt.datetime | None:
        return None if hour is None else DAY.replace(hour=hour)

    visits = [("a", 8, "x", True), ("a", 8, "x", True), ("a", 12, "x", False), ("b", 9, None, None), ("c", None, "x", True)]
    searches = [("1", "a", 12, "s"), ("2", "a", 13, "s"), ("3", "b", 8, "t"), ("4", "na", 9, "s"), ("5", "", 9, "u"), ("6", "c.0", 9, "u")]
    searches += [("7", "d", 9, "u"), ("8", "na", None, None)]
    cv = spark.createDataFrame([(v, at(h), d, i, "de", None) for v, h, d, i in visits],
                               "visitor_id string, visit_start timestamp, device string, logged_in boolean, country string, region string")
    cs = spark.createDataFrame([(r, v, at(h), s) for r, v, h, s in searches],
                               "request_id string, visitor_id string, date_time timestamp, session_id string")
    return cv.withColumn("date", F.to_date("visit_start")), cs.withColumn("date", F.to_date("date_time"))


def test_a_search_belongs_to_the_visit_just_before_it(feeds):
    found = {(r["device"], r["logged_in"]): (r["visits"], r["searched"]) for r in insights.leading_visits(*feeds).collect()}
    assert found == {("x", True): (2, 0), ("x", False): (1, 1), (None, None): (1, 0)}


def test_a_session_names_its_anonymous_searches_only_if_it_has_one_visitor(feeds):
    found = insights.with_session_ids(feeds[1])
    assert found.count() == feeds[1].count()
    assert {r["request_id"]: r["found_id"] for r in found.where("anonymous").collect()} == {"4": "a", "5": None, "8": None}
    again = found.withColumn("visitor_id", F.coalesce("found_id", "visitor_id")).drop("found_id", "anonymous")
    assert insights.with_session_ids(again).where("found_id is not null").count() == 0


def test_every_unlocated_search_has_one_cause(feeds):
    found = {r["cause"]: r["searches"] for r in insights.unlocated_causes(*feeds).collect()}
    assert found == {"search time": 1, "no id": 2, "visit time": 1, "no visit": 1}


def test_a_quiet_day_raises_an_alarm(spark):
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(9)]
    rows = spark.createDataFrame([(day,) for i, day in enumerate(days) for _ in range(1 if i == 8 else 4)] + [(None,)], "date date")
    found = insights.outages({"visitors": rows, "searches": rows.limit(0)}, days[0], days[-1]).collect()
    assert len(found) == 18
    assert [(r["feed"], r["date"], r["rows"], r["expected"]) for r in found if r["alarm"]] == [("visitors", days[8], 1, 4)]


def test_visitors_of_a_period_are_counted_once(spark):
    found = insights.active_visitors(spark, data_dir("sf0.001")).collect()
    cv = insights.visits(spark, data_dir("sf0.001")).where("date is not null").select("date", "visitor_id").distinct().collect()
    assert {r["date"] for r in found} == {r["date"] for r in cv}
    for row in found:
        for name, days in (("daily", 1), ("weekly", 7), ("monthly", 30)):
            exact = len({r["visitor_id"] for r in cv if 0 <= (row["date"] - r["date"]).days < days})
            assert abs(row[name] - exact) <= 0.05 * exact


def test_late_visits_change_only_their_day(spark, scratch):
    rows = spark.createDataFrame([(dt.date(2024, 3, 1 + i % 3), str(i)) for i in range(90)], "date date, visitor_id string")
    whole, late = f"{scratch}/whole", f"{scratch}/late"
    insights.store_daily_visitors(rows, whole)
    insights.store_daily_visitors(rows.where("visitor_id < '5' or date <> date'2024-03-02'"), late)
    insights.store_daily_visitors(rows.where("date = date'2024-03-02'"), late)
    read = [{tuple(r) for r in insights.visitors_up_to(spark.read.parquet(path)).collect()} for path in (whole, late)]
    assert read[0] == read[1] and len(read[0]) == 3
