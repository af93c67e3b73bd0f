"""A small hand-made pair of feeds that exercises every attribution rule.

The rows below are made up for the test: seven visits and seven searches
covering late same-day visits, ties, missing ids, visits on the day before
and unparseable times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from visitlake.operators.attribution import daily_report
from visitlake.operators.clean import clean_searches, clean_visits
from visitlake.plans.reports import report_by_surrogate_keys
from visitlake.plans.star import build_star
from visitlake.sources.landing import parse_lines
from visitlake.sources.schema import CORRUPT, SEARCH_FIELDS, VISIT_FIELDS

VISIT_LINES = [
    '{"visitor_id":1,"visit_start":"2021-03-05 08:00:00","country":"esp","region":"co","hits_avg":3,"logged_in":1,"visits":2}',
    '{"visitor_id":" 1 ","visit_start":"21-03-05 20:00:00","country":"fra","region":"idf","hits_avg":"3.7","logged_in":0,"visits":"3"}',
    '{"visitor_id":2,"visit_start":"2021-03-05 09:00:00","country":"deu","region":"be","hits_avg":"x","logged_in":true,"visits":1}',
    '{"visitor_id":2,"visit_start":"2021-03-05 09:00:00","country":"deu","region":"by","hits_avg":null,"logged_in":"2","visits":1}',
    '{"visitor_id":null,"visit_start":"2021-03-05 12:00:00","country":"ita","region":"rm","hits_avg":1,"logged_in":"no","visits":1}',
    '{"visitor_id":3,"visit_start":"2021-04-11 23:50:00","country":"esp","region":"co","hits_avg":2.9,"logged_in":false,"visits":1}',
    '{"visitor_id":4,"visit_start":"unknown","country":"prt","region":"li","hits_avg":5,"logged_in":null,"visits":1}',
]
SEARCH_LINES = [
    '{"visitor_id":1,"date_time":"2021-03-05T09:00:00.000Z"}',
    '{"visitor_id":"1 ","date_time":"2021-03-05T21:00:00.500Z"}',
    '{"visitor_id":2,"date_time":"2021-03-05T10:00:00.000Z"}',
    '{"visitor_id":null,"date_time":"2021-03-05T13:00:00.000Z"}',
    '{"visitor_id":3,"date_time":"2021-04-12T00:10:00.000Z"}',
    '{"visitor_id":9,"date_time":"2021-03-05T11:00:00.000Z"}',
    '{"visitor_id":4,"date_time":"unknown"}',
]
D1, D2 = dt.date(2021, 3, 5), dt.date(2021, 4, 12)
EXPECTED = {
    (D1, "fra", "idf", 2),
    (D1, "deu", "be", 1),
    (D1, "deu", "by", 1),
    (D1, "ita", "rm", 1),
    (D1, None, None, 1),
    (D2, None, None, 1),
    (None, None, None, 1),
}


def feeds(spark):
    def raw(lines, name, fields):
        df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no int, line string")
        return parse_lines(df, fields=fields).orderBy("line_no").select(F.lit(name).alias("source_file"), *fields, CORRUPT)

    v = raw(VISIT_LINES, "visitor-part-01-20210305.json", VISIT_FIELDS)
    s = raw(SEARCH_LINES, "search-part-01-20210305.json", SEARCH_FIELDS)
    return v, s


def test_report_natural_keys(spark):
    v, s = feeds(spark)
    got = {tuple(r) for r in daily_report(clean_visits(v), clean_searches(s)).collect()}
    assert got == EXPECTED


def test_report_one_tie(spark):
    v, s = feeds(spark)
    got = {tuple(r) for r in daily_report(clean_visits(v), clean_searches(s), ties="one").collect()}
    assert got == EXPECTED - {(D1, "deu", "by", 1)}
    assert sum(r[3] for r in got) == len(SEARCH_LINES)


def test_report_surrogate_keys_equal(spark):
    v, s = feeds(spark)
    star = build_star(clean_visits(v), clean_searches(s))
    got = {tuple(r) for r in report_by_surrogate_keys(star.visit_fact, star.search_fact).collect()}
    assert got == EXPECTED


def test_cleaned_values(spark):
    v, _ = feeds(spark)
    rows = clean_visits(v).orderBy(F.monotonically_increasing_id()).collect()
    assert [r.hits_avg for r in rows] == [3, 3, None, None, 1, 2, 5]
    assert [r.logged_in for r in rows] == [True, False, True, None, False, False, None]


def test_keys(spark):
    v, s = feeds(spark)
    star = build_star(clean_visits(v), clean_searches(s))
    assert dict(star.visitors.collect()) == {"1": 1, "2": 2, "3": 3, "4": 4, "na": 5, "9": 6}
    assert dict(star.dates.collect()) == {D1: 1, dt.date(2021, 4, 11): 2, D2: 3}
    assert star.visit_fact.count() == 7 and star.search_fact.count() == 7
    assert star.search_fact.where(F.col("datekey").isNull()).count() == 1
