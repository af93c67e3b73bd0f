"""The report of a few days reads no other day; rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from visitlake.plans.reports import report_of_stored_days
from visitlake.sources.sinks import write_by_date

DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3)]


def test_only_the_asked_days_are_opened(spark, scratch):
    noon = dt.time(12)
    visits = [("a", dt.datetime.combine(d, noon), f"c{k}", "r", d) for k, d in enumerate(DAYS)]
    searches = [("a", d) for d in [*DAYS, DAYS[1]]] + [("b", DAYS[1]), ("b", None)]
    write_by_date(spark.createDataFrame(visits, "visitor_id string, visit_start timestamp, country string, region string, date date"), f"{scratch}/visitors")
    write_by_date(spark.createDataFrame(searches, "visitor_id string, date date"), f"{scratch}/searches")
    # The rows of the other days are spoilt on purpose: reading them would fail.  Footers stay, as Spark takes the schema from any.
    spoilt = [f for f in Path(scratch).rglob("*.parquet") if "date=2024-03-02" not in str(f)]
    assert len(spoilt) == 5
    for file in spoilt:
        data = file.read_bytes()
        footer = int.from_bytes(data[-8:-4], "little") + 8
        file.write_bytes(bytes(len(data) - footer) + data[-footer:])
        file.with_name(f".{file.name}.crc").unlink()
    report = report_of_stored_days(spark, scratch, [DAYS[1]])
    assert sorted(map(tuple, report.collect()), key=str) == [(DAYS[1], "c1", "r", 2), (DAYS[1], None, None, 1)]
    with pytest.raises(Exception, match="(?i)parquet|read"):
        report_of_stored_days(spark, scratch, DAYS[:2]).collect()
