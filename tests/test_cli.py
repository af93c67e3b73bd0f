"""The command line runs the whole job on a drop folder written by the test.

The two JSON lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from test_ingest import write

from visitlake.__main__ import main
from visitlake.sources.sinks import read_report_csv


def test_run_mode_writes_report(spark, scratch):
    write(f"{scratch}/drop/visitors", "v-1-20240305.json",
          ['{"visitor_id":"7","visit_start":"2024-03-05 08:00:00","country":"esp","region":"co"}'])
    write(f"{scratch}/drop/searches", "s-1-20240305.json",
          ['{"request_id":"a","visitor_id":" 7","date_time":"2024-03-05T09:00:00.000Z"}'])
    main(["run", "--drop", f"{scratch}/drop", "--lake", f"{scratch}/lake", "--archive", f"{scratch}/archive"])
    got = {tuple(r) for r in read_report_csv(spark, f"{scratch}/lake/warehouse/report").collect()}
    assert got == {(dt.date(2024, 3, 5), "esp", "co", 1)}
