"""Ingestion scenarios on drop folders written by the test.

The JSON lines below are made up for the test; some are cut off or junk on
purpose, and ids change JSON type between files.
"""

from __future__ import annotations

import datetime as dt
import os
from visitlake.plans.files import landing_schema_drift
from visitlake.sources.landing import parse_lines

V1 = [
    '{"visitor_id":12,"visit_start":"2024-03-05 10:00:00","country":"esp","region":"co","hits_avg":3,"logged_in":true,"visits":1}',
    "",
    '{"visitor_id":"12","visit_start":"2024-03-05 11:00:00","country":"fra","region":"idf"',
    '{"visitor_id":"13","visit_start":"24-03-05 12:00:00","country":"ita","region":"rm","hits_avg":"2.5","logged_in":"no","visits":"1"}',
]
V2 = ['{"visitor_id":"12","visit_start":"2024-03-06 09:00:00","country":"deu","region":"be","device":"mobile"}']
S1 = [
    '{"request_id":"a","visitor_id":12,"date_time":"2024-03-05T09:00:00.000Z","query":"x","page":1}',
    '{"request_id":"b","visitor_id":"13 ","date_time":"2024-03-05T13:00:00.000Z","query":" Y ","page":"2"}',
    "drop input files here",
]


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("".join(f"{line}\n" for line in lines))


def make_drop(root):
    write(f"{root}/visitors", "visitor-log-00001-20240305.json", V1)
    write(f"{root}/visitors", "v-2-2024-03-06.json.tmp", V2)
    write(f"{root}/visitors", "placeholder.txt", ["drop input files here"])
    write(f"{root}/visitors", "visitor-log-00002-20240306.json", [])
    write(f"{root}/searches", "s-1-0240305.json", S1)


def test_only_one_complete_object_is_a_row_and_values_stay_as_written(spark):
    # Made-up lines: exact numbers, a repeated key, and lines that are no single object.
    good = {
        '{"visitor_id":12345678901.0,"hits_avg":1.50}': ("12345678901.0", "1.50"),
        '{"visitor_id":"a \\"7.0\\" b","hits_avg":-1.0E+5}': ('a "7.0" b', "-1.0E+5"),
        '{"visitor_id":1,"visitor_id":2}': ("1", None),
    }
    bad = ["{..} junk", '{"visits":1} junk', '{"visits":1}{"visits":2}', '{"visits":1},{"visits":2}', '[{"visits":1}]',
           '{"visits":1}]junk', '{"visits":1}}junk', '{"visits":1}]}junk', '{"visits":01}', "12", "null", "  "]
    rows = parse_lines(spark.createDataFrame([(line, line) for line in [*good, *bad]], "text string, line string")).collect()
    assert {r.text: (r.visitor_id, r.hits_avg) for r in rows if r._corrupt_record is None} == good
    assert sorted(r._corrupt_record for r in rows if r._corrupt_record is not None) == sorted(bad)


def test_schema_drift_reads_single_objects_only(spark, scratch):
    # Made-up lines: a repeated key counts once, and text after an object spoils the line.
    lines = ['{"a":1,"a":"x","b":null}', '{"a":"1.0"}', '{"a":1} junk', '{"a":1}{"a":2}', '[{"a":1}]', "null"]
    rows = [("visitors", "v-1.json", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "folder string, file_name string, line_no int, line string").write.parquet(f"{scratch}/landing_lines.parquet")
    found = {(r.field, r.kind, r.lines) for r in landing_schema_drift(spark, scratch).collect()}
    assert found == {("a", "number", 1), ("a", "string", 1), ("b", "null", 1), ("b", "absent", 1)}
