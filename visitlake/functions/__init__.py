"""Column expressions shared by the cleaning, dimension and file jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from visitlake.functions.files import batch_stamp, is_feed_file, source_stem, stamp_date
from visitlake.functions.ids import MISSING_ID, fill_missing_id, normalize_id
from visitlake.functions.numbers import to_boolean, to_int
from visitlake.functions.times import (
    SEARCH_TIME_FORMAT,
    VISIT_TIME_FORMAT,
    event_date,
    parse_search_time,
    parse_visit_time,
    repair_year,
)

__all__ = [
    "MISSING_ID",
    "SEARCH_TIME_FORMAT",
    "VISIT_TIME_FORMAT",
    "batch_stamp",
    "event_date",
    "fill_missing_id",
    "is_feed_file",
    "normalize_id",
    "parse_search_time",
    "parse_visit_time",
    "repair_year",
    "source_stem",
    "stamp_date",
    "to_boolean",
    "to_int",
]
