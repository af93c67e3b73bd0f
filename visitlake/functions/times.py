"""Timestamp parsing for both feeds.

Times are wall-clock texts with no zone.  They are parsed in the session
time zone, which the jobs pin to UTC, so the calendar day is the one written
in the text.  The trailing ``Z`` of search times is a literal letter, not an
offset.  ``try_to_timestamp`` gives NULL for text that does not fit, so a
feed with ANSI mode on does not fail on one bad value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlake.functions._col import ColumnLike, as_col

# Pattern of the visit feed's visit_start after the year repair.
VISIT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Pattern of the search feed's date_time: exactly three fraction digits.
SEARCH_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def repair_year(c: ColumnLike) -> Column:
    """Put ``20`` in front when the text before the first ``-`` is two characters.

    The text before the first ``-`` is the whole text when there is none.
    Two-digit years therefore always mean 20xx: ``99`` becomes 2099.
    """
    t = as_col(c)
    return F.when(F.length(F.substring_index(t, "-", 1)) == 2, F.concat(F.lit("20"), t)).otherwise(t)


def parse_visit_time(c: ColumnLike) -> Column:
    """Visit start text to a timestamp, after the year repair; NULL if invalid."""
    return F.try_to_timestamp(repair_year(c), F.lit(VISIT_TIME_FORMAT))


def parse_search_time(c: ColumnLike) -> Column:
    """Search time text to a timestamp; other fraction lengths give NULL."""
    return F.try_to_timestamp(as_col(c), F.lit(SEARCH_TIME_FORMAT))


def event_date(ts: ColumnLike) -> Column:
    """Calendar day of a timestamp in the session zone; NULL stays NULL."""
    return F.to_date(as_col(ts))
