"""Cleaning of both feeds: one typed row per raw row, none dropped.

Columns the rules do not name pass through unchanged, so extra feed fields
reach the facts.  Compose further steps with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitlake.functions import (
    MISSING_ID,
    event_date,
    normalize_id,
    parse_search_time,
    parse_visit_time,
    to_boolean,
    to_int,
)


def clean_visits(raw: DataFrame, sentinel: str = MISSING_ID) -> DataFrame:
    """Type the visits: ids, integers, flags, repaired and parsed times, the day."""
    typed = raw.withColumns(
        {
            "visitor_id": normalize_id("visitor_id", sentinel),
            "visit_start": parse_visit_time("visit_start"),
            "hits_avg": to_int("hits_avg"),
            "logged_in": to_boolean("logged_in"),
            "visits": to_int("visits"),
        }
    )
    return typed.withColumn("date", event_date("visit_start"))


def clean_searches(raw: DataFrame, sentinel: str = MISSING_ID) -> DataFrame:
    """Type the searches: ids, the search time and its day."""
    typed = raw.withColumns(
        {
            "visitor_id": normalize_id("visitor_id", sentinel),
            "date_time": parse_search_time("date_time"),
        }
    )
    return typed.withColumn("date", event_date("date_time"))
