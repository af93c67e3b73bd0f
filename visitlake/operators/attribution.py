"""Locating searches by the visitor's latest visit of the same day.

A search takes the place of every latest visit of its visitor on its day,
even one later that day; a visit on another day never matches, and a search
without a match keeps NULL country and region.  Tied latest visits therefore
count a search more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.operators.latest import VISITOR_DAY, latest_per_group

PLACE = ("country", "region")
REPORT_COLUMNS = ("date", "country", "region", "count")


def attribute_searches(
    searches: DataFrame,
    latest: DataFrame,
    keys: tuple[str, ...] = VISITOR_DAY,
    place: tuple[str, ...] = PLACE,
) -> DataFrame:
    """One row per (search, matching latest visit); unmatched searches once."""
    return searches.join(latest.select(*keys, *place), list(keys), "left")


def searches_by_location(
    searches: DataFrame,
    latest: DataFrame,
    keys: tuple[str, ...] = VISITOR_DAY,
    day: str = "date",
    place: tuple[str, ...] = PLACE,
) -> DataFrame:
    """Count searches per day and place; NULL is a group value.

    Equal to joining every search with its latest visits and counting, but
    both sides are first reduced to one row per key (and place), so a visitor
    with a large share of searches costs one row per task, not a skewed join.
    ``day`` is the search column that names the report day.
    """
    carry = [] if day in keys else [day]
    per_key = searches.groupBy(*keys, *carry).agg(F.count(F.lit(1)).alias("_searches"))
    places = latest.groupBy(*keys, *place).agg(F.count(F.lit(1)).alias("_ties"))
    pairs = per_key.join(places, list(keys), "left")
    weighted = pairs.withColumn("_n", F.col("_searches") * F.coalesce(F.col("_ties"), F.lit(1)))
    return weighted.groupBy(F.col(day).alias("date"), *place).agg(F.sum("_n").cast("long").alias("count"))


def daily_report(visits: DataFrame, searches: DataFrame, ties: str = "all") -> DataFrame:
    """The daily search report over cleaned visits and searches, on (visitor_id, date)."""
    latest = latest_per_group(visits, ties=ties)
    return searches_by_location(searches, latest).select(*REPORT_COLUMNS)
