"""Where searches took place: by session, after late visits, and the stored places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlake.operators.attribution import PLACE
from visitlake.operators.clean import clean_visits
from visitlake.operators.dimensions import max_key, number_in_order
from visitlake.operators.latest import VISITOR_DAY, latest_per_group
from visitlake.plans.tables import (
    CLEAN_CTES,
    LANDING_LINES,
    LATEST_CTE,
    LATEST_ONE_CTE,
    LOCATION_KEYS,
    VISIT_RAW,
    clean_visits_sql,
    decoded_lines_sql,
    latest_select,
    read_table,
    searches,
    visits,
)
from visitlake.sources.landing import feed_files, parse_lines
from visitlake.sources.schema import CORRUPT, VISIT_FIELDS


def searches_by_session(cs: DataFrame, latest: DataFrame) -> DataFrame:
    """Searches per session, day and place; ``places`` counts the places of that session's day.

    Both sides are counted before they are joined, so a visitor with many
    searches costs one row per session.
    """
    per_session = cs.groupBy("session_id", *VISITOR_DAY).agg(F.count(F.lit(1)).alias("_searches"))
    tied = latest.groupBy(*VISITOR_DAY, *PLACE).agg(F.count(F.lit(1)).alias("_ties"))
    pairs = per_session.join(tied, list(VISITOR_DAY), "left")
    counted = pairs.groupBy("session_id", "date", *PLACE).agg(
        F.sum(F.col("_searches") * F.coalesce("_ties", F.lit(1))).cast("long").alias("count")
    )
    return counted.withColumn("places", F.count(F.lit(1)).over(Window.partitionBy("session_id", "date")))


def session_report(spark: SparkSession, tables: str) -> DataFrame:
    """Searches per session, day and attributed place.

    A session whose searches of one day have more than one place (``places``)
    shows where locating searches by the day's latest visit is doubtful.
    """
    return searches_by_session(searches(spark, tables), latest_per_group(visits(spark, tables)))


def _earlier_place(a: str, b: str) -> Column:
    """True if the place with prefix ``a`` wins a tie: smallest country, then region, NULLs last."""

    def order(prefix: str) -> Column:
        parts = [F.col(prefix + c) for c in PLACE]
        return F.struct(*[x for p in parts for x in (p.isNull(), p)])

    return order(a) < order(b)


def moved_places(before: DataFrame, late: DataFrame) -> DataFrame:
    """Visitor-days whose place changes once the visits ``late`` are added to ``before``.

    Only visitor-days with a late visit can change, so the late visits decide
    which of the earlier ones matter.  One latest visit locates a day.
    """
    old, new = latest_per_group(before, ties="one"), latest_per_group(late, ties="one")
    old = old.select(*VISITOR_DAY, F.col("visit_start").alias("_t"), *[F.col(c).alias(f"from_{c}") for c in PLACE])
    new = new.select(*VISITOR_DAY, "visit_start", *[F.col(c).alias(f"to_{c}") for c in PLACE])
    both = new.join(old, list(VISITOR_DAY), "left")
    wins = F.col("_t").isNull() | (F.col("visit_start") > F.col("_t")) | (
        (F.col("visit_start") == F.col("_t")) & _earlier_place("to_", "from_")
    )
    same = F.lit(True)
    for c in PLACE:
        same = same & F.col(f"from_{c}").eqNullSafe(F.col(f"to_{c}"))
    return both.where(wins & ~same).drop("visit_start", "_t")


def waiting_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned visits of the dropped files that the raw zone does not hold yet."""
    landed = read_table(spark, tables, VISIT_RAW).select(F.col("source_file").alias("file_name"))
    lines = feed_files(read_table(spark, tables, LANDING_LINES)).where("folder = 'visitors'")
    rows = parse_lines(lines.join(landed, "file_name", "left_anti")).withColumnRenamed("file_name", "source_file")
    return clean_visits(rows.select("source_file", *VISIT_FIELDS, CORRUPT))


def late_visit_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Searches per day that waiting visits move from one place to another.

    Adding these moves to the stored report, with one visit per tie, gives
    the report that includes the waiting visits.
    """
    moved = moved_places(visits(spark, tables), waiting_visits(spark, tables))
    per_key = searches(spark, tables).groupBy(*VISITOR_DAY).agg(F.count(F.lit(1)).alias("_searches"))
    return (
        per_key.join(moved, list(VISITOR_DAY))
        .groupBy("date", "from_country", "from_region", "to_country", "to_region")
        .agg(F.sum("_searches").cast("long").alias("searches"))
    )


def extend_places(stored: DataFrame, seen: DataFrame) -> DataFrame:
    """Stored places unchanged, plus those only in ``seen``, keyed above the highest key.

    Places are compared as written and NULL equals NULL.  New ones are keyed
    by country, then region, NULL first.
    """
    known = stored.select(*[F.col(c).alias(f"_{c}") for c in PLACE])
    match = F.col("country").eqNullSafe(F.col("_country")) & F.col("region").eqNullSafe(F.col("_region"))
    fresh = seen.select(*PLACE).distinct().join(known, match, "left_anti")
    keyed = number_in_order(fresh, list(PLACE), "locationkey", start=max_key(stored, "locationkey").scalar())
    columns = [F.col("locationkey").cast("long").alias("locationkey"), *PLACE]
    return stored.select(*columns, F.lit(False).alias("is_new")).unionByName(
        keyed.select(*columns, F.lit(True).alias("is_new"))
    )


def location_dimension_extend(spark: SparkSession, tables: str) -> DataFrame:
    """The stored location dimension with the places of visits that it lacks."""
    return extend_places(read_table(spark, tables, LOCATION_KEYS), read_table(spark, tables, VISIT_RAW))


# Reference SQL (DuckDB) of the jobs above, over tables registered under their names.

SESSION_REPORT_SQL = f"""
WITH {CLEAN_CTES}, {LATEST_CTE},
pairs AS (
  SELECT s.session_id, s.date, l.country, l.region
  FROM clean_searches s LEFT JOIN latest l ON s.visitor_id = l.visitor_id AND s.date = l.date),
counted AS (SELECT session_id, date, country, region, count(*) AS count FROM pairs GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY session_id, date) AS places FROM counted
"""

LATE_VISIT_MOVES_SQL = f"""
WITH {CLEAN_CTES}, {LATEST_ONE_CTE},
waiting AS ({decoded_lines_sql("AND folder = 'visitors' AND file_name LIKE '%.json%'")}),
more_visits AS (
  SELECT source_file, visitor_id, visit_start, country, region, hits_avg, logged_in, visits, device, _corrupt_record
  FROM visit_raw
  UNION ALL
  SELECT file_name, visitor_id, visit_start, country, region, hits_avg, logged_in, visits, device, _corrupt_record
  FROM waiting WHERE file_name NOT IN (SELECT source_file FROM visit_raw)),
later_visits AS ({clean_visits_sql('more_visits')}),
later AS ({latest_select('one', 'later_visits')})
SELECT s.date, b.country AS from_country, b.region AS from_region, a.country AS to_country, a.region AS to_region,
       count(*) AS searches
FROM clean_searches s
LEFT JOIN latest b ON s.visitor_id = b.visitor_id AND s.date = b.date
LEFT JOIN later a ON s.visitor_id = a.visitor_id AND s.date = a.date
WHERE b.country IS DISTINCT FROM a.country OR b.region IS DISTINCT FROM a.region
GROUP BY ALL
"""

LOCATION_DIMENSION_EXTEND_SQL = """
WITH fresh AS (
  SELECT DISTINCT country, region FROM visit_raw v WHERE NOT EXISTS (
    SELECT 1 FROM location_keys k
    WHERE k.country IS NOT DISTINCT FROM v.country AND k.region IS NOT DISTINCT FROM v.region))
SELECT locationkey, country, region, false AS is_new FROM location_keys
UNION ALL
SELECT (SELECT coalesce(max(locationkey), 0) FROM location_keys)
         + row_number() OVER (ORDER BY country ASC NULLS FIRST, region ASC NULLS FIRST),
       country, region, true
FROM fresh
"""
