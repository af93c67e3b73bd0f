"""Cleaning jobs: the typed feeds and per-rule views of how raw text is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake import functions as fx
from visitlake.operators.quality import failed_values
from visitlake.plans.tables import (
    CLEAN_CTES,
    SEARCH_RAW,
    VISIT_RAW,
    _bool_sql,
    _int_sql,
    _search_time_sql,
    _visit_time_sql,
    clean_searches_sql,
    clean_visits_sql,
    read_table,
    searches,
    visits,
)
from visitlake.session import work_dir
from visitlake.sources.sinks import write_by_date


def clean_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw visit, typed: ids, integers, flags, repaired times, the day."""
    return visits(spark, tables)


def clean_searches(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw search, typed: ids, the search time and its day."""
    return searches(spark, tables)


def fill_missing_visitor_id(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of both feeds with a missing visitor id replaced by the placeholder."""
    out = []
    for feed, name in (("visitors", VISIT_RAW), ("searches", SEARCH_RAW)):
        raw = read_table(spark, tables, name)
        out.append(
            raw.select(
                F.lit(feed).alias("feed"),
                "source_file",
                fx.fill_missing_id("visitor_id").alias("visitor_id"),
                F.col("visitor_id").isNull().alias("missing"),
            )
        )
    return out[0].unionByName(out[1])


def normalize_visitor_id(spark: SparkSession, tables: str) -> DataFrame:
    """Join form of every visitor id with the rows and raw spellings behind it.

    Rows are first counted per raw spelling (partial aggregation absorbs hot
    ids), then spellings are counted per join form; NULL is one spelling.
    """
    v = read_table(spark, tables, VISIT_RAW).select(F.col("visitor_id").alias("raw"), F.lit(1).alias("v"), F.lit(0).alias("s"))
    s = read_table(spark, tables, SEARCH_RAW).select(F.col("visitor_id").alias("raw"), F.lit(0).alias("v"), F.lit(1).alias("s"))
    both = v.unionByName(s).withColumn("visitor_id", fx.normalize_id("raw"))
    spellings = both.groupBy("visitor_id", "raw").agg(F.sum("v").alias("v"), F.sum("s").alias("s"))
    return spellings.groupBy("visitor_id").agg(
        F.sum("v").cast("long").alias("visit_rows"),
        F.sum("s").cast("long").alias("search_rows"),
        F.count(F.lit(1)).alias("forms"),
    )


def parse_int_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct text of hits_avg and visits with its integer and row count."""
    raw = read_table(spark, tables, VISIT_RAW)
    pairs = raw.select(F.expr("stack(2, 'hits_avg', hits_avg, 'visits', visits) as (field, raw)"))
    counted = pairs.groupBy("field", "raw").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("field", "raw", fx.to_int("raw").alias("value"), "rows")


def parse_logged_in(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct logged_in text with its flag and row count."""
    raw = read_table(spark, tables, VISIT_RAW)
    counted = raw.groupBy(F.col("logged_in").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("raw", fx.to_boolean("raw").alias("value"), "rows")


def repair_two_digit_year(spark: SparkSession, tables: str) -> DataFrame:
    """Visit start texts before and after the two-digit-year repair."""
    raw = read_table(spark, tables, VISIT_RAW).where(F.col("visit_start").isNotNull())
    return raw.select("source_file", F.col("visit_start").alias("raw"), fx.repair_year("visit_start").alias("repaired"))


def parse_visit_time(spark: SparkSession, tables: str) -> DataFrame:
    """Visit start texts with their parsed time and day."""
    raw = read_table(spark, tables, VISIT_RAW)
    parsed = raw.select("source_file", F.col("visit_start").alias("raw"), fx.parse_visit_time("visit_start").alias("visit_start"))
    return parsed.withColumn("date", fx.event_date("visit_start"))


def parse_search_time(spark: SparkSession, tables: str) -> DataFrame:
    """Search time texts with their parsed time and day; ``Z`` is a literal."""
    raw = read_table(spark, tables, SEARCH_RAW)
    parsed = raw.select("source_file", F.col("date_time").alias("raw"), fx.parse_search_time("date_time").alias("date_time"))
    return parsed.withColumn("date", fx.event_date("date_time"))


def unparseable_values_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed field: raw values present and those that fail to clean."""
    v = failed_values(
        read_table(spark, tables, VISIT_RAW),
        {
            "hits_avg": fx.to_int("hits_avg"),
            "visits": fx.to_int("visits"),
            "logged_in": fx.to_boolean("logged_in"),
            "visit_start": fx.parse_visit_time("visit_start"),
        },
        "visitors",
    )
    s = failed_values(read_table(spark, tables, SEARCH_RAW), {"date_time": fx.parse_search_time("date_time")}, "searches")
    return v.unionByName(s)


def write_curated(spark: SparkSession, tables: str, root: str) -> None:
    """Store both cleaned feeds partitioned by day under ``root``, replacing only their days."""
    write_by_date(visits(spark, tables), f"{root}/visitors")
    write_by_date(searches(spark, tables), f"{root}/searches")


def curated_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows per feed and day of a curated zone, NULL day included."""
    out = []
    for feed in ("visitors", "searches"):
        stored = spark.read.parquet(f"{root}/{feed}")
        out.append(stored.groupBy("date").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(feed).alias("feed"), "date", "rows"))
    return out[0].unionByName(out[1])


def curated_zone_write(spark: SparkSession, tables: str) -> DataFrame:
    """Write the curated zone for this run and count what it stores per day."""
    root = work_dir(spark, "curated")
    write_curated(spark, tables, root)
    return curated_counts(spark, root)


# Reference SQL (DuckDB) of the jobs above, over tables registered under their names.

CLEAN_VISITS_SQL = clean_visits_sql()

CLEAN_SEARCHES_SQL = clean_searches_sql()

FILL_MISSING_VISITOR_ID_SQL = """
SELECT 'visitors' AS feed, source_file, coalesce(visitor_id, 'na') AS visitor_id, visitor_id IS NULL AS missing FROM visit_raw
UNION ALL
SELECT 'searches', source_file, coalesce(visitor_id, 'na'), visitor_id IS NULL FROM search_raw
"""

NORMALIZE_VISITOR_ID_SQL = """
WITH ids AS (
  SELECT visitor_id AS raw, 1 AS v, 0 AS s FROM visit_raw
  UNION ALL SELECT visitor_id, 0, 1 FROM search_raw)
SELECT coalesce(trim(raw, ' '), 'na') AS visitor_id,
       CAST(sum(v) AS BIGINT) AS visit_rows, CAST(sum(s) AS BIGINT) AS search_rows,
       CAST(count(DISTINCT raw) + max(CASE WHEN raw IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS forms
FROM ids GROUP BY 1
"""

PARSE_INT_FIELDS_SQL = f"""
SELECT field, raw, {_int_sql('raw')} AS value, count(*) AS rows FROM (
  SELECT 'hits_avg' AS field, hits_avg AS raw FROM visit_raw
  UNION ALL SELECT 'visits', visits FROM visit_raw)
GROUP BY field, raw
"""

PARSE_LOGGED_IN_SQL = f"""
SELECT logged_in AS raw, {_bool_sql('logged_in')} AS value, count(*) AS rows FROM visit_raw GROUP BY logged_in
"""

REPAIR_TWO_DIGIT_YEAR_SQL = """
SELECT source_file, visit_start AS raw,
       CASE WHEN length(split_part(visit_start, '-', 1)) = 2 THEN '20' || visit_start ELSE visit_start END AS repaired
FROM visit_raw WHERE visit_start IS NOT NULL
"""

PARSE_VISIT_TIME_SQL = f"""
SELECT source_file, raw, visit_start, CAST(visit_start AS DATE) AS date FROM (
  SELECT source_file, visit_start AS raw, {_visit_time_sql('visit_start')} AS visit_start FROM visit_raw)
"""

PARSE_SEARCH_TIME_SQL = f"""
SELECT source_file, raw, date_time, CAST(date_time AS DATE) AS date FROM (
  SELECT source_file, date_time AS raw, {_search_time_sql('date_time')} AS date_time FROM search_raw)
"""

UNPARSEABLE_VALUES_AUDIT_SQL = f"""
SELECT 'visitors' AS feed, 'hits_avg' AS field, count(hits_avg) AS present,
       count(*) FILTER (WHERE hits_avg IS NOT NULL AND {_int_sql('hits_avg')} IS NULL) AS failed FROM visit_raw
UNION ALL
SELECT 'visitors', 'visits', count(visits),
       count(*) FILTER (WHERE visits IS NOT NULL AND {_int_sql('visits')} IS NULL) FROM visit_raw
UNION ALL
SELECT 'visitors', 'logged_in', count(logged_in),
       count(*) FILTER (WHERE logged_in IS NOT NULL AND {_bool_sql('logged_in')} IS NULL) FROM visit_raw
UNION ALL
SELECT 'visitors', 'visit_start', count(visit_start),
       count(*) FILTER (WHERE visit_start IS NOT NULL AND {_visit_time_sql('visit_start')} IS NULL) FROM visit_raw
UNION ALL
SELECT 'searches', 'date_time', count(date_time),
       count(*) FILTER (WHERE date_time IS NOT NULL AND {_search_time_sql('date_time')} IS NULL) FROM search_raw
"""

CURATED_ZONE_WRITE_SQL = f"""
WITH {CLEAN_CTES}
SELECT 'visitors' AS feed, date, count(*) AS rows FROM clean_visits GROUP BY date
UNION ALL
SELECT 'searches', date, count(*) FROM clean_searches GROUP BY date
"""
