"""Star schema: visitor and period dimensions, keyed facts, reconciliation.

The visitor dimension grows with the data, so it is numbered range by range
and, once large, shuffle-joined onto the facts.  The period dimension holds
one row per calendar day.  Both are stored (or checkpointed) before the join,
so Spark knows their sizes and chooses the join by them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.operators.dimensions import attach_key, build_dimension, extend_dimension, max_key, number_in_order
from visitlake.operators.quality import assert_reconciled, reconcile
from visitlake.plans.tables import (
    CLEAN_CTES,
    DATE_KEYS,
    SEARCH_RAW,
    VISIT_RAW,
    VISITOR_KEYS,
    read_table,
    searches,
    visits,
)
from visitlake.operators.clean import clean_searches, clean_visits
from visitlake.session import work_dir
from visitlake.sources.schema import MORE
from visitlake.sources.sinks import write_range_layout, write_table

# Files of the stored visitor dimension, each one contiguous key range.
DIMENSION_FILES = 20


@dataclass
class StarSchema:
    """Dimensions and keyed facts of one build."""

    visitors: DataFrame
    dates: DataFrame
    visit_fact: DataFrame
    search_fact: DataFrame


def visitor_dimension_of(cv: DataFrame, cs: DataFrame) -> DataFrame:
    """Visit ids keyed 1.. in binary order, then ids seen only in searches."""
    return build_dimension(cv.select("visitor_id"), cs.select("visitor_id"), "visitor_id", "visitorkey")


def period_dimension_of(cv: DataFrame, cs: DataFrame) -> DataFrame:
    """Visit days keyed 1.. ascending, then days seen only in searches; no NULL member."""
    return build_dimension(cv.select("date"), cs.select("date"), "date", "datekey", drop_null=True, ranges=1)


def key_fact(clean: DataFrame, visitors: DataFrame, dates: DataFrame) -> DataFrame:
    """A cleaned feed with ``visitorkey`` and ``datekey`` appended, rows unchanged."""
    keyed = attach_key(clean, visitors, "visitor_id", "visitorkey")
    keyed = attach_key(keyed, dates, "date", "datekey")
    return keyed.select(*clean.columns, "visitorkey", "datekey")


def build_star(cv: DataFrame, cs: DataFrame, out_dir: str | None = None) -> StarSchema:
    """Dimensions and facts of two cleaned feeds, stored under ``out_dir`` if given.

    When stored, the visitor dimension is laid out in key ranges; what is
    returned reads the stored tables.  Facts are stored unpartitioned: the
    day-partitioned copy of the cleaned feeds is the curated zone's job.
    """
    spark = cv.sparkSession
    visitors = visitor_dimension_of(cv, cs)
    dates = period_dimension_of(cv, cs)
    if out_dir is None:
        dates = dates.checkpoint()
        return StarSchema(visitors, dates, key_fact(cv, visitors, dates), key_fact(cs, visitors, dates))
    write_range_layout(visitors, f"{out_dir}/visitor_dimension", "visitorkey", DIMENSION_FILES)
    write_table(dates, f"{out_dir}/period_dimension")
    visitors = spark.read.parquet(f"{out_dir}/visitor_dimension")
    dates = spark.read.parquet(f"{out_dir}/period_dimension")
    for name, clean in (("visit_fact", cv), ("search_fact", cs)):
        write_table(key_fact(clean, visitors, dates), f"{out_dir}/{name}")
    vf = spark.read.parquet(f"{out_dir}/visit_fact").select(*cv.columns, "visitorkey", "datekey")
    sf = spark.read.parquet(f"{out_dir}/search_fact").select(*cs.columns, "visitorkey", "datekey")
    return StarSchema(visitors, dates, vf, sf)


def unlisted_values(star: StarSchema) -> DataFrame:
    """Values of the fields that no feed lists, with the number of fact rows that hold each."""
    parts = []
    for feed, fact in (("visitors", star.visit_fact), ("searches", star.search_fact)):
        parts.append(fact.select(F.lit(feed).alias("feed"), "source_file", "visitor_id", F.explode(MORE).alias("field", "value")))
    both = parts[0].unionByName(parts[1])
    return both.groupBy(*both.columns).agg(F.count(F.lit(1)).alias("rows"))


def star_counts(visit_raw: DataFrame, search_raw: DataFrame, star: StarSchema) -> DataFrame:
    """Raw and fact row counts per feed with ``ok`` when they agree."""
    v = reconcile("visitors", raw=visit_raw, fact=star.visit_fact)
    s = reconcile("searches", raw=search_raw, fact=star.search_fact)
    return v.unionByName(s)


def dense_visitor_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct visit ids keyed 1..n in binary order."""
    ids = visits(spark, tables).select("visitor_id").distinct()
    return number_in_order(ids, ["visitor_id"], "visitorkey")


def visitor_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """The visitor dimension over both cleaned feeds."""
    return visitor_dimension_of(visits(spark, tables), searches(spark, tables))


def period_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """The period dimension over both cleaned feeds."""
    return period_dimension_of(visits(spark, tables), searches(spark, tables))


def extend_visitor_keys(spark: SparkSession, tables: str) -> DataFrame:
    """The stored visitor dimension plus ids that arrived since, keyed above its maximum."""
    cv, cs = visits(spark, tables), searches(spark, tables)
    existing = read_table(spark, tables, VISITOR_KEYS)
    return extend_dimension(existing, cv.select("visitor_id"), cs.select("visitor_id"), "visitor_id", "visitorkey")


def extend_date_keys(spark: SparkSession, tables: str) -> DataFrame:
    """The stored period dimension plus new days, keyed above its maximum."""
    cv, cs = visits(spark, tables), searches(spark, tables)
    existing = read_table(spark, tables, DATE_KEYS)
    return extend_dimension(existing, cv.select("date"), cs.select("date"), "date", "datekey", drop_null=True, ranges=1)


def search_only_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Ids that search but never visit, with their search counts."""
    per_id = searches(spark, tables).groupBy("visitor_id").agg(F.count(F.lit(1)).alias("searches"))
    visited = visits(spark, tables).select("visitor_id")
    return per_id.join(visited, "visitor_id", "left_anti")


def search_only_days(spark: SparkSession, tables: str) -> DataFrame:
    """Days with searches but no visit, with their search counts."""
    per_day = searches(spark, tables).where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("searches"))
    visited = visits(spark, tables).select("date")
    return per_day.join(visited, "date", "left_anti")


def visit_fact(spark: SparkSession, tables: str) -> DataFrame:
    """Every cleaned visit with its visitor and date keys."""
    cv, cs = visits(spark, tables), searches(spark, tables)
    return build_star(cv, cs).visit_fact


def search_fact(spark: SparkSession, tables: str) -> DataFrame:
    """Every cleaned search with its visitor and date keys."""
    cv, cs = visits(spark, tables), searches(spark, tables)
    return build_star(cv, cs).search_fact


def location_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Observed (country, region) pairs, texts as written, keyed in binary order."""
    raw = read_table(spark, tables, VISIT_RAW)
    pairs = raw.groupBy("country", "region").agg(F.count(F.lit(1)).alias("visits"))
    keyed = number_in_order(pairs, ["country", "region"], "locationkey")
    return keyed.select("country", "region", "locationkey", "visits")


def dimension_range_layout(spark: SparkSession, tables: str) -> DataFrame:
    """Store the visitor dimension in at most 20 key-range files and read it back."""
    path = work_dir(spark, "visitor_dimension")
    write_range_layout(visitor_dimension(spark, tables), path, "visitorkey", DIMENSION_FILES)
    return spark.read.parquet(path).select("visitor_id", "visitorkey")


def max_dimension_key(spark: SparkSession, tables: str) -> DataFrame:
    """Highest key of each stored dimension, 0 when empty."""
    v = max_key(read_table(spark, tables, VISITOR_KEYS), "visitorkey").select(F.lit("visitor").alias("dimension"), "max_key")
    d = max_key(read_table(spark, tables, DATE_KEYS), "datekey").select(F.lit("date").alias("dimension"), "max_key")
    return v.unionByName(d)


def build_star_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Build and store dimensions and facts, and stop unless facts keep their row counts."""
    visit_raw, search_raw = read_table(spark, tables, VISIT_RAW), read_table(spark, tables, SEARCH_RAW)
    star = build_star(clean_visits(visit_raw), clean_searches(search_raw), work_dir(spark, "star"))
    checked = assert_reconciled(star_counts(visit_raw, search_raw, star))
    return checked.select("feed", "raw_rows", "fact_rows", "ok")


def reconcile_fact_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Raw, clean and fact counts per feed; the run stops when they differ."""
    visit_raw, search_raw = read_table(spark, tables, VISIT_RAW), read_table(spark, tables, SEARCH_RAW)
    cv, cs = clean_visits(visit_raw), clean_searches(search_raw)
    star = build_star(cv, cs)
    v = reconcile("visitors", raw=visit_raw, clean=cv, fact=star.visit_fact)
    s = reconcile("searches", raw=search_raw, clean=cs, fact=star.search_fact)
    return assert_reconciled(v.unionByName(s))


# Reference SQL (DuckDB) of the jobs above, over tables registered under their names.

_MEMBERS = """
visitor_members AS (
  SELECT visitor_id, min(t) AS t FROM (
    SELECT visitor_id, 0 AS t FROM clean_visits UNION ALL SELECT visitor_id, 1 FROM clean_searches)
  GROUP BY visitor_id),
date_members AS (
  SELECT date, min(t) AS t FROM (
    SELECT date, 0 AS t FROM clean_visits UNION ALL SELECT date, 1 FROM clean_searches)
  WHERE date IS NOT NULL GROUP BY date),
visitor_dim AS (
  SELECT visitor_id, row_number() OVER (ORDER BY t, visitor_id) AS visitorkey FROM visitor_members),
date_dim AS (
  SELECT date, row_number() OVER (ORDER BY t, date) AS datekey FROM date_members)"""

# Star-schema CTEs: cleaned feeds, both dimensions and both keyed facts.
STAR_CTES = f"""{CLEAN_CTES}, {_MEMBERS},
visit_fact AS (
  SELECT v.*, k.visitorkey, d.datekey FROM clean_visits v
  LEFT JOIN visitor_dim k USING (visitor_id) LEFT JOIN date_dim d ON v.date = d.date),
search_fact AS (
  SELECT s.*, k.visitorkey, d.datekey FROM clean_searches s
  LEFT JOIN visitor_dim k USING (visitor_id) LEFT JOIN date_dim d ON s.date = d.date)"""

DENSE_VISITOR_KEYS_SQL = f"""
WITH {CLEAN_CTES}
SELECT visitor_id, row_number() OVER (ORDER BY visitor_id) AS visitorkey
FROM (SELECT DISTINCT visitor_id FROM clean_visits)
"""

VISITOR_DIMENSION_SQL = f"WITH {CLEAN_CTES}, {_MEMBERS} SELECT visitor_id, visitorkey FROM visitor_dim"

PERIOD_DIMENSION_SQL = f"WITH {CLEAN_CTES}, {_MEMBERS} SELECT date, datekey FROM date_dim"

EXTEND_VISITOR_KEYS_SQL = f"""
WITH {CLEAN_CTES}, {_MEMBERS},
candidates AS (SELECT * FROM visitor_members m WHERE NOT EXISTS (
  SELECT 1 FROM visitor_keys k WHERE k.visitor_id = m.visitor_id))
SELECT visitor_id, CAST(visitorkey AS BIGINT) AS visitorkey, false AS is_new FROM visitor_keys
UNION ALL
SELECT visitor_id,
       (SELECT coalesce(max(visitorkey), 0) FROM visitor_keys) + row_number() OVER (ORDER BY t, visitor_id),
       true
FROM candidates
"""

EXTEND_DATE_KEYS_SQL = f"""
WITH {CLEAN_CTES}, {_MEMBERS},
candidates AS (SELECT * FROM date_members m WHERE NOT EXISTS (
  SELECT 1 FROM date_keys k WHERE k.date = m.date))
SELECT date, CAST(datekey AS BIGINT) AS datekey, false AS is_new FROM date_keys
UNION ALL
SELECT date, (SELECT coalesce(max(datekey), 0) FROM date_keys) + row_number() OVER (ORDER BY t, date), true
FROM candidates
"""

SEARCH_ONLY_VISITORS_SQL = f"""
WITH {CLEAN_CTES}
SELECT visitor_id, count(*) AS searches FROM clean_searches s
WHERE NOT EXISTS (SELECT 1 FROM clean_visits v WHERE v.visitor_id = s.visitor_id)
GROUP BY visitor_id
"""

SEARCH_ONLY_DAYS_SQL = f"""
WITH {CLEAN_CTES}
SELECT date, count(*) AS searches FROM clean_searches s
WHERE date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_visits v WHERE v.date = s.date)
GROUP BY date
"""

VISIT_FACT_SQL = f"WITH {STAR_CTES} SELECT * FROM visit_fact"

SEARCH_FACT_SQL = f"WITH {STAR_CTES} SELECT * FROM search_fact"

LOCATION_DIMENSION_SQL = """
SELECT country, region,
       row_number() OVER (ORDER BY country ASC NULLS FIRST, region ASC NULLS FIRST) AS locationkey, visits
FROM (SELECT country, region, count(*) AS visits FROM visit_raw GROUP BY country, region)
"""

DIMENSION_RANGE_LAYOUT_SQL = VISITOR_DIMENSION_SQL

MAX_DIMENSION_KEY_SQL = """
SELECT 'visitor' AS dimension, CAST(coalesce(max(visitorkey), 0) AS BIGINT) AS max_key FROM visitor_keys
UNION ALL
SELECT 'date', CAST(coalesce(max(datekey), 0) AS BIGINT) FROM date_keys
"""

BUILD_STAR_SCHEMA_SQL = f"""
WITH {STAR_CTES}
SELECT 'visitors' AS feed, (SELECT count(*) FROM visit_raw) AS raw_rows, (SELECT count(*) FROM visit_fact) AS fact_rows,
       (SELECT count(*) FROM visit_raw) = (SELECT count(*) FROM visit_fact) AS ok
UNION ALL
SELECT 'searches', (SELECT count(*) FROM search_raw), (SELECT count(*) FROM search_fact),
       (SELECT count(*) FROM search_raw) = (SELECT count(*) FROM search_fact)
"""

RECONCILE_FACT_COUNTS_SQL = f"""
WITH {STAR_CTES},
c AS (
  SELECT 'visitors' AS feed, (SELECT count(*) FROM visit_raw) AS raw_rows, (SELECT count(*) FROM clean_visits) AS clean_rows,
         (SELECT count(*) FROM visit_fact) AS fact_rows
  UNION ALL
  SELECT 'searches', (SELECT count(*) FROM search_raw), (SELECT count(*) FROM clean_searches), (SELECT count(*) FROM search_fact))
SELECT feed, raw_rows, clean_rows, fact_rows, raw_rows = clean_rows AND clean_rows = fact_rows AS ok FROM c
"""
