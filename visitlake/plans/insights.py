"""Reports that explain the daily search report: who searched, for what, and what is missing."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlake.functions import MISSING_ID
from visitlake.operators.attribution import PLACE
from visitlake.operators.latest import VISITOR_DAY, latest_per_group
from visitlake.plans.reports import report_by_surrogate_keys
from visitlake.plans.star import build_star
from visitlake.plans.tables import (
    CLEAN_CTES,
    LANDING_LINES,
    LATEST_ONE_CTE,
    VISITOR_KEYS,
    all_raw,
    decoded_lines_sql,
    read_table,
    searches,
    visits,
)
from visitlake.session import work_dir
from visitlake.sources.erasure import of_visitors
from visitlake.sources.landing import parse_lines
from visitlake.sources.schema import CORRUPT, LINE_FIELDS
from visitlake.sources.sinks import write_report_csv, write_table

log = logging.getLogger(__name__)

#: Days before a day that tell how many rows a feed usually delivers.
USUAL_DAYS = 7
#: Precision of the stored visitor summaries: 2**14 registers, an error of about 1 %.
SKETCH_BITS = 14


def bare_id(c: str = "visitor_id") -> Column:
    """The id without blanks and tabs around it and without a final ``.0``."""
    return F.regexp_replace(F.trim(F.col(c), F.lit(" \t")), r"\.0\z", "")


def outages(feeds: dict[str, DataFrame], first: dt.date, last: dt.date) -> DataFrame:
    """Rows of each feed and day, the median of the seven days before, and whether the day has less than half of it."""
    days = F.sequence(F.lit(first - dt.timedelta(days=USUAL_DAYS)), F.lit(last))
    names = F.explode(F.array(*[F.lit(feed) for feed in feeds]))
    spark = next(iter(feeds.values())).sparkSession
    calendar = spark.range(1).select(names.alias("feed")).select("feed", F.explode(days).alias("date"))
    counts = [rows.groupBy("date").agg(F.count("*").alias("_rows")).withColumn("feed", F.lit(feed)) for feed, rows in feeds.items()]
    found = counts[0]
    for more in counts[1:]:
        found = found.unionByName(more)
    daily = calendar.join(found, ["feed", "date"], "left").select("feed", "date", F.coalesce("_rows", F.lit(0)).alias("rows"))
    before = Window.partitionBy("feed").orderBy("date").rowsBetween(-USUAL_DAYS, -1)
    middle = F.get(F.array_sort(F.collect_list("rows").over(before)), F.lit(USUAL_DAYS // 2))
    judged = daily.withColumn("expected", middle)
    return judged.where(F.col("date") >= F.lit(first)).withColumn("alarm", 2 * F.col("rows") < F.col("expected"))


def feed_outages(spark: SparkSession, tables: str, first: dt.date = dt.date(2024, 3, 1), last: dt.date = dt.date(2024, 4, 23)) -> DataFrame:
    """Days on which a feed delivered far fewer rows than usual; every alarm is logged and the run goes on."""
    path = work_dir(spark, "feed_outages")
    write_table(outages({"visitors": visits(spark, tables), "searches": searches(spark, tables)}, first, last), path)
    found = spark.read.parquet(path)
    for day in found.where("alarm").orderBy("date", "feed").toLocalIterator():
        log.warning("%s delivered %d rows for %s, about %d were expected", day["feed"], day["rows"], day["date"], day["expected"])
    return found


def with_session_ids(cs: DataFrame) -> DataFrame:
    """Searches with ``found_id`` and ``anonymous``.

    An anonymous search has no id of its own.  It gets the one id that the other
    searches of its session carry, or NULL if there is none or more than one.
    """
    marked = cs.withColumn("_bare", bare_id()).withColumn("anonymous", F.col("_bare").isin(MISSING_ID, ""))
    named = marked.where(~F.col("anonymous") & F.col("session_id").isNotNull())
    ids = named.groupBy(F.col("session_id").alias("_session")).agg(F.min("_bare").alias("found_id"), F.max("_bare").alias("_other"))
    ids = ids.where("found_id = _other").drop("_other")
    # Only anonymous searches look for an id, so the others never move.
    lost = marked.where("anonymous").join(ids, F.col("session_id") == F.col("_session"), "left").drop("_session")
    return marked.where(~F.col("anonymous")).withColumn("found_id", F.lit(None).cast("string")).unionByName(lost).drop("_bare")


def identify_anonymous_searches(spark: SparkSession, tables: str) -> DataFrame:
    """Anonymous searches with the visitor that their session gives away.

    The search fact and the daily report are stored anew with the ids found.
    """
    root = work_dir(spark, "identified_searches")
    write_table(with_session_ids(searches(spark, tables)), f"{root}/searches")
    found = spark.read.parquet(f"{root}/searches")
    completed = found.withColumn("visitor_id", F.coalesce("found_id", "visitor_id")).drop("found_id", "anonymous")
    star = build_star(visits(spark, tables), completed, f"{root}/star")
    write_report_csv(report_by_surrogate_keys(star.visit_fact, star.search_fact), f"{root}/report")
    return found.where("anonymous").select("request_id", "session_id", "date", F.col("found_id").alias("visitor_id"))


def top_texts(cs: DataFrame, latest: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent search texts of each day and country; of equal counts the smaller text comes first."""
    texts = cs.withColumn("text", F.lower(F.trim("query"))).where("text <> ''")
    # Counted before the join, so a visitor with many searches costs few rows.
    counted = texts.groupBy(*VISITOR_DAY, "text").agg(F.count("*").alias("_n"))
    located = counted.join(latest.select(*VISITOR_DAY, "country"), list(VISITOR_DAY), "left")
    totals = located.groupBy("date", "country", "text").agg(F.sum("_n").alias("searches"))
    order = Window.partitionBy("date", "country").orderBy(F.desc("searches"), "text")
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("date", "country", "rank", "text", "searches")


def top_searches_by_country(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """What people search for, per day and country."""
    return top_texts(searches(spark, tables), latest_per_group(visits(spark, tables), ties="one"), k)


def unlocated_causes(cv: DataFrame, cs: DataFrame) -> DataFrame:
    """Searches without a place, counted per day and cause."""
    latest = latest_per_group(cv, ties="one").select(*VISITOR_DAY, *PLACE, F.lit(True).alias("_visited"))
    counted = cs.groupBy(*VISITOR_DAY).agg(F.count("*").alias("_n"))
    unlocated = counted.join(latest, list(VISITOR_DAY), "left").where("country is null and region is null")
    wanted = unlocated.withColumn("_bare", bare_id())

    seen = cv.select(bare_id().alias("_bare"), "date").distinct()
    same_day = seen.where("date is not null").withColumn("_same_day", F.lit(True))
    ever = seen.groupBy("_bare").agg(F.max(F.col("date").isNull()).alias("_untimed"))
    cause = (
        F.when(F.col("date").isNull(), "search time")
        .when(F.col("_visited"), "no place")
        .when(F.col("_bare").isin(MISSING_ID, ""), "no id")
        .when(F.col("_same_day"), "id form")
        .when(F.col("_untimed"), "visit time")
        .when(F.col("_untimed").isNotNull(), "other day")
        .otherwise("no visit")
    )
    explained = wanted.join(same_day, ["_bare", "date"], "left").join(ever, "_bare", "left")
    return explained.groupBy("date", cause.alias("cause")).agg(F.sum("_n").alias("searches"))


def unlocated_search_causes(spark: SparkSession, tables: str) -> DataFrame:
    """Why searches get no place in the daily report, per day."""
    return unlocated_causes(visits(spark, tables), searches(spark, tables))


def leading_visits(cv: DataFrame, cs: DataFrame) -> DataFrame:
    """Visits per day, device and login state, and those followed by a search before the visitor's next visit."""
    keys = [*VISITOR_DAY, "visit_start"]
    kinds = cv.where("visit_start is not null").groupBy(*keys, "device", "logged_in").agg(F.count("*").alias("_n"))
    # One row for each moment, visits first: a visit leads to a search if a search comes next.
    starts = kinds.select(*keys, F.lit(0).alias("_search")).distinct()
    asked = cs.where("date_time is not null").select(*VISITOR_DAY, F.col("date_time").alias("visit_start"), F.lit(1).alias("_search")).distinct()
    order = Window.partitionBy(*VISITOR_DAY).orderBy("visit_start", "_search")
    followed = starts.unionByName(asked).withColumn("_next", F.lead("_search", 1, 0).over(order)).where("_search = 0")
    return kinds.join(followed.select(*keys, "_next"), keys).groupBy("date", "device", "logged_in").agg(
        F.sum("_n").alias("visits"), F.sum(F.col("_n") * F.col("_next")).alias("searched")
    )


def visits_leading_to_search(spark: SparkSession, tables: str) -> DataFrame:
    """How many visits lead to a search, per day, device and login state."""
    return leading_visits(visits(spark, tables), searches(spark, tables))


def rows_about(rows: DataFrame, visitor_ids: Sequence[str]) -> DataFrame:
    """Each row once for every given id that it belongs to, with that id as ``requested_id``."""
    owners = F.array_compact(F.array(*[F.when(of_visitors([i]), F.lit(i)) for i in visitor_ids]))
    return rows.where(of_visitors(visitor_ids)).select(F.explode(owners).alias("requested_id"), "*")


def visitor_data_export(spark: SparkSession, tables: str, visitor_ids: Sequence[str] | None = None) -> DataFrame:
    """Everything stored about some visitors, in the raw zone and in files still waiting.

    Without ``visitor_ids`` the first ten numeric ids of the stored dimension are taken.
    """
    if visitor_ids is None:
        known = read_table(spark, tables, VISITOR_KEYS).select("visitor_id").where(F.col("visitor_id").rlike(r"\A[0-9]+\z"))
        visitor_ids = [row[0] for row in known.distinct().orderBy("visitor_id").limit(10).collect()]
    fields = [*LINE_FIELDS, CORRUPT]
    landed = all_raw(spark, tables).select(F.lit("raw zone").alias("stored_in"), "feed", "source_file", *fields)
    lines = parse_lines(read_table(spark, tables, LANDING_LINES))
    waiting = lines.select(F.lit("drop folder").alias("stored_in"), F.col("folder").alias("feed"), F.col("file_name").alias("source_file"), *fields)
    both = landed.unionByName(waiting)
    return rows_about(both, visitor_ids) if visitor_ids else both.limit(0).select(F.lit("").alias("requested_id"), "*")


def store_daily_visitors(cv: DataFrame, path: str) -> None:
    """Store one summary of its visitors for every day of ``cv``; days stored before are replaced, others stay."""
    # Hashed first, since a sketch passes over empty texts.
    visitors = F.hll_sketch_agg(F.xxhash64("visitor_id"), F.lit(SKETCH_BITS)).alias("visitors")
    daily = cv.where("date is not null").groupBy("date").agg(visitors)
    daily.write.partitionBy("date").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def visitors_up_to(daily: DataFrame) -> DataFrame:
    """Estimated visitors of each stored day, and of the 7 and 30 days that end with it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(29))).alias("_ahead")
    counting = daily.select("date", "visitors", ahead).select(F.date_add("date", F.col("_ahead")).alias("date"), "_ahead", "visitors")

    def estimate(days: int) -> Column:
        within = F.when(F.col("_ahead") < days, F.col("visitors"))
        return F.hll_sketch_estimate(F.hll_union_agg(within)).cast("double")

    periods = counting.groupBy("date").agg(estimate(1).alias("daily"), estimate(7).alias("weekly"), estimate(30).alias("monthly"))
    return periods.join(daily.select("date"), "date", "left_semi")


def active_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated visitors per day, week and month, from summaries stored once for each day."""
    path = work_dir(spark, "daily_visitors")
    store_daily_visitors(visits(spark, tables), path)
    return visitors_up_to(spark.read.schema("visitors binary, date date").parquet(path))


# Reference SQL (DuckDB) of the jobs above, over tables registered under their names.

FEED_OUTAGES_SQL = f"""
WITH {CLEAN_CTES},
counted AS (
  SELECT 'visitors' AS feed, date, count(*) AS n FROM clean_visits GROUP BY date
  UNION ALL SELECT 'searches', date, count(*) FROM clean_searches GROUP BY date),
days AS (
  SELECT f.feed, CAST(d.day AS DATE) AS date
  FROM (VALUES ('visitors'), ('searches')) f(feed),
       generate_series(DATE '2024-02-23', DATE '2024-04-23', INTERVAL 1 DAY) d(day)),
daily AS (SELECT d.feed, d.date, coalesce(c.n, 0) AS rows FROM days d LEFT JOIN counted c ON c.feed = d.feed AND c.date = d.date),
judged AS (
  SELECT a.feed, a.date, a.rows, CAST(median(b.rows) AS BIGINT) AS expected
  FROM daily a JOIN daily b ON b.feed = a.feed AND b.date BETWEEN a.date - 7 AND a.date - 1
  WHERE a.date >= DATE '2024-03-01' GROUP BY ALL)
SELECT *, 2 * rows < expected AS alarm FROM judged
"""

_BARE = r"regexp_replace(trim(visitor_id, ' ' || chr(9)), '\.0$', '')"

IDENTIFY_ANONYMOUS_SEARCHES_SQL = f"""
WITH {CLEAN_CTES},
marked AS (SELECT *, {_BARE} AS bare FROM clean_searches),
known AS (
  SELECT session_id, min(bare) AS visitor_id FROM marked
  WHERE bare NOT IN ('na', '') AND session_id IS NOT NULL
  GROUP BY session_id HAVING count(DISTINCT bare) = 1)
SELECT m.request_id, m.session_id, m.date, k.visitor_id
FROM marked m LEFT JOIN known k ON m.session_id = k.session_id WHERE m.bare IN ('na', '')
"""

TOP_SEARCHES_BY_COUNTRY_SQL = f"""
WITH {CLEAN_CTES}, {LATEST_ONE_CTE},
counted AS (
  SELECT s.date, l.country, lower(trim(s.query, ' ')) AS text, count(*) AS searches
  FROM clean_searches s LEFT JOIN latest l ON s.visitor_id = l.visitor_id AND s.date = l.date
  WHERE trim(s.query, ' ') <> '' GROUP BY ALL)
SELECT date, country, CAST(row_number() OVER (PARTITION BY date, country ORDER BY searches DESC, text) AS INTEGER) AS rank, text, searches
FROM counted QUALIFY rank <= 10
"""

UNLOCATED_SEARCH_CAUSES_SQL = f"""
WITH {CLEAN_CTES}, {LATEST_ONE_CTE},
seen AS (SELECT DISTINCT {_BARE} AS bare, date FROM clean_visits),
unlocated AS (
  SELECT s.date, {_BARE.replace('visitor_id', 's.visitor_id')} AS bare, l.visitor_id IS NOT NULL AS visited
  FROM clean_searches s LEFT JOIN latest l ON s.visitor_id = l.visitor_id AND s.date = l.date
  WHERE l.country IS NULL AND l.region IS NULL)
SELECT date, CASE
    WHEN date IS NULL THEN 'search time'
    WHEN visited THEN 'no place'
    WHEN bare IN ('na', '') THEN 'no id'
    WHEN (bare, date) IN (SELECT (bare, date) FROM seen WHERE date IS NOT NULL) THEN 'id form'
    WHEN bare IN (SELECT bare FROM seen WHERE date IS NULL) THEN 'visit time'
    WHEN bare IN (SELECT bare FROM seen) THEN 'other day'
    ELSE 'no visit' END AS cause, count(*) AS searches
FROM unlocated GROUP BY ALL
"""

VISITS_LEADING_TO_SEARCH_SQL = f"""
WITH {CLEAN_CTES},
starts AS (
  SELECT *, lead(visit_start) OVER (PARTITION BY visitor_id ORDER BY visit_start) AS following
  FROM (SELECT DISTINCT visitor_id, date, visit_start FROM clean_visits WHERE visit_start IS NOT NULL)),
followed AS (
  SELECT DISTINCT v.visitor_id, v.visit_start FROM starts v JOIN clean_searches s
    ON s.visitor_id = v.visitor_id AND s.date = v.date AND s.date_time >= v.visit_start
   AND (v.following IS NULL OR s.date_time < v.following))
SELECT v.date, v.device, v.logged_in, count(*) AS visits, count(l.visitor_id) AS searched
FROM clean_visits v LEFT JOIN followed l ON v.visitor_id = l.visitor_id AND v.visit_start = l.visit_start
WHERE v.visit_start IS NOT NULL GROUP BY ALL
"""

_FIELDS = ", ".join([*LINE_FIELDS, CORRUPT])

VISITOR_DATA_EXPORT_SQL = f"""
WITH ids AS (
  SELECT DISTINCT visitor_id AS requested_id FROM visitor_keys
  WHERE regexp_full_match(visitor_id, '[0-9]+') ORDER BY requested_id LIMIT 10),
stored AS (
  SELECT 'raw zone' AS stored_in, 'visitors' AS feed, * FROM visit_raw
  UNION ALL BY NAME SELECT 'raw zone' AS stored_in, 'searches' AS feed, * FROM search_raw
  UNION ALL BY NAME SELECT 'drop folder' AS stored_in, folder AS feed, file_name AS source_file, {_FIELDS} FROM ({decoded_lines_sql()}))
SELECT requested_id, stored_in, feed, source_file, {_FIELDS}
FROM stored JOIN ids
  ON {_BARE} = requested_id OR regexp_matches(_corrupt_record, '(^|[^0-9])' || requested_id || '([^0-9]|$)')
"""
