"""The daily search report and the views around it.

A search is located by its visitor's latest visit of the same day (the
day's last visit wins even when it comes after the search); searches with
no such visit count under NULL country and region.  Tied latest visits
count a search once per tied visit unless ``ties="one"``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.operators.attribution import PLACE, REPORT_COLUMNS, attribute_searches, daily_report, searches_by_location
from visitlake.operators.clean import clean_searches, clean_visits
from visitlake.operators.days import on_days, touched_days
from visitlake.operators.latest import VISITOR_DAY, daily_max_time, latest_per_group
from visitlake.operators.quality import approx_hot_keys, assert_reconciled, count_rows, hot_keys
from visitlake.plans.cleaning import write_curated
from visitlake.plans.star import STAR_CTES, build_star, location_dimension, star_counts
from visitlake.plans.tables import (
    CLEAN_CTES,
    LATEST_CTE,
    LATEST_ONE_CTE,
    PENDING_CTES,
    REPORT_SELECT,
    SEARCH_RAW,
    VISIT_RAW,
    clean_searches_sql,
    clean_visits_sql,
    latest_select,
    pending_rows,
    raw_with_pending,
    read_table,
    searches,
    visits,
)
from visitlake.session import work_dir
from visitlake.sources.sinks import read_report_csv, write_report_csv, write_table

# Days shown by the short report unless others are asked for.
REPORT_DATES = (
    dt.date(2024, 3, 5),
    dt.date(2024, 3, 15),
    dt.date(2024, 3, 31),
    dt.date(2024, 4, 12),
    dt.date(2024, 4, 27),
)


def report_by_natural_keys(cv: DataFrame, cs: DataFrame, ties: str = "all") -> DataFrame:
    """The report on (visitor_id, date), needing no dimension."""
    return daily_report(cv, cs, ties)


def report_by_surrogate_keys(visit_fact: DataFrame, search_fact: DataFrame, ties: str = "all") -> DataFrame:
    """The report on (visitorkey, datekey) of the keyed facts."""
    keys = ("visitorkey", "datekey")
    latest = latest_per_group(visit_fact, group_cols=keys, ties=ties)
    return searches_by_location(search_fact, latest, keys=keys, day="date").select(*REPORT_COLUMNS)


def run_report(visit_raw: DataFrame, search_raw: DataFrame, out_dir: str) -> DataFrame:
    """Build and store the star schema, check it, then export the report as CSV.

    The run stops with ``ReconciliationError`` when a fact lost or gained
    rows.  Returns the report computed from the stored facts.
    """
    star = build_star(clean_visits(visit_raw), clean_searches(search_raw), f"{out_dir}/star")
    assert_reconciled(star_counts(visit_raw, search_raw, star))
    report = report_by_surrogate_keys(star.visit_fact, star.search_fact)
    write_report_csv(report, f"{out_dir}/report")
    return report


def daily_search_report(spark: SparkSession, tables: str) -> DataFrame:
    """Searches per day, country and region through the stored star schema."""
    visit_raw, search_raw = read_table(spark, tables, VISIT_RAW), read_table(spark, tables, SEARCH_RAW)
    return run_report(visit_raw, search_raw, work_dir(spark, "report"))


def daily_search_report_one_tie(spark: SparkSession, tables: str) -> DataFrame:
    """The report with one latest visit per visitor and day, so counts sum to the searches."""
    return report_by_natural_keys(visits(spark, tables), searches(spark, tables), ties="one")


def searches_by_location_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """The report on visitor id and date directly, without dimensions."""
    return report_by_natural_keys(visits(spark, tables), searches(spark, tables))


def latest_visit_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Each visitor's latest visits per day, ties kept, with their place."""
    return latest_per_group(visits(spark, tables)).select("visitor_id", "date", "visit_start", "country", "region")


def daily_max_visit_time(spark: SparkSession, tables: str) -> DataFrame:
    """Each visitor's latest visit start per day."""
    return daily_max_time(visits(spark, tables)).select("visitor_id", "date", "visit_start")


def latest_visit_join_back(spark: SparkSession, tables: str) -> DataFrame:
    """Latest visits in surrogate keys: the report's visit-side input table."""
    star = build_star(visits(spark, tables), searches(spark, tables))
    latest = latest_per_group(star.visit_fact, group_cols=("visitorkey", "datekey"))
    return latest.select("visitorkey", F.col("visit_start").alias("date_time"), "datekey", "country", "region")


def attributed_searches(spark: SparkSession, tables: str) -> DataFrame:
    """Every search with the place of each latest same-day visit, unmatched kept."""
    # Stored first: Spark splits a visitor with very many searches only where plain tables join.
    path = work_dir(spark, "latest_visits")
    write_table(latest_per_group(visits(spark, tables)).select(*VISITOR_DAY, *PLACE), path)
    latest = spark.read.parquet(path)
    located = attribute_searches(searches(spark, tables), latest)
    return located.select("request_id", "visitor_id", "date_time", "date", "country", "region")


def report_for_dates(spark: SparkSession, tables: str, dates=REPORT_DATES) -> DataFrame:
    """The report restricted to a few days.

    Only same-day visits locate a search, so both feeds are filtered on the
    day before the window and the join.
    """
    wanted = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates]
    cv = visits(spark, tables).where(F.col("date").isin(wanted))
    cs = searches(spark, tables).where(F.col("date").isin(wanted))
    return report_by_natural_keys(cv, cs)


def report_of_stored_days(spark: SparkSession, zone: str, dates=REPORT_DATES) -> DataFrame:
    """The report of a few days from the curated zone at ``zone``; only those days' folders are opened."""
    wanted = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates]
    days = [spark.read.parquet(f"{zone}/{feed}").where(F.col("date").isin(wanted)) for feed in ("visitors", "searches")]
    return report_by_natural_keys(*days)


def curated_report_for_dates(spark: SparkSession, tables: str, dates=REPORT_DATES) -> DataFrame:
    """Store both cleaned feeds by day, then report a few days without reading the others."""
    zone = work_dir(spark, "curated_report")
    write_curated(spark, tables, zone)
    return report_of_stored_days(spark, zone, dates)


def report_csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export the report as one CSV file with a header and read it back."""
    path = work_dir(spark, "report_csv")
    write_report_csv(searches_by_location_by_date(spark, tables), path)
    return read_report_csv(spark, path)


def unattributed_searches_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per search day: searches, and those with no same-day visit to take a place from."""
    per_key = searches(spark, tables).groupBy("visitor_id", "date").agg(F.count(F.lit(1)).alias("_n"))
    visited = visits(spark, tables).where(F.col("visit_start").isNotNull()).select("visitor_id", "date").distinct()
    marked = per_key.join(visited.withColumn("_seen", F.lit(True)), ["visitor_id", "date"], "left")
    return marked.groupBy("date").agg(
        F.sum("_n").cast("long").alias("searches"),
        F.sum(F.when(F.col("_seen").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("unattributed"),
    )


def tied_latest_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Visitor-days whose latest visit is tied, with places and searches affected."""
    latest = latest_per_group(visits(spark, tables))
    tied = latest.groupBy("visitor_id", "date").agg(
        F.count(F.lit(1)).alias("ties"),
        F.count_distinct(F.struct("country", "region")).alias("places"),
    ).where("ties >= 2")
    per_key = searches(spark, tables).groupBy("visitor_id", "date").agg(F.count(F.lit(1)).alias("searches"))
    return tied.join(per_key, ["visitor_id", "date"], "left").select(
        "visitor_id", "date", "ties", "places", F.coalesce("searches", F.lit(0)).alias("searches")
    )


def control_totals(visit_raw: DataFrame, search_raw: DataFrame) -> DataFrame:
    """One row of control totals for a run over two raw tables."""
    cv, cs = clean_visits(visit_raw), clean_searches(search_raw)
    report = report_by_natural_keys(cv, cs)
    one_tie = report_by_natural_keys(cv, cs, ties="one")
    ids = cv.select("visitor_id").unionByName(cs.select("visitor_id")).distinct()
    days = cv.select("date").unionByName(cs.select("date")).where(F.col("date").isNotNull()).distinct()
    unlocated = report.where(F.col("country").isNull() & F.col("region").isNull())
    spark = visit_raw.sparkSession
    return spark.range(1).select(
        count_rows(visit_raw, "n").scalar().alias("visit_rows"),
        count_rows(search_raw, "n").scalar().alias("search_rows"),
        count_rows(ids, "n").scalar().alias("visitor_members"),
        count_rows(days, "n").scalar().alias("date_members"),
        count_rows(report, "n").scalar().alias("report_rows"),
        report.agg(F.sum("count").cast("long")).scalar().alias("report_sum"),
        one_tie.agg(F.sum("count").cast("long")).scalar().alias("one_tie_sum"),
        unlocated.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long")).scalar().alias("unlocated"),
    )


def report_control_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Control totals of a run: feed rows, dimension sizes, report rows and sums."""
    return control_totals(read_table(spark, tables, VISIT_RAW), read_table(spark, tables, SEARCH_RAW))


def hot_visitor_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Visitor ids holding at least 1% of all searches."""
    return hot_keys(searches(spark, tables), "visitor_id", 0.01).select("visitor_id", "searches", "share")


def approx_hot_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Ids estimated to hold about 5% or more of the searches, from one sketch pass."""
    return approx_hot_keys(searches(spark, tables), "visitor_id", 0.045).select("visitor_id", "share")


def approx_distinct_visitors_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct visitors per visit day (HyperLogLog, 1% relative error)."""
    dated = visits(spark, tables).where(F.col("date").isNotNull())
    return dated.groupBy("date").agg(F.approx_count_distinct("visitor_id", 0.01).cast("double").alias("visitors"))


def visitor_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per visitor and day: visits, searches and the place of the one latest visit."""
    cv = visits(spark, tables).where(F.col("date").isNotNull())
    cs = searches(spark, tables).where(F.col("date").isNotNull())
    keys = ["visitor_id", "date"]
    v = cv.groupBy(*keys).agg(F.count(F.lit(1)).alias("visits"), F.lit(0).cast("long").alias("searches"))
    s = cs.groupBy(*keys).agg(F.lit(0).cast("long").alias("visits"), F.count(F.lit(1)).alias("searches"))
    both = v.unionByName(s).groupBy(*keys).agg(F.sum("visits").cast("long").alias("visits"), F.sum("searches").cast("long").alias("searches"))
    place = latest_per_group(cv, ties="one").select(*keys, "country", "region")
    return both.join(place, keys, "left").select(*keys, "visits", "searches", "country", "region")


def location_keyed_report(spark: SparkSession, tables: str) -> DataFrame:
    """The daily report with each place replaced by its location-dimension key.

    Places are looked up NULL-safely, so a visit place with a NULL region
    finds its member.  A search with no latest visit that day has no place
    and gets a NULL key, unless the visits hold an all-NULL place, which is a
    member of its own.  The dimension has one row per observed place and is
    shuffle-joined like any dimension that grows with the data.
    """
    report = searches_by_location_by_date(spark, tables)
    places = location_dimension(spark, tables).select(
        F.col("country").alias("_c"), F.col("region").alias("_r"), "locationkey"
    )
    keyed = report.join(
        places, F.col("country").eqNullSafe(F.col("_c")) & F.col("region").eqNullSafe(F.col("_r")), "left"
    )
    return keyed.select("date", "locationkey", "count")


def changed_dates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days whose (country, region, count) rows differ between two reports, with both sums."""
    b = before.select("date", "country", "region", F.col("count").alias("_b"), F.lit(None).cast("long").alias("_a"))
    a = after.select("date", "country", "region", F.lit(None).cast("long").alias("_b"), F.col("count").alias("_a"))
    rows = b.unionByName(a).groupBy("date", "country", "region").agg(F.max("_b").alias("_b"), F.max("_a").alias("_a"))
    per_day = rows.groupBy("date").agg(
        F.max((~F.col("_b").eqNullSafe(F.col("_a"))).cast("int")).alias("_changed"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("before_sum"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("after_sum"),
    )
    return per_day.where("_changed = 1").select("date", "before_sum", "after_sum")


def affected_report_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Report days that ingesting the waiting landing files would change."""
    new = pending_rows(spark, tables)
    days = on_days(touched_days(clean_visits(new.where("feed = 'visitors'")), clean_searches(new.where("feed = 'searches'"))))
    before = report_by_natural_keys(visits(spark, tables).where(days), searches(spark, tables).where(days))
    cv = clean_visits(raw_with_pending(spark, tables, "visitors")).where(days)
    cs = clean_searches(raw_with_pending(spark, tables, "searches")).where(days)
    return changed_dates(before, report_by_natural_keys(cv, cs))


# Reference SQL (DuckDB) of the jobs above, over tables registered under their names.

DAILY_SEARCH_REPORT_SQL = f"WITH {CLEAN_CTES}, {LATEST_CTE} {REPORT_SELECT}"

DAILY_SEARCH_REPORT_ONE_TIE_SQL = f"WITH {CLEAN_CTES}, {LATEST_ONE_CTE} {REPORT_SELECT}"

SEARCHES_BY_LOCATION_BY_DATE_SQL = DAILY_SEARCH_REPORT_SQL

REPORT_CSV_EXPORT_SQL = DAILY_SEARCH_REPORT_SQL

LATEST_VISIT_PER_DAY_SQL = f"WITH {CLEAN_CTES}, {LATEST_CTE} SELECT * FROM latest"

DAILY_MAX_VISIT_TIME_SQL = f"""
WITH {CLEAN_CTES}
SELECT visitor_id, date, max(visit_start) AS visit_start FROM clean_visits
WHERE visit_start IS NOT NULL GROUP BY visitor_id, date
"""

LATEST_VISIT_JOIN_BACK_SQL = f"""
WITH {STAR_CTES}
SELECT visitorkey, visit_start AS date_time, datekey, country, region FROM (
  SELECT *, rank() OVER (PARTITION BY visitorkey, datekey ORDER BY visit_start DESC) AS r
  FROM visit_fact WHERE visit_start IS NOT NULL) WHERE r = 1
"""

ATTRIBUTED_SEARCHES_SQL = f"""
WITH {CLEAN_CTES}, {LATEST_CTE}
SELECT s.request_id, s.visitor_id, s.date_time, s.date, l.country, l.region
FROM clean_searches s LEFT JOIN latest l ON s.visitor_id = l.visitor_id AND s.date = l.date
"""

REPORT_FOR_DATES_SQL = f"""
WITH {CLEAN_CTES}, {LATEST_CTE}, report AS ({REPORT_SELECT})
SELECT * FROM report WHERE date IN (DATE '2024-03-05', DATE '2024-03-15', DATE '2024-03-31', DATE '2024-04-12', DATE '2024-04-27')
"""

UNATTRIBUTED_SEARCHES_BY_DAY_SQL = f"""
WITH {CLEAN_CTES},
seen AS (SELECT DISTINCT visitor_id, date FROM clean_visits WHERE visit_start IS NOT NULL)
SELECT s.date, count(*) AS searches, count(*) FILTER (WHERE v.visitor_id IS NULL) AS unattributed
FROM clean_searches s LEFT JOIN seen v ON s.visitor_id = v.visitor_id AND s.date = v.date
GROUP BY s.date
"""

TIED_LATEST_VISITS_SQL = f"""
WITH {CLEAN_CTES}, {LATEST_CTE},
tied AS (
  SELECT visitor_id, date, count(*) AS ties, count(DISTINCT {{'c': country, 'r': region}}) AS places
  FROM latest GROUP BY visitor_id, date HAVING count(*) >= 2),
per_key AS (SELECT visitor_id, date, count(*) AS searches FROM clean_searches GROUP BY visitor_id, date)
SELECT t.visitor_id, t.date, t.ties, t.places, coalesce(p.searches, 0) AS searches
FROM tied t LEFT JOIN per_key p ON t.visitor_id = p.visitor_id AND t.date = p.date
"""

REPORT_CONTROL_TOTALS_SQL = f"""
WITH {CLEAN_CTES},
{LATEST_CTE},
report AS ({REPORT_SELECT}),
one_latest AS ({latest_select('one')}),
one_report AS (
  SELECT s.date, l.country, l.region, count(*) AS count
  FROM clean_searches s LEFT JOIN one_latest l ON s.visitor_id = l.visitor_id AND s.date = l.date
  GROUP BY s.date, l.country, l.region)
SELECT (SELECT count(*) FROM visit_raw) AS visit_rows,
       (SELECT count(*) FROM search_raw) AS search_rows,
       (SELECT count(*) FROM (SELECT visitor_id FROM clean_visits UNION SELECT visitor_id FROM clean_searches)) AS visitor_members,
       (SELECT count(*) FROM (SELECT date FROM clean_visits UNION SELECT date FROM clean_searches) WHERE date IS NOT NULL) AS date_members,
       (SELECT count(*) FROM report) AS report_rows,
       (SELECT CAST(sum(count) AS BIGINT) FROM report) AS report_sum,
       (SELECT CAST(sum(count) AS BIGINT) FROM one_report) AS one_tie_sum,
       (SELECT CAST(coalesce(sum(count), 0) AS BIGINT) FROM report WHERE country IS NULL AND region IS NULL) AS unlocated
"""

HOT_VISITOR_KEYS_SQL = f"""
WITH {CLEAN_CTES}
SELECT visitor_id, count(*) AS searches, count(*) / (SELECT count(*) FROM clean_searches) AS share
FROM clean_searches GROUP BY visitor_id
HAVING count(*) / (SELECT count(*) FROM clean_searches) >= 0.01
"""

VISITOR_DAILY_ACTIVITY_SQL = f"""
WITH {CLEAN_CTES}, {LATEST_ONE_CTE},
v AS (SELECT visitor_id, date, count(*) AS visits FROM clean_visits WHERE date IS NOT NULL GROUP BY ALL),
s AS (SELECT visitor_id, date, count(*) AS searches FROM clean_searches WHERE date IS NOT NULL GROUP BY ALL),
k AS (SELECT visitor_id, date FROM v UNION SELECT visitor_id, date FROM s)
SELECT k.visitor_id, k.date, coalesce(v.visits, 0) AS visits, coalesce(s.searches, 0) AS searches, l.country, l.region
FROM k LEFT JOIN v USING (visitor_id, date) LEFT JOIN s USING (visitor_id, date)
LEFT JOIN latest l USING (visitor_id, date)
"""

LOCATION_KEYED_REPORT_SQL = f"""
WITH {CLEAN_CTES}, {LATEST_CTE}, report AS ({REPORT_SELECT}),
places AS (
  SELECT country, region,
         row_number() OVER (ORDER BY country ASC NULLS FIRST, region ASC NULLS FIRST) AS locationkey
  FROM (SELECT DISTINCT country, region FROM visit_raw))
SELECT r.date, p.locationkey, r.count FROM report r
LEFT JOIN places p ON r.country IS NOT DISTINCT FROM p.country AND r.region IS NOT DISTINCT FROM p.region
"""

# Cleaned feeds, latest visits and report after ingesting the pending landing files.
AFTER_INGEST_CTES = f"""{PENDING_CTES},
after_visits AS ({clean_visits_sql("all_visits")}),
after_searches AS ({clean_searches_sql("all_searches")}),
after_latest AS ({latest_select('all', 'after_visits')}),
after_report AS (
  SELECT s.date, l.country, l.region, count(*) AS count
  FROM after_searches s LEFT JOIN after_latest l ON s.visitor_id = l.visitor_id AND s.date = l.date
  GROUP BY s.date, l.country, l.region)"""

AFFECTED_REPORT_DATES_SQL = f"""
WITH {CLEAN_CTES}, {LATEST_CTE}, before_report AS ({REPORT_SELECT}), {AFTER_INGEST_CTES},
both_rows AS (
  SELECT coalesce(b.date, a.date) AS date, b.count AS b, a.count AS a
  FROM before_report b FULL OUTER JOIN after_report a
    ON b.date IS NOT DISTINCT FROM a.date AND b.country IS NOT DISTINCT FROM a.country
   AND b.region IS NOT DISTINCT FROM a.region)
SELECT date, CAST(coalesce(sum(b), 0) AS BIGINT) AS before_sum, CAST(coalesce(sum(a), 0) AS BIGINT) AS after_sum
FROM both_rows GROUP BY date HAVING bool_or(b IS DISTINCT FROM a)
"""
