"""Reading the feed tables of a folder, and the cleaned feeds built from them.

Tables:

* ``visit_raw`` / ``search_raw``: raw-zone rows of each feed, every field text.
* ``landing_lines``: lines of files still waiting in the drop folders.
* ``landing_files``: listing of the drop folders.
* ``visitor_keys`` / ``date_keys`` / ``location_keys``: dimensions stored by an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.operators.clean import clean_searches, clean_visits
from visitlake.session import use_utc
from visitlake.sources.landing import feed_files, parse_lines
from visitlake.sources.raw_zone import to_raw_rows
from visitlake.sources.schema import RAW_COLUMNS

VISIT_RAW = "visit_raw"
SEARCH_RAW = "search_raw"
LANDING_LINES = "landing_lines"
LANDING_FILES = "landing_files"
VISITOR_KEYS = "visitor_keys"
DATE_KEYS = "date_keys"
LOCATION_KEYS = "location_keys"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read ``<tables>/<name>.parquet``, with the session pinned to UTC."""
    use_utc(spark)
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def visits(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned visits of the raw zone table."""
    return clean_visits(read_table(spark, tables, VISIT_RAW))


def searches(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned searches of the raw zone table."""
    return clean_searches(read_table(spark, tables, SEARCH_RAW))


def blank_line(line: str = "line"):
    """True for lines that hold nothing but whitespace; the JSON reader skips them."""
    return F.col(line).rlike(r"^\s*$")


def pending_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Raw-zone rows that ingesting the drop folders now would add.

    Lines of listed files whose name contains ``.json`` and is not yet a
    ``source_file`` of the same feed, decoded as text; blank lines add no row.
    """
    lines = read_table(spark, tables, LANDING_LINES)
    listing = feed_files(read_table(spark, tables, LANDING_FILES)).select("folder", "file_name")
    landed = raw_file_names(spark, tables).select(F.col("feed").alias("folder"), F.col("source_file").alias("file_name"))
    taken = listing.join(landed, ["folder", "file_name"], "left_anti")
    wanted = lines.join(taken, ["folder", "file_name"], "left_semi").where(~blank_line())
    decoded = parse_lines(wanted.drop("line_no")).withColumnRenamed("folder", "feed")
    return to_raw_rows(decoded, name_col="file_name")


def raw_file_names(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct ``(feed, source_file)`` of both raw tables."""
    v = read_table(spark, tables, VISIT_RAW).select(F.lit("visitors").alias("feed"), "source_file")
    s = read_table(spark, tables, SEARCH_RAW).select(F.lit("searches").alias("feed"), "source_file")
    return v.unionByName(s).distinct()


def raw_with_pending(spark: SparkSession, tables: str, feed: str) -> DataFrame:
    """One feed's raw table plus the rows its pending landing files would add."""
    name = VISIT_RAW if feed == "visitors" else SEARCH_RAW
    raw = read_table(spark, tables, name)
    extra = pending_rows(spark, tables).where(F.col("feed") == feed)
    return raw.unionByName(extra.select(*raw.columns))


def all_raw(spark: SparkSession, tables: str) -> DataFrame:
    """Both raw tables as raw-zone rows, with ``feed`` and ``batch``."""
    v = to_raw_rows(read_table(spark, tables, VISIT_RAW), "visitors")
    s = to_raw_rows(read_table(spark, tables, SEARCH_RAW), "searches")
    return v.unionByName(s).select(*RAW_COLUMNS)


# Reference SQL (DuckDB) stating the cleaning rules, used by tests of the jobs.


def _int_sql(c: str) -> str:
    t = f"trim({c}, ' ')"
    sign = f"regexp_extract({t}, '^([+-]?)', 1)"
    digits = f"regexp_extract({t}, '^[+-]?([0-9]*)', 1)"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)') "
        f"THEN TRY_CAST({sign} || CASE WHEN {digits} = '' THEN '0' ELSE {digits} END AS INTEGER) END"
    )


def _bool_sql(c: str) -> str:
    t = f"lower(trim({c}, ' '))"
    return f"CASE WHEN {t} IN ('t', 'true', 'y', 'yes', '1') THEN true WHEN {t} IN ('f', 'false', 'n', 'no', '0') THEN false END"


def _visit_time_sql(c: str) -> str:
    r = f"(CASE WHEN length(split_part({c}, '-', 1)) = 2 THEN '20' || {c} ELSE {c} END)"
    return (
        f"CASE WHEN regexp_full_match({r}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({r}, '%Y-%m-%d %H:%M:%S') END"
    )


def _search_time_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}Z') "
        f"THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%gZ') END"
    )


def clean_visits_sql(source: str = "visit_raw") -> str:
    """SELECT of the cleaned visits over a raw visits relation."""
    return f"""
    SELECT source_file, visitor_id, visit_start, country, region, hits_avg, logged_in, visits, device,
           _corrupt_record, CAST(visit_start AS DATE) AS date
    FROM (
      SELECT source_file,
             coalesce(trim(visitor_id, ' '), 'na') AS visitor_id,
             {_visit_time_sql('visit_start')} AS visit_start,
             country, region,
             {_int_sql('hits_avg')} AS hits_avg,
             {_bool_sql('logged_in')} AS logged_in,
             {_int_sql('visits')} AS visits,
             device, _corrupt_record
      FROM {source}
    )"""


def clean_searches_sql(source: str = "search_raw") -> str:
    """SELECT of the cleaned searches over a raw searches relation."""
    return f"""
    SELECT source_file, request_id, visitor_id, date_time, session_id, query, page, _corrupt_record,
           CAST(date_time AS DATE) AS date
    FROM (
      SELECT source_file, request_id,
             coalesce(trim(visitor_id, ' '), 'na') AS visitor_id,
             {_search_time_sql('date_time')} AS date_time,
             session_id, query, page, _corrupt_record
      FROM {source}
    )"""


# Cleaned feeds as common table expressions, for queries over both.
CLEAN_CTES = f"clean_visits AS ({clean_visits_sql()}), clean_searches AS ({clean_searches_sql()})"

def latest_select(ties: str = "all", source: str = "clean_visits") -> str:
    """SELECT of the latest visits per visitor and day; ``ties`` is ``all`` or ``one``."""
    if ties == "all":
        rank = "rank() OVER (PARTITION BY visitor_id, date ORDER BY visit_start DESC)"
    else:
        rank = (
            "row_number() OVER (PARTITION BY visitor_id, date "
            "ORDER BY visit_start DESC, country ASC NULLS LAST, region ASC NULLS LAST)"
        )
    return f"""SELECT visitor_id, date, visit_start, country, region FROM (
    SELECT *, {rank} AS r FROM {source} WHERE visit_start IS NOT NULL) WHERE r = 1"""


# Every latest visit per visitor and day, ties kept (over clean_visits).
LATEST_CTE = f"latest AS ({latest_select('all')})"

# One latest visit per visitor and day: smallest country, then region, NULLs last.
LATEST_ONE_CTE = f"latest AS ({latest_select('one')})"

# The report over clean_searches and latest.
REPORT_SELECT = """SELECT s.date, l.country, l.region, count(*) AS count
FROM clean_searches s LEFT JOIN latest l ON s.visitor_id = l.visitor_id AND s.date = l.date
GROUP BY s.date, l.country, l.region"""

_LINE_FIELD_SQL = ",\n  ".join(
    f"CASE WHEN is_object THEN json_extract_string(line, '$.{f}') END AS {f}"
    for f in ("visitor_id", "visit_start", "country", "region", "hits_avg", "logged_in", "visits", "device",
              "request_id", "date_time", "session_id", "query", "page")
)



def decoded_lines_sql(extra_where: str = "") -> str:
    """Decoded non-empty landing lines (fields as text, corrupt text for non-objects)."""
    return f"""SELECT folder, file_name, line_no,
  {_LINE_FIELD_SQL},
  CASE WHEN NOT is_object THEN line END AS _corrupt_record
FROM (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
      FROM landing_lines WHERE line <> '' {extra_where})"""


# Raw rows of both feeds plus the rows that ingesting the pending feed files would add.
PENDING_CTES = f"""pending AS ({decoded_lines_sql("AND NOT regexp_full_match(line, '\\s*')")}),
taken AS (
  SELECT DISTINCT folder, file_name FROM landing_files
  WHERE file_name LIKE '%.json%'
    AND NOT (folder = 'visitors' AND file_name IN (SELECT source_file FROM visit_raw))
    AND NOT (folder = 'searches' AND file_name IN (SELECT source_file FROM search_raw))),
new_rows AS (SELECT p.* FROM pending p JOIN taken t USING (folder, file_name)),
all_visits AS (
  SELECT source_file, visitor_id, visit_start, country, region, hits_avg, logged_in, visits, device, _corrupt_record
  FROM visit_raw
  UNION ALL
  SELECT file_name, visitor_id, visit_start, country, region, hits_avg, logged_in, visits, device, _corrupt_record
  FROM new_rows WHERE folder = 'visitors'),
all_searches AS (
  SELECT source_file, request_id, visitor_id, date_time, session_id, query, page, _corrupt_record FROM search_raw
  UNION ALL
  SELECT file_name, request_id, visitor_id, date_time, session_id, query, page, _corrupt_record
  FROM new_rows WHERE folder = 'searches')"""
