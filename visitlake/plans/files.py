"""Jobs over landing files and raw-zone lineage: what to ingest and what came in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.functions import batch_stamp, source_stem
from visitlake.operators.quality import duplicate_rows, late_rows, row_counts
from visitlake.plans.tables import (
    LANDING_FILES,
    LANDING_LINES,
    SEARCH_RAW,
    VISIT_RAW,
    CLEAN_CTES,
    blank_line,
    decoded_lines_sql,
    raw_file_names,
    read_table,
    searches,
    visits,
)
from visitlake.session import work_dir
from visitlake.sources.landing import decode_line, feed_files, modified_since, parse_lines
from visitlake.sources.schema import CORRUPT, LINE_FIELDS
from visitlake.sources.sinks import write_table

# Default last modification time already seen by the drop-folder poller.
LAST_SEEN = dt.datetime(2024, 4, 27, 0, 0, 0)


def known_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every listed landing file plus every raw-zone source file, as (folder, file_name)."""
    listed = read_table(spark, tables, LANDING_FILES).select("folder", "file_name")
    landed = raw_file_names(spark, tables).select(F.col("feed").alias("folder"), F.col("source_file").alias("file_name"))
    return listed.unionByName(landed).distinct()


def landing_file_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Listed drop-folder files whose name contains ``.json``."""
    return feed_files(read_table(spark, tables, LANDING_FILES)).select("folder", "file_name", "modified_at", "size_bytes")


def file_batch_stamp(spark: SparkSession, tables: str) -> DataFrame:
    """Batch stamp of every known file name."""
    return known_files(spark, tables).select("folder", "file_name", batch_stamp("file_name").alias("batch"))


def file_source_stem(spark: SparkSession, tables: str) -> DataFrame:
    """Lineage stem of every known file name."""
    return known_files(spark, tables).select("folder", "file_name", source_stem("file_name").alias("source_stem"))


def new_landing_files(spark: SparkSession, tables: str) -> DataFrame:
    """Feed files whose (batch stamp, stem) is not yet in the same feed's raw zone."""
    listing = landing_file_filter(spark, tables).select(
        "folder", "file_name", batch_stamp("file_name").alias("batch"), source_stem("file_name").alias("source_stem")
    )
    landed = raw_file_names(spark, tables).select(
        F.col("feed").alias("folder"),
        batch_stamp("source_file").alias("batch"),
        source_stem("source_file").alias("source_stem"),
    )
    return listing.join(landed, ["folder", "batch", "source_stem"], "left_anti").select(
        "folder", "file_name", "batch", "source_stem"
    )


def modified_since_files(spark: SparkSession, tables: str, last_seen: dt.datetime | str = LAST_SEEN) -> DataFrame:
    """Feed files modified strictly after ``last_seen`` (UTC)."""
    listing = read_table(spark, tables, LANDING_FILES)
    return modified_since(listing, last_seen).select("folder", "file_name", "modified_at")


def parse_landing_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-empty landing line decoded into the feeds' fields as text."""
    lines = read_table(spark, tables, LANDING_LINES)
    return parse_lines(lines).select("folder", "file_name", "line_no", *LINE_FIELDS, CORRUPT)


def corrupt_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Malformed lines of the raw zone and of the feed files still waiting."""
    parts = []
    for feed, name in (("visitors", VISIT_RAW), ("searches", SEARCH_RAW)):
        raw = read_table(spark, tables, name).where(F.col(CORRUPT).isNotNull())
        parts.append(
            raw.select(
                F.lit(feed).alias("feed"), "source_file", F.lit(None).cast("int").alias("line_no"), F.col(CORRUPT).alias("text")
            )
        )
    lines = feed_files(read_table(spark, tables, LANDING_LINES))
    bad = parse_lines(lines.withColumn("text", F.col("line")), fields=("visitor_id",)).where(F.col(CORRUPT).isNotNull())
    parts.append(bad.select(F.col("folder").alias("feed"), F.col("file_name").alias("source_file"), "line_no", "text"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_corrupt_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Store the malformed lines in their own table and read it back."""
    path = work_dir(spark, "quarantine")
    write_table(corrupt_lines(spark, tables), path)
    return spark.read.parquet(path)


def json_kind(value):
    """Kind of a variant value: string, number, boolean, null, array or object."""
    t = F.schema_of_variant(value)
    return (
        F.when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("ARRAY"), "array")
        .when(t.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def landing_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed file and field, how many lines hold each JSON value kind.

    A field a line lacks counts as ``absent``; the fields of a folder are the
    keys found in any of its lines, a short list that Spark broadcasts when
    its measured size allows.
    """
    lines = feed_files(read_table(spark, tables, LANDING_LINES)).where(~blank_line())
    objects = lines.where(decode_line(F.col("line")).isNotNull())
    wrapped = F.concat(F.lit('{"v":'), F.col("line"), F.lit("}"))
    values = F.from_json(wrapped, "v map<string,variant>", {"allowSingleQuotes": "false"})["v"]
    # Of a repeated key the first value counts.
    names = objects.select("folder", "file_name", values.alias("values")).select("*", F.explode(F.array_distinct(F.map_keys("values"))).alias("field"))
    fields = names.select("folder", "file_name", "field", F.element_at("values", F.col("field")).alias("value"))
    present = fields.groupBy("folder", "file_name", "field", json_kind("value").alias("kind")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    per_file = objects.groupBy("folder", "file_name").agg(F.count(F.lit(1)).alias("_lines"))
    folder_fields = present.select("folder", "field").distinct()
    seen = present.groupBy("folder", "file_name", "field").agg(F.sum("lines").alias("_seen"))
    absent = (
        per_file.join(folder_fields, "folder")
        .join(seen, ["folder", "file_name", "field"], "left")
        .select("folder", "file_name", "field", F.lit("absent").alias("kind"), (F.col("_lines") - F.coalesce("_seen", F.lit(0))).alias("lines"))
        .where("lines > 0")
    )
    return present.unionByName(absent)


def raw_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows and corrupt rows per feed and source file."""
    v = row_counts(read_table(spark, tables, VISIT_RAW), "visitors")
    s = row_counts(read_table(spark, tables, SEARCH_RAW), "searches")
    return v.unionByName(s)


def duplicate_raw_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Source files holding exact repeated raw rows, with the number of extra copies."""
    v = duplicate_rows(read_table(spark, tables, VISIT_RAW), "visitors")
    s = duplicate_rows(read_table(spark, tables, SEARCH_RAW), "searches")
    return v.unionByName(s)


def redropped_files(spark: SparkSession, tables: str) -> DataFrame:
    """Feed files in the drop folders whose name is already a source file of the feed."""
    listing = landing_file_filter(spark, tables).select("folder", "file_name")
    raw = raw_row_counts(spark, tables).select(
        F.col("feed").alias("folder"), F.col("source_file").alias("file_name"), F.col("rows").alias("raw_rows")
    )
    lines = read_table(spark, tables, LANDING_LINES).where(F.col("line") != "")
    per_file = lines.groupBy("folder", "file_name").agg(F.count(F.lit(1)).alias("lines"))
    again = listing.join(raw, ["folder", "file_name"], "inner")
    return again.join(per_file, ["folder", "file_name"], "left").select(
        "folder", "file_name", "raw_rows", F.coalesce("lines", F.lit(0)).alias("lines")
    )


def late_arriving_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Per stamped raw file: rows, and rows dated more than a day before the stamp."""
    return late_rows(visits(spark, tables), "visitors").unionByName(late_rows(searches(spark, tables), "searches"))


# Reference SQL (DuckDB) of the jobs above, over tables registered under their names.

_BATCH = "split_part(string_split({c}, '-')[-1], '.', 1)"
_KNOWN = """known AS (
  SELECT folder, file_name FROM landing_files
  UNION SELECT 'visitors', source_file FROM visit_raw
  UNION SELECT 'searches', source_file FROM search_raw)"""
_RAW_FILES = """raw_files AS (
  SELECT DISTINCT 'visitors' AS feed, source_file FROM visit_raw
  UNION SELECT DISTINCT 'searches', source_file FROM search_raw)"""

LANDING_FILE_FILTER_SQL = """
SELECT folder, file_name, modified_at, size_bytes FROM landing_files WHERE file_name LIKE '%.json%'
"""

FILE_BATCH_STAMP_SQL = f"""
WITH {_KNOWN} SELECT folder, file_name, {_BATCH.format(c='file_name')} AS batch FROM known
"""

FILE_SOURCE_STEM_SQL = f"""
WITH {_KNOWN} SELECT folder, file_name, split_part(file_name, '.', 1) AS source_stem FROM known
"""

NEW_LANDING_FILES_SQL = f"""
WITH {_RAW_FILES},
cand AS (
  SELECT folder, file_name, {_BATCH.format(c='file_name')} AS batch, split_part(file_name, '.', 1) AS source_stem
  FROM landing_files WHERE file_name LIKE '%.json%')
SELECT * FROM cand c WHERE NOT EXISTS (
  SELECT 1 FROM raw_files r WHERE r.feed = c.folder
    AND {_BATCH.format(c='r.source_file')} = c.batch AND split_part(r.source_file, '.', 1) = c.source_stem)
"""

MODIFIED_SINCE_FILES_SQL = """
SELECT folder, file_name, modified_at FROM landing_files
WHERE file_name LIKE '%.json%' AND modified_at > TIMESTAMPTZ '2024-04-27 00:00:00+00'
"""

PARSE_LANDING_LINES_SQL = decoded_lines_sql()

QUARANTINE_CORRUPT_LINES_SQL = f"""
SELECT 'visitors' AS feed, source_file, CAST(NULL AS INTEGER) AS line_no, _corrupt_record AS text
FROM visit_raw WHERE _corrupt_record IS NOT NULL
UNION ALL
SELECT 'searches', source_file, NULL, _corrupt_record FROM search_raw WHERE _corrupt_record IS NOT NULL
UNION ALL
SELECT folder, file_name, line_no, _corrupt_record
FROM ({decoded_lines_sql("AND file_name LIKE '%.json%'")}) WHERE _corrupt_record IS NOT NULL
"""

LANDING_SCHEMA_DRIFT_SQL = """
WITH objects AS (
  SELECT folder, file_name, line_no, line FROM landing_lines
  WHERE file_name LIKE '%.json%' AND NOT regexp_full_match(line, '\\s*')
    AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END),
pairs AS (
  SELECT folder, file_name, line_no, line, unnest(json_keys(line)) AS field FROM objects),
kinds AS (
  SELECT folder, file_name, field,
         CASE json_type(line, '$."' || field || '"')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
  FROM pairs),
present AS (SELECT folder, file_name, field, kind, count(*) AS lines FROM kinds GROUP BY ALL),
fields AS (SELECT DISTINCT folder, field FROM present),
per_file AS (SELECT folder, file_name, count(*) AS n FROM objects GROUP BY ALL),
seen AS (SELECT folder, file_name, field, sum(lines) AS s FROM present GROUP BY ALL)
SELECT * FROM present
UNION ALL
SELECT p.folder, p.file_name, f.field, 'absent', CAST(p.n - coalesce(s.s, 0) AS BIGINT)
FROM per_file p JOIN fields f USING (folder)
LEFT JOIN seen s ON s.folder = p.folder AND s.file_name = p.file_name AND s.field = f.field
WHERE p.n - coalesce(s.s, 0) > 0
"""

RAW_ROW_COUNTS_SQL = """
SELECT 'visitors' AS feed, source_file, count(*) AS rows, count(_corrupt_record) AS corrupt FROM visit_raw GROUP BY source_file
UNION ALL
SELECT 'searches', source_file, count(*), count(_corrupt_record) FROM search_raw GROUP BY source_file
"""

DUPLICATE_RAW_ROWS_SQL = """
SELECT 'visitors' AS feed, source_file, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS copies
FROM (SELECT *, count(*) AS n FROM visit_raw GROUP BY ALL) GROUP BY source_file HAVING sum(n - 1) > 0
UNION ALL
SELECT 'searches', source_file, CAST(sum(n) AS BIGINT), CAST(sum(n - 1) AS BIGINT)
FROM (SELECT *, count(*) AS n FROM search_raw GROUP BY ALL) GROUP BY source_file HAVING sum(n - 1) > 0
"""

REDROPPED_FILES_SQL = """
WITH raw AS (
  SELECT 'visitors' AS folder, source_file AS file_name, count(*) AS raw_rows FROM visit_raw GROUP BY 2
  UNION ALL SELECT 'searches', source_file, count(*) FROM search_raw GROUP BY 2),
lines AS (SELECT folder, file_name, count(*) AS lines FROM landing_lines WHERE line <> '' GROUP BY ALL)
SELECT f.folder, f.file_name, r.raw_rows, coalesce(l.lines, 0) AS lines
FROM landing_files f JOIN raw r USING (folder, file_name) LEFT JOIN lines l USING (folder, file_name)
WHERE f.file_name LIKE '%.json%'
"""

LATE_ARRIVING_ROWS_SQL = f"""
WITH {CLEAN_CTES},
rows AS (
  SELECT 'visitors' AS feed, source_file, date FROM clean_visits
  UNION ALL SELECT 'searches', source_file, date FROM clean_searches),
stamped AS (
  SELECT *, CASE WHEN regexp_full_match({_BATCH.format(c='source_file')}, '[0-9]{{8}}')
                 THEN CAST(try_strptime({_BATCH.format(c='source_file')}, '%Y%m%d') AS DATE) END AS stamp_date
  FROM rows)
SELECT feed, source_file, stamp_date, count(*) AS rows,
       count(*) FILTER (WHERE date < stamp_date - INTERVAL 1 DAY) AS late
FROM stamped WHERE stamp_date IS NOT NULL GROUP BY ALL
"""
