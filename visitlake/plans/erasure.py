"""Erase visitors on request: from the raw zone and from all that was built from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.plans.reports import report_by_surrogate_keys
from visitlake.plans.warehouse import FACTS, read_fact
from visitlake.session import work_dir
from visitlake.sources.erasure import of_visitors, remove_rows
from visitlake.sources.raw_zone import PARTITION_COLUMNS
from visitlake.sources.schema import raw_schema
from visitlake.sources.sinks import write_report_csv, write_table


def erase_visitors(spark: SparkSession, raw_root: str, warehouse_root: str, report_path: str, visitor_ids: Sequence[str]) -> DataFrame:
    """Remove the rows of some visitors everywhere and restate the daily search report.

    Returns ``feed``, ``source_file``, ``erased`` and ``kept`` rows of every
    file of the raw zone before the run.  The facts lose the same rows, the
    visitor dimension the visitors' ids; no other key changes.  The raw zone
    comes last: a run that was stopped finds the same rows there again, and a
    second whole run finds none.
    """
    if not visitor_ids:
        raise ValueError("no visitor to erase")
    gone = of_visitors(visitor_ids)
    raw = spark.read.schema(raw_schema()).parquet(raw_root)
    counted = raw.groupBy("feed", "source_file").agg(F.count_if(gone).alias("erased"), F.count_if(~gone).alias("kept"))
    path = work_dir(spark, "erased-rows")
    write_table(counted, path)  # kept, since the raw zone changes next

    for feed, name in FACTS.items():
        remove_rows(read_fact(spark, warehouse_root, feed), f"{warehouse_root}/{name}", gone, ["batch"])
    dimension = spark.read.parquet(f"{warehouse_root}/visitor_dimension").withColumn("_corrupt_record", F.lit(None).cast("string"))
    known = dimension.where(~gone).drop("_corrupt_record")
    if dimension.where(gone).limit(1).count():
        staged = work_dir(spark, "visitor-dimension")
        write_table(known, staged)
        write_table(spark.read.parquet(staged), f"{warehouse_root}/visitor_dimension")
    write_report_csv(report_by_surrogate_keys(*(read_fact(spark, warehouse_root, feed) for feed in FACTS)), report_path)
    remove_rows(raw, raw_root, gone, PARTITION_COLUMNS)
    return spark.read.parquet(path)


#: Rows of visitor 900000001 in each file, for comparison.
ERASED_ROWS_SQL = r"""
WITH raw AS (
  SELECT 'visitors' AS feed, source_file, visitor_id, _corrupt_record FROM visit_raw
  UNION ALL
  SELECT 'searches', source_file, visitor_id, _corrupt_record FROM search_raw),
marked AS (
  SELECT feed, source_file,
         coalesce(regexp_replace(trim(visitor_id, ' ' || chr(9)), '\.0$', '') = '900000001', false)
         OR coalesce(regexp_matches(_corrupt_record, '(^|[^0-9])900000001([^0-9]|$)'), false) AS gone
  FROM raw)
SELECT feed, source_file, count(*) FILTER (gone) AS erased, count(*) FILTER (NOT gone) AS kept
FROM marked GROUP BY feed, source_file
"""
