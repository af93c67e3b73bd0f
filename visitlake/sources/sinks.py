"""File sinks: the report CSV, date-partitioned curated tables, keyed layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Schema of the daily search report as stored in CSV.
REPORT_SCHEMA = "date date, country string, region string, count bigint"


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write the report as one CSV file with a header, replacing an earlier export.

    The report is small (days times places), so it is gathered into one
    partition after it has been aggregated in parallel.  NULL is an empty
    field, dates are ``yyyy-MM-dd`` and blanks around values are kept.
    """
    (
        report.repartition(1)
        .write.mode("overwrite")
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report back with its types; an empty field is NULL."""
    return (
        spark.read.schema(REPORT_SCHEMA)
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_by_date(df: DataFrame, root: str, date_col: str = "date") -> None:
    """Store a table partitioned by day, replacing only the days present in ``df``.

    Rows with a NULL day go to Spark's default partition and read back NULL.
    A day's rows are brought together first, so the number of files follows
    the data; Spark splits a large day over several tasks.
    """
    (
        df.hint("rebalance", date_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .option("compression", "zstd")
        .parquet(root)
    )


def write_range_layout(df: DataFrame, path: str, key: str, files: int = 20) -> None:
    """Store a table in at most ``files`` files, each holding one contiguous key range."""
    df.repartitionByRange(files, key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Store a table as Parquet, replacing an earlier copy at ``path``."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def write_counted(df: DataFrame, path: str) -> int:
    """Store a table at the new folder ``path`` and return its row count, taken during the write."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return seen.get["rows"]
