"""The raw zone: uncleaned feed rows as Parquet, partitioned by feed and batch.

Layout: ``<root>/feed=<feed>/batch=<stamp>/source_file=<name>/part-*.parquet``.
The extra ``source_file`` level lets a replay overwrite exactly one landing
file's rows with dynamic partition overwrite, and makes every write of a
file repeatable.  Partition values are read back as text so stamps such as
``0240305`` keep their leading zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.functions import batch_stamp
from visitlake.sources.schema import MORE, RAW_COLUMNS, raw_schema

PARTITION_COLUMNS = ("feed", "batch", "source_file")


def to_raw_rows(df: DataFrame, feed: str | None = None, name_col: str = "source_file") -> DataFrame:
    """Shape feed rows as raw-zone rows: lineage columns, all fields, NULL where absent.

    Unlisted fields, if decoded, follow in ``more_fields``.
    """
    out = df
    if feed is not None:
        out = out.withColumn("feed", F.lit(feed))
    if name_col != "source_file":
        out = out.withColumnRenamed(name_col, "source_file")
    out = out.withColumn("batch", batch_stamp("source_file"))
    listed = [F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS]
    return out.select(*listed, *[c for c in out.columns if c == MORE])


def write_raw(rows: DataFrame, root: str, replace_files: bool = True) -> None:
    """Write raw rows under their feed, batch and source file.

    With ``replace_files`` the write overwrites only the source-file
    partitions present in ``rows`` (dynamic partition overwrite), so writing
    the same file twice leaves one copy and other files sharing a batch stamp
    stay untouched.  Without it the rows are appended.
    """
    writer = rows.write.partitionBy(*PARTITION_COLUMNS).option("compression", "zstd")
    if replace_files:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(root)


def read_raw(spark: SparkSession, root: str, feed: str | None = None, more: bool = False) -> DataFrame:
    """Read every batch of the raw zone as one table, merging column sets.

    Files that lack a column give NULL for it.  A ``feed`` filter prunes the
    scan to that feed's folders.  ``more`` adds the map of unlisted fields.
    """
    df = spark.read.schema(raw_schema()).option("mergeSchema", "true").parquet(root)
    if feed is not None:
        df = df.where(F.col("feed") == feed)
    return df.select(*RAW_COLUMNS, *([MORE] if more else []))


def read_stamps(spark: SparkSession, root: str, feeds: Iterable[str], stamps: Iterable[str]) -> DataFrame:
    """All raw-zone rows of some feeds and batch stamps; empty if there are none.

    Only the folders of these stamps are listed, however many the zone has.
    """
    # Spark escapes some characters in folder names; a star stands for either form.
    names = {re.sub("[^0-9A-Za-z]", "*", s) or "__HIVE_DEFAULT_PARTITION__" for s in stamps}
    folders = f"{root.rstrip('/')}/feed={{{','.join(sorted(set(feeds)))}}}/batch={{{','.join(sorted(names))}}}"
    try:
        return spark.read.schema(raw_schema()).option("basePath", root).parquet(folders)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], raw_schema())
