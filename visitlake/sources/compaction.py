"""Merging the raw zone's many small files into few per batch.

Ingestion writes a folder for every landing file, which suits replays but
makes scans of old batches slow.  Compaction writes a second copy of the zone
in which each feed and batch has one file, or as many as its data need.
The given zone stays as it is: a run that stops midway has lost nothing, and
the copy is complete once Spark has put its ``_SUCCESS`` file there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.sources.schema import RAW_COLUMNS, raw_schema

#: Size of a data file that a batch may fill before it gets another.
TARGET_BYTES = 128 << 20


def compact_raw_zone(spark: SparkSession, raw_root: str, compact_root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Write the raw zone at ``raw_root`` compacted to the new folder ``compact_root`` and read it back.

    Both layouts are understood: the source file as a folder or as a column.
    Rows are dealt by a hash of their content, so a batch of any size is
    written by as many tasks as it has files.
    """
    rows = spark.read.schema(raw_schema()).parquet(raw_root)
    files = rows.select("feed", "batch", "_metadata.file_path", "_metadata.file_size").distinct()
    needed = F.ceil(F.sum("file_size") / target_bytes).alias("_files")
    sizes = files.groupBy("feed", "batch").agg(needed).withColumnsRenamed({"feed": "_feed", "batch": "_batch"})
    same = F.col("feed").eqNullSafe(F.col("_feed")) & F.col("batch").eqNullSafe(F.col("_batch"))
    tasks = sizes.agg(F.sum("_files")).head()[0] or 1
    dealt = rows.join(sizes, same).withColumn("_file", F.pmod(F.xxhash64(*[c for c in RAW_COLUMNS]), "_files"))
    (
        dealt.repartition(tasks, "feed", "batch", "_file").drop("_feed", "_batch", "_files", "_file")
        .write.partitionBy("feed", "batch").parquet(compact_root)
    )
    return spark.read.schema(raw_schema()).parquet(compact_root)
