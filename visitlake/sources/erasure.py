"""Removal of rows from stored tables, folder by folder.

Only the folders that hold such rows are written anew; all other files keep
their bytes.  What stays is stored apart first, so a run that stops midway has
still a whole copy, and can simply be run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.functions.files import decoded_path
from visitlake.session import work_dir


def of_visitors(visitor_ids: Sequence[str]) -> Column:
    """Whether a row, raw or cleaned, belongs to one of the visitors.

    The id counts without blanks and tabs around it and without a final ``.0``.
    A line that couldn't be read belongs to every visitor whose id stands in it.
    """
    written = F.regexp_replace(F.trim("visitor_id", F.lit(" \t")), r"\.0\z", "")
    # Ids may hold any characters, so each is quoted.
    quoted = "|".join(r"\Q" + i.replace(r"\E", r"\E\\E\Q") + r"\E" for i in visitor_ids)
    broken = F.col("_corrupt_record").rlike(rf"(?<![0-9])(?:{quoted})(?![0-9])")
    return F.coalesce(written.isin(list(visitor_ids)), F.lit(False)) | F.coalesce(broken, F.lit(False))


def rows_left(marked: DataFrame, folders: Sequence[str]) -> DataFrame:
    """The rows to keep of the given folders; the few folders go to the rows, which stay where they are."""
    names = marked.sparkSession.createDataFrame([(f,) for f in folders], "_folder string")
    return marked.where(~F.col("_gone")).join(F.broadcast(names), "_folder", "left_semi").drop("_folder", "_gone")


def remove_rows(table: DataFrame, root: str, gone: Column, partitions: Sequence[str] = ()) -> None:
    """Remove the rows where ``gone`` holds from the table stored at ``root``.

    ``table`` reads that table; ``partitions`` are the columns of its folders.
    """
    spark = table.sparkSession
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("_folder")
    marked = table.select("*", folder, gone.alias("_gone"))
    held = marked.groupBy("_folder").agg(F.count_if(~F.col("_gone")).alias("kept"), F.count_if("_gone").alias("gone")).where("gone > 0")
    # One row for each folder to write anew.
    folders = held.select("_folder", decoded_path("_folder").alias("path"), "kept").collect()
    if not folders:
        return
    staged = work_dir(spark, "kept-rows")
    rows_left(marked, [f["_folder"] for f in folders]).write.parquet(staged)
    rows = spark.read.schema(table.schema).parquet(staged)
    if not partitions:
        rows.write.mode("overwrite").parquet(root)
        return
    writer = rows.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions).parquet(root)
    for emptied in folders:
        if not emptied["kept"]:  # nothing was written there, so its old files are still in place
            spark.createDataFrame([], table.schema).drop(*partitions).write.mode("overwrite").parquet(emptied["path"])
