"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitlake.session import work_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to the cluster's shared work folder and read it back.

    This cuts the lineage: a later stage that loses an executor reads the
    files again instead of repeating the work before them.
    """
    path = work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
