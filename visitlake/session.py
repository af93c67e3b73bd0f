"""Session settings and shared work folders.

Jobs that must cut lineage or store intermediate tables write under the
folder the cluster names in ``spark.checkpoint.dir`` (or the one set with
``SparkContext.setCheckpointDir``).  That folder is shared by all executors,
unlike a machine-local temporary folder.  Only when neither is set does the
library choose one, below the SQL warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC so wall-clock texts keep their written day."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set below the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_visitlake_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``, below the checkpoint folder."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/visitlake-work/{name}-{uuid.uuid4().hex[:12]}"
