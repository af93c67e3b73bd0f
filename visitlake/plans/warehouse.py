"""The stored star schema, loaded day by day.

Dimensions and facts only grow.  A load keys members not seen before above the
highest stored key and appends the keyed rows of files that a fact doesn't
hold yet, so a load that was stopped can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlake.functions import batch_stamp
from visitlake.operators.dimensions import extend_dimension
from visitlake.operators.quality import assert_reconciled, reconcile
from visitlake.plans.star import key_fact
from visitlake.session import work_dir
from visitlake.sources.sinks import write_counted

#: Dimension tables: natural key and surrogate key of each.
DIMENSIONS = {"visitor_dimension": ("visitor_id", "visitorkey"), "period_dimension": ("date", "datekey")}
FACTS = {"visitors": "visit_fact", "searches": "search_fact"}


def read_fact(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The stored fact of a feed; ``batch`` is text, and NULL for files without a stamp."""
    path = f"{root}/{FACTS[feed]}"
    fields = [T.StructField("batch", T.StringType()) if f.name == "batch" else f for f in spark.read.parquet(path).schema]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def of_stamps(fact: DataFrame, stamps: list[str]) -> DataFrame:
    """The fact rows of some batch stamps; only their folders are read."""
    unstamped = F.col("batch").isNull() if "" in stamps else F.lit(False)
    return fact.where(F.col("batch").isin([s for s in stamps if s]) | unstamped)


def stamps_of(files: DataFrame) -> list[str]:
    """The batch stamps of a few files, given by ``source_file``."""
    return sorted(row.batch for row in files.select(batch_stamp("source_file").alias("batch")).distinct().collect())


def stage_fact(clean: DataFrame, root: str, load: Column) -> DataFrame:
    """Key cleaned rows and store them apart, to be checked before the warehouse changes.

    The rows are counted while they are written.  The run fails with
    ``ReconciliationError`` if keying lost or multiplied any.
    """
    spark = clean.sparkSession
    dimensions = [spark.read.parquet(f"{root}/{name}") for name in DIMENSIONS]
    keyed = key_fact(clean.withColumn("load", load), *dimensions).withColumn("batch", batch_stamp("source_file"))
    path = work_dir(spark, "fact-rows")
    written = write_counted(keyed.hint("rebalance", "batch"), path)
    assert_reconciled(reconcile("fact", new=clean, keyed=spark.range(written)))
    return spark.read.schema(keyed.schema).parquet(path)


def _append_fact(clean: DataFrame, root: str, feed: str, load: str) -> None:
    staged = stage_fact(clean, root, F.lit(load))
    staged.hint("rebalance", "batch").write.mode("append").partitionBy("batch").parquet(f"{root}/{FACTS[feed]}")


def start_warehouse(visitors: DataFrame, dates: DataFrame, cv: DataFrame, cs: DataFrame, root: str, load: str = "first") -> None:
    """Store the first dimensions and the facts of both cleaned feeds keyed with them."""
    for dimension, (name, columns) in zip((visitors, dates), DIMENSIONS.items(), strict=True):
        dimension.select(*columns).write.parquet(f"{root}/{name}")
    _append_fact(cv, root, "visitors", load)
    _append_fact(cs, root, "searches", load)


def load_files(spark: SparkSession, cv: DataFrame, cs: DataFrame, root: str, load: str) -> None:
    """Add the cleaned rows of new files to the warehouse at ``root``; ``load`` marks them.

    Rows of files that a fact already holds are left out.  The run fails with
    ``ReconciliationError``, and leaves the facts as they were, unless keying gives
    as many rows as are new.  A file's name may give any stamp, or none.
    """
    for name, (key, key_name) in DIMENSIONS.items():
        stored = spark.read.parquet(f"{root}/{name}")
        days = key == "date"
        extended = extend_dimension(
            stored, cv.select(key), cs.select(key), key, key_name, drop_null=days, ranges=1 if days else None
        )
        extended.where("is_new").select(key, key_name).write.mode("append").parquet(f"{root}/{name}")
    for feed, clean in (("visitors", cv), ("searches", cs)):
        held = of_stamps(read_fact(spark, root, feed), stamps_of(clean)).select("source_file").distinct()
        _append_fact(clean.join(held, "source_file", "left_anti").select(clean.columns), root, feed, load)


def fact_keys(spark: SparkSession, root: str, load: str) -> DataFrame:
    """The keys of all fact rows, with ``is_new`` for those that ``load`` brought."""
    parts = []
    for feed in FACTS:
        fact = read_fact(spark, root, feed)
        keys = ("source_file", "visitor_id", "date", "visitorkey", "datekey")
        parts.append(fact.select(F.lit(feed).alias("feed"), *keys, (F.col("load") == load).alias("is_new")))
    return parts[0].unionByName(parts[1])
