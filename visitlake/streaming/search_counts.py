"""Running search counts per day as search files stream in.

The stream follows the raw zone, which holds each landing file once, so it
does not matter whether ingestion runs before, after or beside it.  Spark
keeps the counts in the state store of the query's checkpoint; a restart
continues them.  The result is small (one row per day), so each batch
rewrites it whole from the complete state.

Replaying a landing file writes its rows anew, and they would count again:
after a replay, start with a new checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitlake.operators.clean import clean_searches
from visitlake.sources.ingest import FILES_PER_TRIGGER, MAX_FILE_AGE
from visitlake.sources.schema import raw_schema

COUNTS_SCHEMA = "date date, searches bigint"


def search_counts(searches: DataFrame) -> DataFrame:
    """Cleaned search rows per day, NULL day included."""
    return searches.groupBy("date").agg(F.count(F.lit(1)).alias("searches"))


def start_daily_search_counts(
    spark: SparkSession,
    raw_root: str,
    checkpoint: str,
    counts_path: str,
    trigger: str = "once",
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Count the searches of the raw zone per day into ``counts_path`` as files land there."""
    reader = spark.readStream.schema(raw_schema()).option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.option("maxFileAge", MAX_FILE_AGE).parquet(raw_root).where("feed = 'searches'")
    counts = search_counts(clean_searches(rows))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger == "once" else writer.trigger(processingTime=trigger)
    return writer.start()


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The stored counts, one row per day."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(counts_path)
