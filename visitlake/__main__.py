"""Command line: run the whole job once, or keep ingesting every ten minutes.

    spark-submit -m visitlake run    --drop DROP --lake LAKE [--archive ARCHIVE]
    python -m visitlake stream --drop DROP --lake LAKE [--archive ARCHIVE] [--trigger "10 minutes"]

``run`` ingests what the drop folders hold, builds the star schema, checks
row counts and writes the report CSV under ``LAKE/warehouse/report``.
``stream`` keeps ingesting and keeps a day-partitioned report current under
``LAKE/report``; stop it at any time and start it again to resume.
"""

from __future__ import annotations

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from visitlake.plans import pipeline
from visitlake.session import checkpoint_dir, use_utc
from visitlake.streaming import report_refresh
from visitlake.streaming.micro_batch import DEFAULT_TRIGGER, start_micro_batch_ingest


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="visitlake")
    parser.add_argument("mode", choices=("run", "stream"))
    parser.add_argument("--drop", required=True, help="folder holding the visitors/ and searches/ drop folders")
    parser.add_argument("--lake", required=True, help="folder of the raw zone, stores and reports")
    parser.add_argument("--archive", default=None, help="folder that receives processed landing files")
    parser.add_argument("--trigger", default=DEFAULT_TRIGGER, help="polling interval of stream mode")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"visitlake-{args.mode}").getOrCreate()
    use_utc(spark)
    checkpoint_dir(spark)
    lake = args.lake.rstrip("/")
    if args.mode == "run":
        pipeline.run(spark, args.drop, lake, args.archive).show(20, truncate=False)
        return
    store, report, raw = f"{lake}/day_store", f"{lake}/report", f"{lake}/raw"
    try:
        report_refresh.read_report(spark, report).limit(1).collect()
    except AnalysisException:
        landed_visits, landed_searches = pipeline.raw_feeds(spark, raw)
        report_refresh.seed(spark, landed_visits, landed_searches, store, report)
    hook = report_refresh.refresh_hook(store, report)
    query = start_micro_batch_ingest(
        spark, args.drop, raw, f"{lake}/_checkpoints/stream", args.archive, args.trigger, on_batch=hook
    )
    query.awaitTermination()


if __name__ == "__main__":
    main()
