"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from datasets import data_dir

from visitlake.operators.dimensions import attach_key
from visitlake.plans import reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_has_no_python_and_prunes_columns(spark):
    plan = plan_of(reports.searches_by_location_by_date(spark, data_dir("sf0.001")))
    assert "Python" not in plan
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark):
    df = reports.searches_by_location_by_date(spark, data_dir("sf0.001"))
    schemas = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "ReadSchema" in line]
    joined = " ".join(schemas)
    for unused in ("query", "session_id", "request_id", "hits_avg", "device"):
        assert unused not in joined


def test_growing_dimension_is_not_broadcast(spark):
    fact = spark.createDataFrame([("a", 1)], "visitor_id string, n int")
    dim = spark.createDataFrame([("a", 10)], "visitor_id string, visitorkey long")
    shuffled = attach_key(fact, dim, "visitor_id", "visitorkey")
    assert "broadcast" not in shuffled._jdf.queryExecution().analyzed().toString().lower()


def test_join_of_searches_splits_a_hot_visitor(spark, scratch):
    searches = spark.range(40_000).selectExpr(
        "concat('s-', id % 40, '-20240305.json') AS source_file", "cast(id AS string) AS request_id",
        "if(id % 10 < 6, '7', cast(id AS string)) AS visitor_id", "'2024-03-05T09:00:00.000Z' AS date_time",
        "cast(null AS string) AS session_id", "sha2(cast(id AS string), 256) AS query", "'1' AS page", "cast(null AS string) AS _corrupt_record",
    )
    visits = searches.selectExpr(
        "source_file", "visitor_id", "'2024-03-05 08:00:00' AS visit_start", "request_id AS country", "'r' AS region", "'1' AS hits_avg",
        "'true' AS logged_in", "'1' AS visits", "'d' AS device", "_corrupt_record",
    ).dropDuplicates(["visitor_id"])
    searches.repartition(40).write.parquet(f"{scratch}/search_raw.parquet")
    visits.write.parquet(f"{scratch}/visit_raw.parquet")
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in low}
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        located = reports.attributed_searches(spark, scratch)
        assert len(located.collect()) == 40_000
        assert "skew=true" in plan_of(located)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
