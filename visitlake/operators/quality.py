"""Data-quality checks: counts, reconciliation, repeats, bad values, late rows, hot keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.functions import batch_stamp, stamp_date
from visitlake.sources.schema import CORRUPT


class ReconciliationError(RuntimeError):
    """Raised when cleaning or keying lost or multiplied rows."""


def row_counts(raw: DataFrame, feed: str) -> DataFrame:
    """Rows and corrupt rows per source file of one feed's raw table."""
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(CORRUPT).alias("corrupt"),
    ).select(F.lit(feed).alias("feed"), "source_file", "rows", "corrupt")


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """One-row frame with the row count of ``df`` under column ``name``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def reconcile(feed: str, **tables: DataFrame) -> DataFrame:
    """One row for ``feed`` with ``<name>_rows`` per table and ``ok`` when all agree.

    Each count is a global aggregate; the one-row results are combined as
    scalar subqueries, so nothing reaches the driver until the caller acts.
    """
    counts = {f"{name}_rows": count_rows(df, "n").scalar() for name, df in tables.items()}
    first = next(iter(counts.values()))
    ok = F.lit(True)
    for c in counts.values():
        ok = ok & (c == first)
    base = next(iter(tables.values())).sparkSession.range(1)
    return base.select(F.lit(feed).alias("feed"), *[c.alias(n) for n, c in counts.items()], ok.alias("ok"))


def assert_reconciled(result: DataFrame) -> DataFrame:
    """Stop the run when any feed's counts disagree; returns the checked rows."""
    rows = result.collect()
    bad = [r.asDict() for r in rows if not r["ok"]]
    if bad:
        raise ReconciliationError(f"row counts differ: {bad}")
    return result.sparkSession.createDataFrame(rows, result.schema)


def duplicate_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Files holding exact repeated rows: their rows and the copies beyond the first.

    Grouping on every column treats NULL as equal to NULL; partial
    aggregation collapses copies inside each task before the shuffle.
    """
    groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_file = groups.groupBy("source_file").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.col("_n") - 1).alias("copies"),
    )
    return per_file.where("copies > 0").select(F.lit(feed).alias("feed"), "source_file", "rows", "copies")


def failed_values(raw: DataFrame, cleaned: Mapping[str, Column], feed: str) -> DataFrame:
    """Per field: raw values present and those whose cleaned value is NULL.

    One pass: every field's two counts are aggregates of a single global
    aggregation, then unpivoted to one row per field.
    """
    aggs = []
    for field, value in cleaned.items():
        present = F.col(field).isNotNull()
        aggs.append(F.count(F.when(present, 1)).alias(f"{field}__present"))
        aggs.append(F.count(F.when(present & value.isNull(), 1)).alias(f"{field}__failed"))
    wide = raw.agg(*aggs)
    pairs = ", ".join(f"'{f}', `{f}__present`, `{f}__failed`" for f in cleaned)
    long = wide.selectExpr(f"stack({len(cleaned)}, {pairs}) as (field, present, failed)")
    return long.select(F.lit(feed).alias("feed"), "field", "present", "failed")


def late_rows(clean: DataFrame, feed: str, days_late: int = 1) -> DataFrame:
    """Per file with a valid yyyyMMdd stamp: rows, and rows dated over ``days_late`` before it."""
    stamped = clean.withColumn("stamp_date", stamp_date(batch_stamp("source_file"))).where("stamp_date IS NOT NULL")
    is_late = F.col("date") < F.date_sub("stamp_date", days_late)
    return stamped.groupBy("source_file", "stamp_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_late, 1)).alias("late"),
    ).select(F.lit(feed).alias("feed"), "source_file", "stamp_date", "rows", "late")


def hot_keys(df: DataFrame, key: str, min_share: float, count_name: str = "searches") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their count and share."""
    total = count_rows(df, "n").scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    shared = counts.withColumn("share", F.col(count_name) / total)
    return shared.where(F.col("share") >= min_share)


def approx_hot_keys(df: DataFrame, key: str, min_share: float, tracked: int = 10000) -> DataFrame:
    """Estimate the keys holding about ``min_share`` of the rows in one sketch pass.

    A frequent-items sketch (``approx_top_k``) is built per task and merged,
    so no row is shuffled.  At most ``1 / min_share`` keys can reach the
    share; the sketch tracks ``tracked`` items, bounding the count error by
    roughly ``rows / tracked``.
    """
    k = max(1, int(1.0 / min_share) + 1)
    top = df.agg(
        F.expr(f"approx_top_k(`{key}`, {k}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("total"),
    )
    items = top.select(F.explode("top").alias("t"), "total")
    shared = items.select(F.col("t.item").alias(key), (F.col("t.count") / F.col("total")).alias("share"))
    return shared.where(F.col("share") >= min_share)
