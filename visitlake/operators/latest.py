"""Latest row per group: each visitor's latest visit of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Group keys of the daily latest visit.
VISITOR_DAY = ("visitor_id", "date")


def latest_per_group(
    df: DataFrame,
    group_cols: tuple[str, ...] = VISITOR_DAY,
    time_col: str = "visit_start",
    ties: str = "all",
    tie_break: tuple[str, ...] = ("country", "region"),
) -> DataFrame:
    """Rows whose ``time_col`` is the group's maximum; NULL times never qualify.

    ``ties="all"`` keeps every row at the maximum, exact repeats included.
    ``ties="one"`` keeps one: the latest, then the smallest ``tie_break``
    values in binary order with NULLs last.  Both filter a ranking window,
    which Spark plans as a group limit that also runs before the shuffle.
    """
    timed = df.where(F.col(time_col).isNotNull())
    if ties == "all":
        w = Window.partitionBy(*group_cols).orderBy(F.col(time_col).desc())
        return timed.withColumn("_r", F.rank().over(w)).where("_r = 1").drop("_r")
    if ties == "one":
        order = [F.col(time_col).desc()] + [F.col(c).asc_nulls_last() for c in tie_break]
        w = Window.partitionBy(*group_cols).orderBy(*order)
        return timed.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    raise ValueError(f"ties must be 'all' or 'one', not {ties!r}")


def daily_max_time(df: DataFrame, group_cols: tuple[str, ...] = VISITOR_DAY, time_col: str = "visit_start") -> DataFrame:
    """Latest ``time_col`` per group, for groups with at least one non-NULL time."""
    return df.where(F.col(time_col).isNotNull()).groupBy(*group_cols).agg(F.max(time_col).alias(time_col))


def latest_by_join_back(
    df: DataFrame, group_cols: tuple[str, ...] = VISITOR_DAY, time_col: str = "visit_start"
) -> DataFrame:
    """Rows at the group's maximum time, found by aggregating and joining back.

    Returns the same rows as ``latest_per_group(ties="all")`` but reads the
    input twice; kept for callers that already hold the daily maxima.
    """
    maxima = daily_max_time(df, group_cols, time_col)
    return df.join(maxima, [*group_cols, time_col], "inner").select(*df.columns)
