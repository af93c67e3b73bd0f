"""Surrogate keys and dimensions.

Keys are dense (1..n), repeatable and independent of partitioning: a
member's key equals its ``row_number()`` in the dimension's order.  A global
window would send every member to one task, so ``number_in_order`` instead

1. range-partitions the members on the order columns and sorts each range,
2. reads each row's range index and position from
   ``monotonically_increasing_id`` (index in the upper bits, position in the
   lower 33 bits),
3. freezes that numbering with a reliable checkpoint, so a retried task or a
   second evaluation sees the same ranges (a single range is sorted whole and
   needs no freezing),
4. adds the running total of earlier range sizes, a table with one row per
   range that is broadcast (its size is the range count, a parameter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlake.session import checkpoint_dir

_POSITION_BITS = 33


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return ranges
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, shuffle)


def number_in_order(
    members: DataFrame,
    order_cols: list[str],
    key_name: str,
    start: Column | int = 0,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``key_name`` = ``start`` + the 1-based rank of each row in ``order_cols``.

    Rows must be distinct in ``order_cols``; NULLs sort first.  ``start`` may
    be a scalar-subquery column such as the current maximum key.
    """
    checkpoint_dir(members.sparkSession)
    n = _range_count(members, ranges)
    ordered = members.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumns(
        {
            "_range": F.shiftright("_mid", _POSITION_BITS),
            "_pos": F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1),
        }
    ).drop("_mid")
    frozen = tagged if n == 1 else tagged.checkpoint(eager=True)
    sizes = frozen.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    start_col = F.lit(start) if isinstance(start, int) else start
    keyed = frozen.join(F.broadcast(offsets), "_range")
    return keyed.withColumn(key_name, (start_col + F.col("_offset") + F.col("_pos") + 1).cast("long")).drop(
        "_range", "_pos", "_offset"
    )


def tiered_members(primary: DataFrame, secondary: DataFrame, key: str) -> DataFrame:
    """Distinct ``key`` values, tier 0 if in ``primary`` else tier 1.

    One aggregation over both inputs; the partial aggregate runs before the
    shuffle, so a hot key costs one row per task.
    """
    both = primary.select(key, F.lit(0).alias("_tier")).unionByName(secondary.select(key, F.lit(1).alias("_tier")))
    return both.groupBy(key).agg(F.min("_tier").alias("_tier"))


def build_dimension(
    primary: DataFrame,
    secondary: DataFrame,
    key: str,
    key_name: str,
    drop_null: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Members of ``primary`` keyed first in ascending order, then those only in ``secondary``."""
    members = tiered_members(primary, secondary, key)
    if drop_null:
        members = members.where(F.col(key).isNotNull())
    keyed = number_in_order(members, ["_tier", key], key_name, ranges=ranges)
    return keyed.select(key, key_name)


def max_key(dim: DataFrame, key_name: str) -> DataFrame:
    """One-row frame with the highest key, 0 for an empty dimension."""
    return dim.agg(F.coalesce(F.max(key_name), F.lit(0)).cast("long").alias("max_key"))


def extend_dimension(
    existing: DataFrame,
    primary: DataFrame,
    secondary: DataFrame,
    key: str,
    key_name: str,
    drop_null: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Stored members unchanged plus unseen ones keyed above the current maximum.

    New members seen in ``primary`` come first, then those only in
    ``secondary``, each group in ascending order.  ``is_new`` marks them.
    """
    members = tiered_members(primary, secondary, key)
    if drop_null:
        members = members.where(F.col(key).isNotNull())
    candidates = members.join(existing.select(key), key, "left_anti")
    base = max_key(existing, key_name).scalar()
    fresh = number_in_order(candidates, ["_tier", key], key_name, start=base, ranges=ranges)
    old = existing.select(key, F.col(key_name).cast("long").alias(key_name), F.lit(False).alias("is_new"))
    return old.unionByName(fresh.select(key, key_name, F.lit(True).alias("is_new")))


def attach_key(fact: DataFrame, dim: DataFrame, key: str, key_name: str) -> DataFrame:
    """Left-join a dimension key onto a fact; a NULL natural key gets a NULL key.

    Spark chooses the join from measured sizes: a broadcast below its
    threshold, a shuffle join with adaptive skew splitting beyond it.
    """
    return fact.join(dim.select(key, key_name), key, "left")
