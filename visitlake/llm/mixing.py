"""Mix sources to target shares along a training curriculum.

Every source has a weight that changes linearly over the training run.  The
area under that line is the source's share of the mix, so integrating the
line gives how many of its words the run has asked for by any moment.
Inverting that demand gives each document, drawn in random but repeatable
order, the moment at which training reaches it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weight at the start and at the end of training, dealt to the sources in turn.
#: The mean weights are 5, 2 and 1: the large share fades, the small one grows.
SCHEDULES = ((7.0, 3.0), (2.0, 2.0), (0.5, 1.5))

#: Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]++"

#: A source's documents are summed in this many slices, so no task orders a whole source.
SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Words of a text; a missing text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def moment(part: Column, start: Column, end: Column) -> Column:
    """When ``part`` (0 to 1) of a source's demand is met, as part of the whole run.

    The weight runs linearly from ``start`` to ``end``; this inverts its integral.
    """
    root = F.sqrt(start * start + (end * end - start * start) * part)
    return F.when(part > 0, part * (start + end) / (start + root)).otherwise(0.0)


def source_targets(
    sizes: DataFrame, schedules: Sequence[tuple[float, float]], volume: float, most: float
) -> DataFrame:
    """Target words of each source, from one row per source with its ``source_size``.

    The mix holds ``volume`` times all words, shared by mean weight.  A source
    gives at most ``most`` times its words; what it can't give is shared anew
    among the others.  Sources take the schedules in turn, in code point order,
    a missing source last.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    schedule = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in schedules])
    everything = Window.partitionBy()
    by_room = Window.orderBy("room", "turn")
    filled = (
        sizes.withColumn("turn", turn)
        .withColumn("schedule", F.get(schedule, F.col("turn") % len(schedules)))
        .withColumn("weight", (F.col("schedule.start") + F.col("schedule.end")) / 2)
        .withColumn("limit", F.col("source_size") * most)
        .withColumn("room", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * volume)
        # Sources with the least room fill up first; the rest share what is left.
        .withColumn("full", F.coalesce(F.sum("limit").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("full")) / F.col("sharing"))
    )
    fits = F.when(F.col("level") <= F.col("room"), F.struct("room", "turn", "level"))
    level = F.min(fits).over(everything)["level"]
    target = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return filled.select("source", "source_size", "schedule", target.alias("target"))


def mix(
    docs: DataFrame,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    volume: float = 1.5,
    most: float = 2.0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Plan how a training run takes the documents.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  The result has one row
    per row of ``docs``:

    - ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words wanted of the source),
    - ``taken``: words that the mix takes, repeats counted.  The documents of a
      source are taken in a random order that depends on ``doc_id`` only, over
      and over until the target is met; the last one is cut there,
    - ``moments``: when each of its copies is reached (0 to 1), empty if none is taken,
    - ``document``: the columns named in ``carry``, as one struct.

    A missing text has size 0 and isn't taken.  Missing sources form one source.
    Repeated rows are taken as separate documents.  Other columns are ignored.
    """
    slice_of = F.shiftrightunsigned("draw", 64 - SLICE_BITS)
    sized = docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id").alias("draw"),
        F.struct(F.lit(0).alias("_"), *[docs[c] for c in carry]).alias("document"),
    ).select("*", slice_of.alias("slice"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("origin"))

    slices = sized.groupBy("origin", "source", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = slices.groupBy("origin", "source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes.drop("origin"), schedules, volume, most)
    targets = targets.withColumn("origin", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    before = Window.partitionBy("origin").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slices.select("origin", "slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("slice_start"))
        .join(targets.drop("source"), "origin")
    )

    earlier = Window.partitionBy("origin", "slice").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.join(starts, ["origin", "slice"]).withColumn(
        "start", F.col("slice_start") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    )
    wanted = F.round("target").cast("long")
    copies = []
    for nth in range(math.ceil(most)):
        begin = F.col("start") + nth * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), wanted - begin))
        at = moment(begin / F.col("target"), F.col("schedule.start"), F.col("schedule.end"))
        copies.append(F.struct(words.alias("words"), F.when(words > 0, at).alias("moment")))
    taken = F.filter(F.array(*copies), lambda c: c["words"] > 0)
    return placed.withColumn("copies", taken).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda sum_, c: sum_ + c["words"]).alias("taken"),
        F.transform("copies", lambda c: c["moment"]).alias("moments"),
        *([F.col("document").dropFields("_").alias("document")] if carry else []),
    )


def in_training_order(docs: DataFrame) -> DataFrame:
    """The documents as the default curriculum takes them: one row per copy, sorted by ``moment``.

    ``moment`` is the time of each copy (0 to 1).  All columns of ``docs`` are
    kept; one that is named ``moment`` already becomes ``document_moment``.
    """
    plan = mix(docs, carry=docs.columns)
    copies = plan.select("document", F.explode("moments").alias("moment"))
    others = [F.col("document")[c].alias(f"document_{c}" if c.lower() == "moment" else c) for c in docs.columns]
    return copies.select(*others, "moment").orderBy("moment")
