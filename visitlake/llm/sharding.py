"""Deal documents to shards on a ring of hashes, none of which may hold more than its bound.

Every shard has many points on the ring.  A document belongs to the first
point clockwise of its own hash, and so to that point's shard.  Where a shard
is full, what is left over goes on clockwise to the next shard with room.  One
more shard then takes documents mostly from its neighbours on the ring, and
the bound keeps all shards equal.

Documents are counted for each stretch of the ring between two points.  What
flows on is settled on those counts, a table whose size depends on the ring
alone; then every document reads its shard from its stretch and its number there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlake.llm.storage import stored

#: Points of each shard on the ring, and places that the ring has.
POINTS, PLACES = 128, 1 << 16
#: A stretch's documents are numbered in at most this many parts, so no task orders a whole stretch.
PARTS = 4096


def place(key: Column) -> Column:
    """Where a key lies on the ring."""
    return F.pmod(F.xxhash64(key), F.lit(PLACES))


def ring(spark: SparkSession, shards: int, points: int) -> DataFrame:
    """The ring's points in clockwise order: ``stretch`` (its number), ``place`` and ``home`` (the point's shard)."""
    every = spark.range(shards * points, numPartitions=1)
    every = every.select(F.floor(F.col("id") / points).cast("int").alias("home"), F.pmod(F.xxhash64(F.lit("point"), "id"), F.lit(PLACES)).alias("place"))
    return every.select((F.row_number().over(Window.orderBy("place", "home")) - 1).alias("stretch"), "place", "home")


def stretches(points: DataFrame, count: int) -> DataFrame:
    """``place`` and ``stretch`` of every place on the ring: the number of the next point clockwise."""
    places = points.sparkSession.range(PLACES, numPartitions=1).select(F.col("id").alias("place"), F.lit(0).alias("points"))
    passed = F.sum("points").over(Window.orderBy("place", "points"))
    both = places.union(points.select("place", F.lit(1))).withColumn("passed", passed)
    return both.where("points = 0").select("place", (F.col("passed") % count).cast("int").alias("stretch"))


def rooms(total: Column, shards: int, slack: float) -> Column:
    """How many documents each shard may hold: their equal parts, larger by ``slack``."""
    extra = F.floor(total * slack / shards)
    return F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor((total + shards - 1 - s) / shards) + extra)


def flow(counted: DataFrame, shards: int, slack: float) -> DataFrame:
    """Who takes the documents of each stretch: ``stretch``, ``shard``, ``first`` (number in the stretch) and ``slot``.

    ``counted`` has every stretch with ``home`` and its number of documents
    ``held``.  At home, shards fill up in ring order.  The rest of each stretch
    then goes to the next shards clockwise, as far as they have room.
    """
    everything = Window.partitionBy()
    before = Window.partitionBy("home").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    filled = (
        counted.withColumn("rooms", rooms(F.sum("held").over(everything), shards, slack))
        .withColumn("earlier", F.coalesce(F.sum("held").over(before), F.lit(0)))
        .withColumn("room", F.greatest(F.get("rooms", F.col("home")) - F.col("earlier"), F.lit(0)))
        .withColumn("stays", F.least("held", "room"))
    )
    filled = stored(filled.select("stretch", "home", "held", "stays", F.get("rooms", F.col("home")).alias("room")), "ring")
    # All of this is as large as the ring.  The tables joined here have one row.
    homes = filled.agg(F.transform(F.array_sort(F.collect_list(F.struct("stretch", "home"))), lambda p: p["home"]).alias("homes"))
    free = filled.groupBy("home").agg((F.first("room") - F.sum("stays")).alias("free"))
    free = free.agg(F.transform(F.array_sort(F.collect_list(F.struct("home", "free"))), lambda s: s["free"]).alias("free"))
    # The shards as one meets them clockwise, from each stretch with documents left over.
    onward = F.array_distinct(F.concat(F.slice("homes", F.col("stretch") + 1, F.size("homes")), "homes"))
    left = filled.where("held > stays").crossJoin(homes).select("stretch", (F.col("held") - F.col("stays")).alias("left"), onward.alias("onward"))
    rest = left.agg(F.array_sort(F.collect_list(F.struct("stretch", "left", "onward"))).alias("rest")).crossJoin(free)

    moved_type = "array<struct<stretch: int, shard: int, count: bigint>>"

    def settle(state: Column, stretch: Column) -> Column:
        def offer(state: Column, shard: Column) -> Column:
            taken = F.least(state["left"], F.get(state["free"], shard))
            free = F.transform(state["free"], lambda room, s: F.when(s == shard, room - taken).otherwise(room))
            move = F.array(F.struct(stretch["stretch"].alias("stretch"), shard.alias("shard"), taken.alias("count"))).cast(moved_type)
            after = F.struct((state["left"] - taken).alias("left"), free.alias("free"), F.concat(state["moved"], move).alias("moved"))
            return F.when(taken > 0, after).otherwise(state)

        start = F.struct(stretch["left"].alias("left"), state["free"].alias("free"), state["moved"].alias("moved"))
        done = F.aggregate(stretch["onward"], start, offer)
        return F.struct(done["free"].alias("free"), done["moved"].alias("moved"))

    nothing = F.struct(F.col("free"), F.array().cast(moved_type).alias("moved"))
    moved = rest.select(F.explode(F.aggregate("rest", nothing, settle, lambda state: state["moved"])).alias("m")).select("m.*")
    taken = filled.where("stays > 0").select("stretch", F.col("home").alias("shard"), F.col("stays").alias("count"), F.lit(0).alias("turn"))
    taken = taken.union(moved.select("stretch", "shard", "count", F.lit(1)))

    def running(*keys: str) -> Column:
        earlier = Window.partitionBy(keys[0]).orderBy(*keys[1:]).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("count").over(earlier), F.lit(0))

    return taken.select("stretch", "shard", running("stretch", "turn", "shard").alias("first"), running("shard", "turn", "stretch").alias("slot"))


def with_shards(docs: DataFrame, shards: int, key: str = "doc_id", slack: float = 0.0, points: int = POINTS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 within the shard, without gaps) to documents.

    ``key`` names the column that places a document on the ring.  Without
    ``slack`` the shards' document counts differ by one at most; with it a
    shard may hold so much more than its equal part (0.1 is a tenth), and fewer
    documents move when a shard is added.  A missing key is a key of its own.  Equal keys
    lie together until their shard is full.  The columns ``shard`` and ``slot`` of
    ``docs`` are replaced.
    """
    spark = docs.sparkSession
    points_of_ring = ring(spark, shards, points)
    placed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), place(docs[key]).alias("place"))
    placed = placed.join(F.broadcast(stretches(points_of_ring, shards * points)), "place")  # as large as the ring
    # The row number is written with the rows, so it stays the same however often they are read.
    placed = stored(placed.select("document", "stretch", F.monotonically_increasing_id().alias("row")), "shards")
    placed = placed.withColumn("part", F.shiftright("row", 33) % PARTS)

    parts = stored(placed.groupBy("stretch", "part").agg(F.count("*").alias("held")), "shard-parts")
    counted = points_of_ring.join(parts.groupBy("stretch").agg(F.sum("held").alias("held")), "stretch", "left").fillna(0, "held")
    pieces = flow(counted.select("stretch", "home", "held"), shards, slack)
    pieces = pieces.groupBy("stretch").agg(F.array_sort(F.collect_list(F.struct("first", "shard", "slot"))).alias("pieces"))

    earlier = Window.partitionBy("stretch").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("stretch", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("stretch", "part").orderBy("row")) - 1
    numbered = placed.withColumn("within", within).join(offsets, ["stretch", "part"])
    numbered = numbered.join(F.broadcast(pieces), "stretch").withColumn("number", F.col("offset") + F.col("within"))
    piece = F.element_at(F.filter("pieces", lambda p: p["first"] <= F.col("number")), -1)
    others = [F.col("document")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return numbered.withColumn("piece", piece).select(
        *others, F.col("piece.shard").alias("shard"), (F.col("piece.slot") + F.col("number") - F.col("piece.first")).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own, ``shard=N``, in the order of its slots.

    A large shard is written by several tasks, each with a range of its slots.
    """
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
