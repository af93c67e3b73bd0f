"""Find the vectors with the largest inner products by a forest of random-projection trees.

Each tree splits space by random planes into cells of like vectors.  A query
goes through all trees at once: one priority queue holds the branches that it
has passed by, the nearest first, until enough leaves are found.  The vectors
in those leaves are then ranked by their exact inner products.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlake.llm.storage import stored

#: The planes are drawn from at most this many vectors, always the same ones.
SAMPLE = 20_000
#: Vectors that a leaf should hold, and levels that a tree has at most.  With a fixed number
#: of leaves a query visits equally many in a table of any size, so what it finds there doesn't grow.
LEAF, MOST_LEVELS = 4096, 2
#: Most vectors, and most queries, that a task ranks at a time.
BLOCK = 32_768


@dataclass(frozen=True)
class Forest:
    """Trees as arrays: node ``i`` of a tree has the children ``2i`` and ``2i + 1``; the root is 1."""

    planes: np.ndarray  # tree x node x dimension
    middles: np.ndarray  # tree x node
    levels: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through the forest."""
        found = []
        for tree in range(len(self.planes)):
            node = np.ones(len(vectors), np.int64)
            for _ in range(self.levels):
                side = np.einsum("ij,ij->i", vectors, self.planes[tree][node]) > self.middles[tree][node]
                node = 2 * node + side
            found.append(node - (1 << self.levels) + (tree << self.levels))
        return np.stack(found, axis=1)

    def search(self, vector: np.ndarray, wanted: int) -> list[int]:
        """The ``wanted`` leaves that lie nearest to a query, over all trees."""
        margins = (self.planes @ vector - self.middles).tolist()
        queue = [(0.0, tree, 1) for tree in range(len(self.planes))]
        found: list[int] = []
        while queue and len(found) < wanted:
            far, tree, node = heapq.heappop(queue)
            if node >> self.levels:
                found.append(node - (1 << self.levels) + (tree << self.levels))
                continue
            margin = margins[tree][node]
            near = 2 * node + (margin > 0)
            heapq.heappush(queue, (far, tree, near))
            heapq.heappush(queue, (far + margin * margin, tree, near ^ 1))
        return found


def grow(sample: np.ndarray, trees: int, levels: int, seed: int = 7) -> Forest:
    """Split a sample again and again, halfway along the line between two of its vectors."""
    random = np.random.default_rng(seed)
    planes = np.zeros((trees, 1 << levels, sample.shape[1]))
    middles = np.zeros((trees, 1 << levels))
    for tree in range(trees):
        members = {1: np.arange(len(sample))}
        for node in range(1, 1 << levels):
            own = members.pop(node)
            ends = sample[random.choice(own if len(own) > 1 else len(sample), 2)]
            line = ends[0] - ends[1]
            planes[tree, node] = line / (np.linalg.norm(line) or 1)
            along = sample[own] @ planes[tree, node]
            middles[tree, node] = np.median(along) if len(own) else 0
            members[2 * node], members[2 * node + 1] = own[along <= middles[tree, node]], own[along > middles[tree, node]]
    return Forest(planes, middles, levels)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), len(vectors[0]) if len(vectors) else 0)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite numbers, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, trees: int = 8, share: float = 0.2, leaf: int = LEAF
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Queries are the rows where
    ``is_query`` holds; every other row is a candidate for each of them.  The
    score is the inner product, in double precision; ties go to the smaller
    id.  A query visits ``share`` of all leaves of the forest.  Data without
    clusters needs as many as that to find nine in ten true neighbours;
    clustered data needs far fewer.

    Vectors that are missing or all zero, or have missing or infinite
    components, take no part, nor do rows without an id.  Vectors are compared
    with those of their own length.  Repeated rows count once.  Other columns are ignored.
    """
    valid = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    valid = valid.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")).dropDuplicates(["vec_id"])
    valid = stored(valid, "vectors")
    size = F.size("embedding")
    lengths = [row[0] for row in valid.select(size).distinct().collect()]
    found = [nearest_of_length(valid.where(size == length), k, trees, share, leaf) for length in lengths or [0]]
    return reduce(DataFrame.union, found)


def nearest_of_length(valid: DataFrame, k: int, trees: int, share: float, leaf: int) -> DataFrame:
    """The nearest vectors among equally long ones; ``valid`` has ``vec_id``, ``embedding`` and ``asks``."""
    # Of equal vectors only the k + 1 smallest ids can be among a query's k nearest.
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    index = stored(valid.withColumn("nth", first).where(F.col("nth") <= k + 1).select("vec_id", "embedding"), "vectors")
    queries = valid.where("asks").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))

    count, asked = index.count(), queries.count()
    levels = min(MOST_LEVELS, max(0, int(np.ceil(np.log2(max(count, 1) / leaf)))))
    sample = index.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"]
    forest = grow(matrix(sample) if count else np.zeros((1, 1)), trees if levels else 1, levels)
    sent = valid.sparkSession.sparkContext.broadcast(forest)
    leaves = len(forest.planes) << levels
    visits = max(1, round(share * leaves))

    def leaves_of(embeddings: pa.Array) -> pa.Array:
        return pa.array(list(sent.value.leaves(matrix(embeddings))), pa.list_(pa.int64()))

    def leaves_near(embeddings: pa.Array) -> pa.Array:
        return pa.array([sent.value.search(q, visits) for q in matrix(embeddings)], pa.list_(pa.int64()))

    def rank(held: pa.Table, asking: pa.Table) -> pa.Table:
        ids, kept = np.asarray(held["vec_id"]), matrix(held["embedding"])
        asks, wanted = np.asarray(asking["query_id"]), matrix(asking["query"])
        found = []
        for start in range(0, len(asks), 256) if len(ids) else ():  # a leaf may lack vectors or queries
            some = wanted[start : start + 256]
            scores = some @ kept.T
            scores[asks[start : start + 256, None] == ids] = -np.inf
            place = max(0, len(ids) - k)
            least = np.partition(scores, place, axis=1)[:, place] if place else np.full(len(some), np.finfo(float).min)
            # The slack lets ties through, whatever the order in which products were summed.
            rows, columns = np.nonzero((scores >= least[:, None] - 1e-9 * np.abs(least[:, None]).clip(max=1)) & np.isfinite(scores))
            exact = (some[rows] * kept[columns]).sum(axis=1)
            found.append((asks[start + rows], ids[columns], exact))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    # Leaves and their queries are cut into blocks of bounded size; each pair of blocks is ranked apart.
    slices = -(-2 * count // ((1 << levels) * BLOCK)) or 1
    blocks = -(-2 * asked * visits // (leaves * BLOCK)) or 1
    kind = "array<bigint>"
    dealt = (
        index.withColumn("leaf", F.explode(F.arrow_udf(leaves_of, kind)("embedding")))
        .withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    )
    asking = (
        queries.withColumn("leaf", F.explode(F.arrow_udf(leaves_near, kind)("query")))
        .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
        .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    )
    cell = ["leaf", "slice", "block"]
    near = dealt.groupBy(*cell).cogroup(asking.groupBy(*cell)).applyInArrow(rank, "query_id bigint, vec_id bigint, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", place)
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
