"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import stored


class Union:
    """Groups of numbers from 0 on; each group is known by its smallest member."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, i: int) -> int:
        """The smallest member of the group of ``i``."""
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        """Merge two groups; tells whether they were apart."""
        i, j = sorted((self.root(i), self.root(j)))
        self.parent[j] = i
        return i != j


def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by one link from every node to the smallest of its group."""
    for batch in batches:
        nodes, ends = np.unique(np.concatenate([np.asarray(c) for c in batch.columns]), return_inverse=True)
        groups = Union(len(nodes))
        for i, j in zip(*ends.reshape(2, -1).tolist(), strict=True):
            groups.join(i, j)
        roots = np.array([groups.root(i) for i in range(len(nodes))], np.int64)
        away = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch([pa.array(nodes[away]), pa.array(nodes[roots[away]])], ["node", "to"])


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it can reach, from links ``node`` - ``to``.

    Nodes are whole numbers.  Nodes that are the smallest of their component
    aren't listed, nor are links with a missing end.  Links are moved towards
    the smallest neighbour, seen from both ends in turn, until nothing changes.
    """
    links = links.where("node != to")
    before = None
    while True:
        links = links.mapInArrow(stars, "node bigint, to bigint")
        # Every node's larger neighbours link to its smallest neighbour or itself.
        both = stored(links.union(links.select("to", "node")).distinct(), "links")
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        larger = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.least("node", "least").alias("to"))
        # Then every node and its smaller neighbours link to the smallest of them.
        larger = stored(larger.distinct(), "links")
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = stored(smaller.union(least.select("node", F.col("least").alias("to"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).head()
        if now == before or now[0] == 0:
            return links.select("node", F.col("to").alias("component"))
        before = now
