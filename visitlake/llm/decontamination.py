"""Find benchmark text in training documents.

The word windows of the benchmark form a hash set that every executor gets.
Each document's windows are looked up in it, hits are compared word by word,
and the words that they cover are counted.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm.storage import stored
from visitlake.llm.wordhash import ALPHANUMERIC, LOWER, text_blocks, windows, words

#: Benchmark text sent to the executors at once; a larger benchmark takes several passes.
PASS_BYTES = 32 << 20

OVERLAP = "struct<n_words: bigint, hits: array<struct<start: bigint, end: bigint>>, items: array<string>>"


def window_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The lower-case words of a window, for exact comparison."""
    return b" ".join(LOWER[data[a:b]].tobytes() for a, b in zip(starts, ends, strict=True))


class WindowSet:
    """The windows of a benchmark's items: hash, text and the items that hold it."""

    def __init__(self, items: list[tuple[str | None, str]], length: int):
        found: dict[int, dict[int, dict[bytes, set]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        names = [name for name, _ in items]
        for row, data, offsets in text_blocks(pa.array([text for _, text in items], pa.string())):
            starts, ends, hashes, first = words(data, offsets, ALPHANUMERIC)
            sizes = np.diff(first)
            for size in np.unique(np.minimum(sizes, length)):
                if size:
                    item_of = np.repeat(np.arange(len(sizes)), sizes)
                    for w, key in zip(*windows(hashes, first, int(size)), strict=True):
                        if min(sizes[item_of[w]], length) == size:
                            text = window_text(data, starts[w : w + size], ends[w : w + size])
                            found[int(size)][int(key)][text].add(names[row + item_of[w]])
        self.by_size = {size: dict(keys) for size, keys in found.items()}
        self.keys = {size: np.sort(np.fromiter(keys, np.uint64)) for size, keys in found.items()}
        for size, keys in self.by_size.items():
            self.by_size[size] = {key: dict(texts) for key, texts in keys.items()}

    def hits(self, data, starts, ends, hashes, first) -> list[tuple[int, int, set]]:
        """The windows of some texts that the benchmark holds: first word, end, items."""
        found = []
        for size, keys in self.keys.items():
            begins, own = windows(hashes, first, size)
            # A small table of low bits rules out nearly all windows before the exact search.
            likely = np.zeros(1 << 20, bool)
            likely[keys & np.uint64(len(likely) - 1)] = True
            maybe = np.flatnonzero(likely[own & np.uint64(len(likely) - 1)])
            at = np.searchsorted(keys, own[maybe])
            for i in maybe[keys[np.minimum(at, len(keys) - 1)] == own[maybe]]:
                w = begins[i]
                text = window_text(data, starts[w : w + size], ends[w : w + size])
                if items := self.by_size[size][int(own[i])].get(text):
                    found.append((int(w), int(w) + size, items))
        return sorted(found, key=lambda hit: hit[:2])


def scan(texts: pa.Array, benchmark: WindowSet) -> pa.Array:
    """Words, covered word ranges and benchmark items of each text."""
    rows = []
    for _, data, offsets in text_blocks(texts):
        starts, ends, hashes, first = words(data, offsets, ALPHANUMERIC)
        of_text = defaultdict(list)
        for hit in benchmark.hits(data, starts, ends, hashes, first):
            of_text[int(np.searchsorted(first, hit[0], "right")) - 1].append(hit)
        for text, n_words in enumerate(np.diff(first)):
            ranges: list[dict] = []
            for begin, end, _ in of_text[text]:
                if ranges and begin <= ranges[-1]["end"] + first[text]:
                    ranges[-1]["end"] = max(ranges[-1]["end"], int(end - first[text]))
                else:
                    ranges.append({"start": int(begin - first[text]), "end": int(end - first[text])})
            items = sorted({item for *_, names in of_text[text] for item in names if item is not None})
            rows.append({"n_words": int(n_words), "hits": ranges, "items": items})
    fields = [("start", pa.int64()), ("end", pa.int64())]
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct(fields))), ("items", pa.list_(pa.string()))]))


def overlap(spark: SparkSession, text: Column, items: list[tuple[str | None, str]], window: int) -> Column:
    """What ``text`` shares with the given benchmark items, as a struct of type ``OVERLAP``."""
    benchmark: Broadcast = spark.sparkContext.broadcast(WindowSet(items, window))

    @F.arrow_udf(OVERLAP)
    def look_up(texts: pa.Array) -> pa.Array:
        return scan(texts, benchmark.value)

    # Else a filter on the result would make Spark scan the texts twice.
    return look_up.asNondeterministic()(text)


def covered(ranges: Column) -> Column:
    """Number of words inside any of the ranges."""

    def add(seen: Column, r: Column) -> Column:
        new = F.greatest(F.lit(0), r["end"] - F.greatest(seen["end"], r["start"]))
        return F.struct((seen["words"] + new).alias("words"), F.greatest(seen["end"], r["end"]).alias("end"))

    nothing = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(F.array_sort(ranges), nothing, add)["words"]


def with_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Add the column ``overlap`` to the documents: ``n_words``, ``hits`` and ``items``.

    ``benchmark`` has ``item_id`` and ``text``.  A window is ``window`` words
    in a row, or all words of a shorter item.  ``hits`` are the ranges of
    document words inside any such window, ``items`` the ids, as text, of the
    items that have one; an item without an id counts among the hits only.
    Missing texts have no words.
    """
    spark = docs.sparkSession
    texts = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).head()[0]
    passes = size // PASS_BYTES + 1
    found = []
    for k in range(passes):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)
        found.append(f"_overlap_{k}")
        docs = docs.withColumn(found[-1], overlap(spark, F.col("text"), [tuple(r) for r in part.collect()], window))
        if passes > 1:  # so that one part of the benchmark is in memory at a time
            docs = stored(docs, "overlap")
    merged = F.struct(
        F.col(found[0])["n_words"].alias("n_words"),
        F.flatten(F.array(*[F.col(c)["hits"] for c in found])).alias("hits"),
        reduce(F.array_union, [F.col(c)["items"] for c in found]).alias("items"),
    )
    return docs.withColumn("overlap", merged).drop(*found)


def contaminated(overlap: Column, one_in: int = 20) -> Column:
    """Whether benchmark windows cover at least one in ``one_in`` words of a document."""
    hit = covered(overlap["hits"])
    return (hit > 0) & (hit * one_in >= overlap["n_words"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` and ``contaminated`` of every document.

    The digest is of the item ids in text order, joined by commas.  Repeated
    rows and missing ids are kept as they are; other columns are ignored.
    """
    scanned = with_overlap(docs.select("doc_id", "text"), benchmark).drop("text")
    return scanned.select(
        "doc_id",
        "overlap.n_words",
        covered(F.col("overlap.hits")).alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("overlap.items"), ","), 256).alias("items_sha256"),
        contaminated(F.col("overlap")).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, unchanged; their columns may have any names."""
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), docs["text"])
    clean = with_overlap(packed, benchmark).where(~contaminated(F.col("overlap")))
    return clean.select("document.*")
