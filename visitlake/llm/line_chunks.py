"""Remove passages of several lines that the corpus repeats.

A rolling hash over two neighbouring lines decides where a text is cut into
chunks, so a shared passage is cut alike wherever it stands.  Chunks found in
more than one document are compared byte by byte and leave all but the first.
A passage may be too short to hold a whole chunk, so pairs of neighbouring
lines are compared in the same way where no earlier copy of a chunk was found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import stored
from visitlake.llm.wordhash import BYTE_VALUES, stretch_hashes, text_blocks

#: On average, one pair of neighbouring lines in so many ends a chunk.
CHUNK_PAIRS = 4


class Lines(NamedTuple):
    """One text's lines, pairs of neighbouring lines, and chunks."""

    data: np.ndarray
    #: Where each line begins, then where the text ends.
    breaks: np.ndarray
    #: Where each line ends without its line feed.
    ends: np.ndarray
    #: A hash for each line and the next one.
    pairs: np.ndarray
    #: The first pair of each chunk, then the number of pairs, and the chunks' hashes.
    cuts: np.ndarray
    chunks: np.ndarray

    def stretch(self, first: int, last: int) -> bytes:
        """The bytes from one line to another, without the last line feed."""
        return self.data[self.breaks[first] : self.ends[last]].tobytes()


def lines(texts: pa.Array) -> Iterator[Lines]:
    """Cut every text into lines and chunks.

    A chunk ends between two lines whose joint hash is divisible by
    ``CHUNK_PAIRS``; those two are a chunk of their own, so every pair of lines
    lies in one.  The line feed after the last line of a stretch doesn't count,
    as the end of a text may lack it.
    """
    for _, data, offsets in text_blocks(texts):
        breaks = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets)
        ends = breaks[1:] - (data[breaks[1:] - 1] == 0x0A)
        values, first = BYTE_VALUES[data], np.searchsorted(breaks, offsets)
        pairs = stretch_hashes(values, breaks[:-2], ends[1:])
        alone = pairs % np.uint64(CHUNK_PAIRS) == 0
        alone[first[(first > 0) & (first < len(ends))] - 1] = True  # no chunk crosses into the next text
        begins = alone.copy()
        begins[:1] = True
        begins[1:] |= alone[:-1]
        cuts = np.append(np.flatnonzero(begins), len(pairs))
        chunks = stretch_hashes(values, breaks[cuts[:-1]], ends[cuts[1:]]) if len(pairs) else pairs
        for a, b in pairwise(first.tolist()):
            last = max(a, b - 1)
            i, j = np.searchsorted(cuts, [a, last]) if last > a else (0, 0)
            yield Lines(data, breaks[a : b + 1], ends[a:b], pairs[a:last].view(np.int64), cuts[i : j + 1] - a, chunks[i:j].view(np.int64))


def line_keys(texts: pa.Array) -> pa.Array:
    """Hashes of each text's pairs of lines, each with that of its chunk."""
    found = [(text.pairs, np.repeat(text.chunks, np.diff(text.cuts)) if len(text.pairs) else text.pairs) for text in lines(texts)]
    offsets = np.cumsum([0, *(len(pairs) for pairs, _ in found)], dtype=np.int32)
    columns = [np.concatenate([np.empty(0, np.int64), *column]) for column in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 2
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(c) for c in columns], ["pair", "chunk"]))


def stretches(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """Hash and bytes of those pairs and chunks of each text whose hashes are wanted; equal ones come once."""
    rows = []
    for text, some in zip(lines(texts), wanted, strict=True):
        some = {*(some.as_py() or ())}
        found = {(key, text.stretch(i, i + 1)) for i, key in enumerate(text.pairs.tolist()) if key in some}
        found |= {(key, text.stretch(a, b)) for key, (a, b) in zip(text.chunks.tolist(), pairwise(text.cuts.tolist())) if key in some}
        rows.append([{"key": key, "bytes": part} for key, part in found])
    return pa.array(rows, pa.list_(pa.struct([("key", pa.int64()), ("bytes", pa.binary())])))


def remaining(texts: pa.Array, chunks: pa.Array, pairs: pa.Array, first: pa.Array) -> pa.Array:
    """Each text without the lines of the given chunks and pairs, with its lines and those removed.

    Of a pair that is also in ``first`` the first copy stays.
    """
    rows = []
    for text, own, *keys in zip(texts, lines(texts), chunks, pairs, first, strict=True):
        whole, gone, earliest = ({*(some.as_py() or ())} for some in keys)
        keeps, kept_at = np.ones(len(own.ends), bool), {}
        for key, (a, b) in zip(own.chunks.tolist(), pairwise(own.cuts.tolist())):
            if key in whole:
                keeps[a : b + 1] = False
        for i, key in enumerate(own.pairs.tolist()):
            # Of three equal lines the last two are no second copy: they overlap the first.
            if key in gone and not (key in earliest and kept_at.setdefault(key, i) >= i - 1):
                keeps[i : i + 2] = False
        kept = b"".join(own.data[own.breaks[i] : own.breaks[i + 1]].tobytes() for i in np.flatnonzero(keeps))
        rows.append({"text": kept.decode() if text.is_valid else None, "n_lines": len(keeps), "n_removed": int((~keeps).sum())})
    return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_removed", pa.int64())]))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and what it repeats: ``chunks`` of earlier documents, and ``pairs`` of lines that stand elsewhere too.

    ``first`` has those pairs of which the document holds the first copy.
    """
    keys = F.arrow_udf(line_keys, "array<struct<pair: bigint, chunk: bigint>>").asNondeterministic()
    # One short row for each pair; the texts stay where they are.
    places = stored(docs.select("doc_id", F.inline(keys("text"))), "line-pairs")
    spread = places.groupBy("chunk").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copied = stored(spread.where("first < last").drop("last"), "line-chunks")
    holders = places.join(copied, "chunk").select("doc_id", F.col("chunk").alias("key"), F.when(F.col("doc_id") > F.col("first"), "chunk").alias("role"))

    # A later copy of a chunk goes as a whole: only the other pairs are counted.
    rest = places.join(copied, "chunk", "left").where("first is null or doc_id = first").select("doc_id", "pair")
    rest = stored(rest, "line-pairs")
    several = rest.groupBy("pair").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first")).where("copies > 1")
    role = F.when(F.col("doc_id") == F.col("first"), "first").otherwise("pair")
    marks = stored(holders.distinct().union(rest.join(several, "pair").select("doc_id", "pair", role).distinct()), "line-marks")

    # Equal hashes may still hide different lines: such stretches are left alone.
    read = F.arrow_udf(stretches, "array<struct<key: bigint, bytes: binary>>").asNondeterministic()
    # The marks grow with the documents, so they are never sent whole to every executor.
    wanted = marks.groupBy("doc_id").agg(F.collect_set("key").alias("wanted"))
    held = docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id")
    copies = held.select(F.inline(read("text", "wanted"))).distinct()
    alike = copies.groupBy("key").count().where("count = 1").select("key")

    def of_role(*roles: str) -> Column:
        return F.collect_set(F.when(F.col("role").isin(*roles), F.col("key")))

    found = marks.where("role is not null").join(alike, "key").groupBy("doc_id")
    return stored(found.agg(of_role("chunk").alias("chunks"), of_role("pair", "first").alias("pairs"), of_role("first").alias("first")), "line-pairs")


def with_remaining(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``remaining`` to documents: ``text``, ``n_lines`` and ``n_removed``.

    ``docs`` has ``doc_id`` and ``text``.  Every run of two or more lines
    that stands elsewhere too is removed, but for its first copy: the one in the
    document with the smallest id, and there the topmost.  So each removed line
    still stands in an earlier place, though parts of a passage may be left in
    different documents.  A single line that is repeated between others stays.
    A missing text stays missing; a text that only repeats others becomes empty.
    Documents without an id keep their texts; rows with the same id count as one
    document.
    """
    found = repeated_lines(docs.select("doc_id", "text").where("doc_id is not null"))
    names = {name: f"_{name}" for name in ("chunks", "pairs", "first")}
    cut = F.arrow_udf(remaining, "struct<text: string, n_lines: bigint, n_removed: bigint>").asNondeterministic()
    return docs.join(found.withColumnsRenamed(names).hint("merge"), "doc_id", "left").withColumn("remaining", cut("text", *names.values())).drop(*names.values())


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with their repeated passages removed; all columns keep their names and order."""
    packed = docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    cut = with_remaining(packed)
    return cut.select(F.col("document").withField("text", F.col("remaining.text")).alias("document")).select("document.*")
