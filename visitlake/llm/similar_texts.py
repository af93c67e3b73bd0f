"""Join documents that share most of their word n-grams.

Two documents link when the Jaccard similarity of their sets of n-grams
reaches a threshold.  Similar sets must share one of their rarest n-grams;
that splits the corpus into groups that can be searched apart.  A group is
searched by counting occurrences: the short inverted lists of a document's
n-grams are merged, the long ones only probed for documents that came up
often enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.llm.components import Union, components
from visitlake.llm.storage import stored
from visitlake.llm.wordhash import SPACED, mixed, stretch_hashes, text_blocks, windows, words

#: N-grams are counted in this many counters, sent around in slices.
COUNTERS, SLICES = 1 << 20, 32
#: Bits of the sketch that tells sets apart without comparing them.
SKETCH = 1024
#: N-grams that one task searches at a time, and rows with sketches.
CELL, ROWS = 3_000_000, 200_000
#: Documents with the same rare n-gram that are compared as one block.
BLOCK = 4096
#: Bits of the filter for wide rows; it has at most one row for each 64 of them.
FILTER = 1 << 24


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; all words of a shorter text are one n-gram."""
    for _, data, offsets in text_blocks(texts):
        _, _, hashes, first = words(data, offsets, SPACED)
        begins, grams = windows(hashes, first, n)
        bounds = np.searchsorted(begins, first)
        whole = stretch_hashes(hashes, first[:-1], first[1:])
        for t in range(len(first) - 1):
            if bounds[t] < bounds[t + 1]:
                yield np.unique(grams[bounds[t] : bounds[t + 1]])
            else:
                yield whole[t : t + 1] if first[t] < first[t + 1] else whole[:0]


def count_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """How many documents have n-grams that fall to each of ``COUNTERS`` counters.

    The result has a fixed size; every task sends its own counts, in slices.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for grams in ngram_sets(batch.column(0), n):
                counts[(grams % np.uint64(COUNTERS)).astype(np.int64)] += 1
        yield pa.record_batch([pa.array(range(SLICES), pa.int32()), pa.array([s.tobytes() for s in np.split(counts.astype(np.int32), SLICES)])], ["slice", "counts"])

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int32).astype(np.int64) for c in part["counts"])
        return pa.table({"slice": part["slice"][:1], "counts": [np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()]})

    kind = "slice int, counts binary"
    slices = docs.select("text").mapInArrow(count, kind).groupBy("slice").applyInArrow(add, kind).collect()
    found = {row["slice"]: np.frombuffer(row["counts"], np.int32) for row in slices}
    return np.concatenate([found.get(k, np.zeros(COUNTERS // SLICES, np.int32)) for k in range(SLICES)])


def summaries(docs: DataFrame, n: int, share: Fraction) -> DataFrame:
    """``doc_id``, ``size``, ``print``, ``sketch``, ``rare`` and ``some`` of each document's set of n-grams.

    ``some`` has a fixed part of all n-grams, the same for every document: a
    little more than similar sets can differ by.  Equal sets have equal prints.  The sketch has one bit for the parity of
    each of ``SKETCH`` parts of the set, so two sets differ in at least as many
    n-grams as their sketches do in bits.  ``rare`` has as many of the rarest n-grams
    as sets of that size must have one in common with any similar set.
    """
    counts = docs.sparkSession.sparkContext.broadcast(count_ngrams(docs, n))

    one_in = np.uint64(max(1, int(Fraction(3, 5) / (1 - share)) if share < 1 else 1))

    def summarise(texts: pa.Array) -> pa.Array:
        rows = []
        for grams in ngram_sets(texts, n):
            print_ = np.concatenate([grams.sum(keepdims=True), mixed(grams).sum(keepdims=True)]).tobytes()
            rare = len(grams) - -(-len(grams) * share.numerator // share.denominator) + 1 if len(grams) else 0
            order = np.lexsort((grams, counts.value[(grams % np.uint64(COUNTERS)).astype(np.int64)]))[:rare]
            odd = np.bincount((grams >> np.uint64(40)).astype(np.int64) % SKETCH, minlength=SKETCH) & 1
            sketch = np.packbits(odd.astype(np.uint8)).tobytes()
            rows.append({"size": len(grams), "print": print_, "sketch": sketch, "rare": grams[order].view(np.int64), "some": grams[(grams >> np.uint64(20)) % one_in == 0].view(np.int64)})
        return pa.array(rows, pa.struct([("size", pa.int64()), ("print", pa.binary()), ("sketch", pa.binary()), ("rare", pa.list_(pa.int64())), ("some", pa.list_(pa.int64()))]))

    read = F.arrow_udf(summarise, "struct<size: bigint, print: binary, sketch: binary, rare: array<bigint>, some: array<bigint>>").asNondeterministic()
    return docs.select("doc_id", read("text").alias("s")).select("doc_id", "s.*")


def unlike_any(sets: DataFrame, share: Fraction) -> DataFrame:
    """The ``doc_id`` of documents that hold too much of their own to be similar to any other.

    A similar set lacks at most one less ``share`` of a document's n-grams.  So a
    document with more n-grams than that in no other document links with none.
    """
    grams = sets.select("doc_id", F.explode("some").alias("gram"))
    alone = grams.groupBy("gram").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("held")).where("held = 1")
    own = alone.groupBy("doc_id").agg(F.count("*").alias("own"))
    too_many = F.col("own") * share.denominator > F.col("size") * (share.denominator - share.numerator)
    return stored(own.join(sets.select("doc_id", "size"), "doc_id").where(too_many).select("doc_id"), "unlike")


def maybe_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` may be among ``ids``: all that are, and few others.

    This keeps most wide rows out of the shuffle of a join.  The filter has a
    bounded size: with very many ids more rows pass, but none is missed.  Follow
    it by an inner join: Spark would move a semi join before the filter.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER))
    word, place = F.floor(bit / 64).alias("word"), (bit % 64).cast("int")
    bits = ids.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("bits"))
    return rows.withColumn("word", word).join(F.broadcast(bits), "word").where(F.getbit("bits", place) == 1).drop("word", "bits")


def in_cells(rows: DataFrame, group: str, cells: int) -> DataFrame:
    """Add ``cell`` and ``side`` to rows, by the number of ``blocks`` that their ``group`` takes.

    Groups of one block are spread over so many shared cells.  The documents of
    a larger one are dealt into its blocks, and there is a cell for each pair
    of blocks, with side 0 and 1, and for each block alone, with side 0.
    """
    zero = F.lit(0).cast("long")
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(zero, F.col("blocks") - 1)))
    small = F.struct(F.lit(-1).cast("long").alias("group"), F.pmod(F.xxhash64(group), F.lit(cells)).alias("a"), zero.alias("b"))
    large = F.struct(F.col(group).alias("group"), F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    cell = F.when(F.col("blocks") == 1, small).otherwise(large)
    side = (F.col("block") > F.col("other")).cast("int")
    return dealt.withColumns({"cell": cell, "side": side}).drop("blocks", "block", "other")


def possible_links(part: pa.Table, share: Fraction) -> pa.Table:
    """Links ``node`` - ``to`` between sets that have a rare n-gram in common and may be similar.

    ``part`` has ``gram``, ``doc_id``, ``size``, ``sketch`` and ``side``.  Only links that
    join documents not joined before are returned.  If both sides occur, only
    sets of different sides are compared.
    """
    gram, doc, size, side = (np.asarray(part[c]) for c in ("gram", "doc_id", "size", "side"))
    order = np.lexsort((doc, size, gram))
    gram, size, side = gram[order], size[order], side[order]
    two_sided = side.min() != side.max()
    firsts = np.flatnonzero(np.diff(gram, prepend=gram[0] - 1))
    list_of = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(gram)))
    docs, number = np.unique(doc[order], return_inverse=True)
    sketches = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint64).reshape(-1, SKETCH // 64)[order]
    groups, links = Union(len(docs)), []
    roots = np.arange(len(docs))
    active, step = np.arange(len(order)), 1
    while len(active):
        # Each set against the one so many places on, as long as that has the n-gram and isn't too large.
        active = active[active + step < len(order)]
        later = active + step
        near = (gram[later] == gram[active]) & (size[active] * share.denominator >= size[later] * share.numerator)
        active, later = active[near], later[near]
        apart = roots[number[active]] != roots[number[later]]
        if two_sided:
            apart &= side[active] != side[later]
        a, b = active[apart], later[apart]
        differ = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1, dtype=np.int64)
        like = differ * (share.numerator + share.denominator) <= (size[a] + size[b]) * (share.denominator - share.numerator)
        new = [pair for pair in zip(number[a[like]].tolist(), number[b[like]].tolist(), strict=True) if groups.join(*pair)]
        if new:
            links += new
            roots = np.array([groups.root(i) for i in range(len(docs))])
            # Nothing is left to find among documents that are all joined.
            of_row = roots[number]
            open_ = np.minimum.reduceat(of_row, firsts) != np.maximum.reduceat(of_row, firsts)
            active = active[open_[list_of[active]]]
        step += 1
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"node": docs[pairs[:, 0]], "to": docs[pairs[:, 1]]})


def search(sets: list[np.ndarray], sides: np.ndarray, share: Fraction) -> list[tuple[int, int]]:
    """Links that join all similar sets, directly or through others.

    A set is looked up among those before it in order of size.  With ``T``
    n-grams needed in common, its ``T - 1`` longest inverted lists are set
    aside, so a similar set must be in one of the short lists.  Those are merged.  The
    sets found are then sought in the long lists by binary search.  Sets that
    are joined already aren't compared.  If ``sides`` has both 0 and 1, only
    sets of different sides are compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    sides = sides[order]
    grams, of_gram = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    of_set = np.repeat(np.arange(len(sets)), sizes)
    lists = of_set[np.argsort(of_gram, kind="stable")]
    ends = np.cumsum(np.bincount(of_gram, minlength=len(grams)))
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    top, bottom = share.numerator, share.denominator
    groups, links, two_sided = Union(len(sets)), [], len(np.unique(sides)) > 1
    for x in range(len(sets)):
        own = of_gram[firsts[x] : firsts[x + 1]]
        begins = np.where(own > 0, ends[own - 1], 0)
        lengths = ends[own] - begins
        needed = -(-sizes[x] * top // bottom)
        by_length = np.argsort(lengths, kind="stable")
        short, long = np.split(by_length, [len(own) - needed + 1])
        # A stable sort merges the lists, which are in order already.
        merged = np.sort(np.concatenate([lists[begins[i] : ends[own[i]]] for i in short]), kind="stable")
        merged = merged[: np.searchsorted(merged, x)]
        found, seen = np.unique(merged, return_counts=True)
        fits = sizes[found] * bottom >= sizes[x] * top
        if two_sided:
            fits &= sides[found] != sides[x]
        found, seen = found[fits], seen[fits]
        best = np.argsort(-seen, kind="stable")
        found, seen = found[best], seen[best]
        some = 8
        while len(found):  # a few at first: one link often joins x to most of the others
            apart = np.array([groups.root(y) != groups.root(x) for y in found.tolist()])
            found, seen = found[apart], seen[apart]
            now, common = found[:some], seen[:some].copy()
            if not len(now):
                break
            for i in long:
                held = lists[begins[i] : ends[own[i]]]
                at = np.searchsorted(held, now)
                common += held[np.minimum(at, len(held) - 1)] == now
            for y in now[common * bottom >= (sizes[x] + sizes[now] - common) * top].tolist():
                if groups.join(x, y):
                    links.append((int(order[x]), int(order[y])))
            found, seen, some = found[some:], seen[some:], some * 4
    return links


def links_of(groups: DataFrame, docs: DataFrame, n: int, share: Fraction) -> DataFrame:
    """Links ``node`` - ``to`` that join the similar documents of each group.

    ``groups`` has ``doc_id``, ``size`` and ``group``.  Small groups are searched
    together.  The documents of a large one are dealt into blocks and each pair
    of blocks is searched apart, so that a task never holds more than about
    ``CELL`` n-grams at a time.
    """
    blocks = groups.groupBy("group").agg(F.ceil(F.sum("size") * 2 / CELL).alias("blocks"))
    shared = F.ceil(F.sum("size") / CELL).alias("cells")
    cells = groups.agg(F.coalesce(shared, F.lit(1))).head()[0] * 4
    dealt = in_cells(groups.join(stored(blocks, "groups"), "group"), "group", cells).select("doc_id", "cell", "side")

    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([grams.tobytes() for grams in ngram_sets(texts, n)], pa.binary())

    def search_cell(part: pa.Table) -> pa.Table:
        ids = np.asarray(part["doc_id"])
        found = search([np.frombuffer(s.as_py(), np.uint64) for s in part["grams"]], np.asarray(part["side"]), share)
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"node": ids[pairs[:, 0]], "to": ids[pairs[:, 1]]})

    in_groups = maybe_in(docs.select("doc_id", "text"), groups).join(groups.select("doc_id"), "doc_id")
    grams = in_groups.select("doc_id", F.arrow_udf(sets, "binary")("text").alias("grams"))
    return dealt.join(grams, "doc_id").groupBy("cell").applyInArrow(search_cell, "node bigint, to bigint")


def similar_documents(docs: DataFrame, n: int = 5, similarity: str = "0.8") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``n_shingles`` is the size of the document's set of ``n``-grams of words,
    split at white space, A-Z in lower case.  Documents link when the
    similarity of their sets is at least ``similarity`` (a decimal number as
    text); ``component_id`` is the smallest ``doc_id`` that links reach.
    Documents without words link with nothing.  Documents with a missing id
    have no component; rows with the same id count as one document.  Other
    columns are ignored.
    """
    share = Fraction(similarity)
    sets = stored(summaries(docs, n, share).withColumn("row", F.monotonically_increasing_id()), "ngram-sets")
    known = sets.where("size > 0 and doc_id is not null")
    # Documents with equal sets are represented by the first of them.
    first = [F.min("doc_id").alias("first"), F.min_by("row", "doc_id").alias("row")]
    classes = stored(known.groupBy("print").agg(*first), "ngram-classes")
    chosen = classes.groupBy("first").agg(F.min("row").alias("row"))
    chosen = stored(chosen.select("row", F.col("first").alias("doc_id")), "ngram-firsts")
    unlike = unlike_any(known.join(chosen.select("row"), "row", "left_semi"), share)
    left = stored(chosen.join(unlike, "doc_id", "left_anti"), "ngram-firsts")
    firsts = maybe_in(known.select("row", "doc_id", "size", "sketch", "rare"), left)
    firsts = stored(firsts.join(left.select("row"), "row").drop("row"), "ngram-firsts")
    rare = firsts.select("doc_id", "size", F.explode("rare").alias("gram"))
    several = rare.groupBy("gram").count().where("count > 1").select("gram", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    cells = (firsts.agg(F.sum(F.size("rare"))).head()[0] or 0) // ROWS + 1
    # The sketches come last, so that only n-grams held by several documents carry them.
    shared = rare.join(stored(several, "shared-ngrams"), "gram").join(firsts.select("doc_id", "sketch"), "doc_id")
    shared = in_cells(shared, "gram", cells).groupBy("cell")
    near = components(stored(shared.applyInArrow(lambda part: possible_links(part, share), "node bigint, to bigint"), "near"))
    near = near.union(near.select("component", "component").distinct())
    groups = stored(firsts.select("doc_id", "size").join(near.select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "doc_id"), "ngram-groups")
    joined = components(stored(links_of(groups, docs, n, share), "similar"))
    joined = classes.drop("row").join(joined, classes["first"] == joined["node"], "left").select("print", F.coalesce("component", "first").alias("component"))
    known_component = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        sets.select("doc_id", "size", F.when(F.col("size") > 0, F.col("print")).alias("print"))
        .join(stored(joined, "ngram-classes"), "print", "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), known_component).alias("component_id"))
    )


def without_similar(docs: DataFrame, n: int = 5, similarity: str = "0.8") -> DataFrame:
    """The first document, by ``doc_id``, of each group of similar ones, and all that are alone, unchanged."""
    later = similar_documents(docs, n, similarity).where("doc_id != component_id").select("doc_id")
    return docs.join(later.distinct(), "doc_id", "left_anti").select(*[docs[c] for c in docs.columns])
