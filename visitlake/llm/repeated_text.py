"""Remove every stretch of text that an earlier document holds too.

All strings of a fixed length that occur in more than one document are found
through suffix arrays.  No task could sort the suffixes of a whole corpus, so
texts are first cut into pieces that overlap: the strings of a piece share
their least eight-byte word, by hash.  Equal strings have the same
least word, so pieces can be dealt by it and each share sorted apart.  The
pieces of a frequent word would outgrow a share as the corpus grows, so they
are dealt by more of the text around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import stored
from visitlake.llm.suffixes import repeats, suffix_array
from visitlake.llm.wordhash import BYTE_VALUES, mixed, stretch_hashes, text_blocks

#: Length of the strings, in bytes, and of the words that deal them out.
LENGTH, WORD = 50, 8
#: How hard to compress what is shuffled.
LEVEL = 6
#: Text that a task gathers before it deals out the pieces, and pieces that a task sorts, in bytes.
GATHERED, SHARE = 12 << 20, 16 << 20
#: Pieces that are sorted at once, in bytes; sorting takes many times their memory.
SORTED = 2 << 20
#: Text in which frequent words are sought, in bytes, and the part of a share that the pieces of one word may fill.
SAMPLE, PART = 16 << 20, 1 / 4
#: Bytes before or after its least word that every string holds at least.
SIDE = (LENGTH - WORD) // 2

COLUMNS = ("doc_id", "place", "count", "anchor", "text")
PIECES = "share bigint, " + ", ".join(f"`{c}` binary" for c in COLUMNS)
FOUND = "doc_id bigint, start bigint, end bigint"


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + count - 1`` of each pair, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of texts: first byte, number of strings, where the least word is, and its hash."""
    sizes = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    if not sizes.any():
        return (np.empty(0, np.int64),) * 4
    every = np.ndarray(len(data) - WORD + 1, "<u8", data.tobytes(), strides=(1,))
    hashes = (mixed(every.astype(np.uint64)) >> np.uint64(32) << np.uint64(32)) | np.arange(len(every), dtype=np.uint64)
    # The least of 1, 2, 4 ... neighbours, up to all the words of a string.
    width, within = 1, LENGTH - WORD + 1
    while 2 * width <= within:
        hashes, width = np.minimum(hashes[:-width], hashes[width:]), 2 * width
    least = np.minimum(hashes[: len(data) - LENGTH + 1], hashes[within - width :])
    strings = spread(offsets[:-1], sizes)
    least = least[strings]
    begins = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (np.diff(strings) != 1)]))
    counts = np.diff(np.append(begins, len(strings)))
    return strings[begins], counts, (least[begins] & np.uint64(0xFFFFFFFF)).astype(np.int64), least[begins] >> np.uint64(32)


def equal_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the stretches of ``data`` from ``a`` and from ``b`` on are equal over ``sizes`` bytes."""
    differ = data[spread(a, sizes)] != data[spread(b, sizes)]
    return np.add.reduceat(differ, np.cumsum(sizes) - sizes, dtype=np.int64) == 0 if len(sizes) else np.empty(0, bool)


def cut_frequent(data: np.ndarray, pieces: tuple[np.ndarray, ...], often: np.ndarray) -> tuple[np.ndarray, ...]:
    """The pieces, those of frequent words cut in two and dealt by the text before and after the word.

    A string with ``SIDE`` bytes before its least word goes by these and the word,
    any other by the word and the bytes that follow.  So equal strings stay together.
    """
    begins, counts, anchors, hashes = pieces
    frequent = np.isin(hashes, often)
    if not frequent.any():
        return pieces
    rest = [column[~frequent] for column in pieces]
    begins, counts, anchors = begins[frequent], counts[frequent], anchors[frequent]
    before = np.clip(anchors - SIDE + 1 - begins, 0, counts)
    values = BYTE_VALUES[data]
    for start, count, left, right in ((begins, before, SIDE, WORD), (begins + before, counts - before, 0, WORD + SIDE)):
        some = count > 0
        at = anchors[some]
        for k, column in enumerate((start[some], count[some], at, stretch_hashes(values, at - left, at + right))):
            rest[k] = np.concatenate([rest[k], column])
    return tuple(rest)


def word_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that the pieces of each word have, by the word's hash."""
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column(0)):
            _, counts, _, hashes = cut(data, offsets)
            words, which = np.unique(hashes, return_inverse=True)
            sizes = np.bincount(which, counts + LENGTH - 1, len(words))
            yield pa.record_batch([pa.array(words.astype(np.int64)), pa.array(sizes.astype(np.int64))], ["word", "size"])


def frequent_words(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes of the words whose pieces would fill much of a share, judged by a sample of ``docs``.

    The sample only decides how pieces are dealt; what is found doesn't depend on it.
    """
    part = min(1.0, SAMPLE / max(size, 1))
    sampled = docs.select("text") if part == 1 else docs.select("text").sample(part, seed=1)
    sizes = sampled.mapInArrow(word_sizes, "word bigint, size bigint").groupBy("word").agg(F.sum("size").alias("size"))
    return np.array([row.word for row in sizes.where(F.col("size") > SHARE * PART * part).collect()], np.uint64)


def deal(shares: int, often: np.ndarray):
    """A task that cuts documents into pieces and packs them by share; ``often`` has the frequent words.

    Of equal pieces in a block of texts only those of the first document are
    dealt; the others are known to repeat it, and are reported as share -1.  So a
    passage that a large part of the corpus holds doesn't fill up its share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed: list[tuple[np.ndarray, list[np.ndarray], np.ndarray]] = []
        gathered = 0

        def rows() -> pa.RecordBatch:
            found: dict[str, list] = {c: [] for c in ("share", *COLUMNS)}
            for share in range(-1, shares):
                parts = [(columns, bounds[share + 1 : share + 3], text) for bounds, columns, text in packed if bounds[share + 1] < bounds[share + 2]]
                if parts:
                    found["share"].append(share)
                    for k, name in enumerate(COLUMNS[:-1]):
                        found[name].append(pack(np.concatenate([columns[k][a:b] for columns, (a, b), _ in parts])))
                    found["text"].append(pack(np.concatenate([text[columns[4][a] : columns[4][b]] for columns, (a, b), text in parts])))
            packed.clear()
            return pa.record_batch([pa.array(found["share"], pa.int64()), *(pa.array(found[c], pa.binary()) for c in COLUMNS)], ["share", *COLUMNS])

        for batch in batches:
            ids = np.asarray(batch.column(0))
            for row, data, offsets in text_blocks(batch.column(1)):
                begins, counts, anchors, hashes = cut_frequent(data, cut(data, offsets), often)
                of_text = np.searchsorted(offsets, begins, "right") - 1
                docs, sizes = ids[row + of_text], counts + LENGTH - 1
                share = (mixed(hashes.astype(np.uint64)) % np.uint64(shares)).astype(np.int64)
                # The first document of each group of equal pieces.
                same, group = np.unique(stretch_hashes(BYTE_VALUES[data], begins, begins + sizes), return_inverse=True)
                by_doc = np.argsort(-docs, kind="stable")
                first = np.zeros(len(same), np.int64)
                first[group[by_doc]] = by_doc
                later = np.flatnonzero((docs > docs[first[group]]) & (sizes == sizes[first[group]]))
                share[later[equal_bytes(data, begins[later], begins[first[group[later]]], sizes[later])]] = -1
                order = np.argsort(share, kind="stable")
                begins, sizes = begins[order], np.where(share[order] < 0, 0, sizes[order])
                columns = [docs[order], begins - offsets[of_text[order]], counts[order].astype(np.uint8), (anchors[order] - begins).astype(np.uint8), np.concatenate([[0], np.cumsum(sizes)])]
                packed.append((np.searchsorted(share[order], np.arange(-1, shares + 1)), columns, data[spread(begins, sizes)]))
                gathered += len(data)
                if gathered >= GATHERED:
                    yield rows()
                    gathered = 0
        if packed:
            yield rows()

    return run


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, with its size in front."""
    return len(values.tobytes()).to_bytes(8, "little") + pa.Codec("zstd", LEVEL).compress(values.tobytes(), asbytes=True)


def unpack(value: bytes, kind: type) -> np.ndarray:
    """The array that ``pack`` was given."""
    return np.frombuffer(pa.Codec("zstd").decompress(value[8:], int.from_bytes(value[:8], "little")), kind)


def ranges(docs: np.ndarray, places: np.ndarray, flags: np.ndarray, counts: np.ndarray) -> pa.Table:
    """The bytes that flagged strings cover, as ranges; ``flags`` has ``counts`` strings of each piece."""
    of_piece = np.repeat(np.arange(len(counts)), counts)
    hit = np.flatnonzero(flags)
    begins = np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(of_piece[hit]) != 0)])[: len(hit)]
    first = hit[begins]
    last = hit[np.append(begins[1:], True)] if len(hit) else first
    piece = of_piece[first]
    start = places[piece] + first - (np.cumsum(counts) - counts)[piece]
    return pa.table({"doc_id": docs[piece].astype(np.int64), "start": start.astype(np.int64), "end": (start + last - first + LENGTH).astype(np.int64)})


def sort_share(part: pa.Table) -> pa.Table:
    """The ranges of documents that repeat an earlier one, from one share of the pieces."""
    kinds = (np.int64, np.int64, np.uint8, np.uint8, np.uint8)
    docs, places, counts, anchors, text = (np.concatenate([unpack(v.as_py(), kind) for v in part[c]]) for c, kind in zip(COLUMNS, kinds, strict=True))
    counts, anchors = counts.astype(np.int64), anchors.astype(np.int64)
    if part["share"][0].as_py() < 0:
        return ranges(docs, places, np.ones(counts.sum(), bool), counts)

    # Two pieces can share a string only if their least words have half of the
    # string's other bytes in common, on one side at least.
    sizes = counts + LENGTH - 1
    ends = np.cumsum(sizes)
    shared = np.zeros(len(docs), bool)
    for before, after in ((SIDE, WORD), (0, WORD + SIDE)):
        whole = np.flatnonzero((anchors >= before) & (anchors + after <= sizes))
        keys = np.empty(len(whole), np.uint64)
        for k in range(0, len(whole), 16_384):  # a few at a time, to hash short stretches of text
            some = whole[k : k + 16_384]
            base = ends[some[0]] - sizes[some[0]]
            at = ends[some] - sizes[some] + anchors[some] - base
            keys[k : k + 16_384] = stretch_hashes(BYTE_VALUES[text[base : ends[some[-1]]]], at - before, at + after)
        _, group, members = np.unique(keys, return_inverse=True, return_counts=True)
        shared[whole[members[group] > 1]] = True
    left = np.flatnonzero(shared)
    if not len(left):
        return pa.table({"doc_id": pa.array([], pa.int64()), "start": pa.array([], pa.int64()), "end": pa.array([], pa.int64())})

    # Pieces with the same least word are sorted together, a few words at a time.
    least = np.ndarray(len(text) - WORD + 1, "<u8", text, strides=(1,))[(ends - sizes + anchors)[left]].astype(np.uint64)
    turn = mixed(least) % np.uint64(sizes[left].sum() // SORTED + 1)
    turns = (left[turn == k] for k in np.unique(turn))
    return pa.concat_tables(sort_pieces(text, ends[some], docs[some], places[some], counts[some]) for some in turns)


def sort_pieces(text: np.ndarray, ends: np.ndarray, docs: np.ndarray, places: np.ndarray, counts: np.ndarray) -> pa.Table:
    """The ranges of documents that repeat an earlier one, from pieces of ``text`` with the given ends and ``counts`` strings."""
    # Equal pieces are sorted once.
    numbers: dict[bytes, int] = {}
    sizes = counts + LENGTH - 1
    distinct = np.array([numbers.setdefault(text[b - s : b].tobytes(), len(numbers)) for b, s in zip(ends.tolist(), sizes.tolist(), strict=True)], np.int64)
    joined = np.frombuffer(b"".join(numbers), np.uint8)
    lengths = np.array([len(t) for t in numbers])
    strings = lengths - LENGTH + 1
    starts = np.cumsum(lengths) - lengths
    first_doc = np.full(len(numbers), np.iinfo(np.int64).max)
    np.minimum.at(first_doc, distinct, docs)

    # Of every string, the first document that has it: neighbours in the suffix
    # array with enough bytes in common are the same string.
    string_of = np.full(len(joined), -1)
    string_of[spread(starts, strings)] = np.arange(strings.sum())
    order = suffix_array(joined, LENGTH)
    order = order[string_of[order] >= 0]
    group = np.cumsum(~repeats(joined, order, LENGTH)) - 1
    owner = np.repeat(first_doc, strings)[string_of[order]]
    least = np.minimum.reduceat(owner, np.flatnonzero(np.diff(group, prepend=-1)))
    first_of_string = np.empty(strings.sum(), np.int64)
    first_of_string[string_of[order]] = least[group]

    which = spread((np.cumsum(strings) - strings)[distinct], counts)
    return ranges(docs, places, first_of_string[which] < np.repeat(docs, counts), counts)


def dealt(docs: DataFrame) -> DataFrame:
    """The packed pieces of all texts by share, none of which grows with the corpus."""
    spark = docs.sparkSession
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).head()[0]
    # Pieces overlap: together they are about 3.5 times as long as the texts.
    shares = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size * 7 // 2 // SHARE + 1)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(deal(shares, frequent_words(docs, size)), PIECES)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges of each document that an earlier one holds too: ``doc_id``, ``start``, ``end``; they may overlap."""
    # What a task knows to be repeated needs no sorting together.
    local = F.when(F.col("share") < 0, F.monotonically_increasing_id()).otherwise(0)
    return dealt(docs).groupBy("share", local.alias("part")).applyInArrow(sort_share, FOUND)


def with_removed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every document.

    A byte is removed if it lies in a string of 50 bytes that also starts in a
    document with a smaller ``doc_id``.  ``n_spans`` counts the runs of
    removed bytes; the digest is of the bytes that are left.  Texts are taken
    as UTF-8; a missing text is empty.  Documents without an id are kept whole;
    rows with the same id are judged alike.  Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    found = repeated_ranges(texts.where("doc_id is not null and text is not null"))
    by_document = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def squeeze(texts: pa.Array) -> pa.Array:
        return pa.array([pack(np.frombuffer((t.as_py() or "").encode(), np.uint8)) for t in texts], pa.binary())

    def remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return pa.array([kept_part(unpack(t.as_py(), np.uint8).tobytes(), r) for t, r in zip(texts, ranges, strict=True)], pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    cut_out = F.arrow_udf(remove, "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>").asNondeterministic()
    # The texts move to where their ranges are, compressed.
    texts = texts.select("doc_id", F.arrow_udf(squeeze, "binary").asNondeterministic()("text").alias("text"))
    whole = texts.join(stored(by_document, "repeated-text"), "doc_id", "left").select("doc_id", cut_out("text", "ranges").alias("r"))
    return whole.select("doc_id", "r.n_bytes", "r.n_removed", "r.n_spans", F.sha2("r.kept", 256).alias("kept_sha256"))


def kept_part(text: bytes, ranges: pa.Scalar) -> dict:
    """A text without the given ranges, and what was removed."""
    if not ranges.is_valid:
        return {"n_bytes": len(text), "n_removed": 0, "n_spans": 0, "kept": text}
    starts, ends = (np.asarray(ranges.values.field(k)) for k in (0, 1))
    change = np.bincount(starts, minlength=len(text) + 1) - np.bincount(ends, minlength=len(text) + 1)
    gone = np.cumsum(change)[:-1] > 0
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return {"n_bytes": len(text), "n_removed": int(gone.sum()), "n_spans": spans, "kept": np.frombuffer(text, np.uint8)[~gone].tobytes()}
