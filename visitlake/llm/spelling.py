"""Group words with their spelling variants, through an index of grams of varying length.

A dictionary holds the letter sequences that many words share.  A word is cut
into overlapping grams, one from each letter on; a gram grows until the
dictionary lacks it, so common letters make long grams and rare ones short
grams.  One changed letter affects only the grams around it.  For each place
where a word may be changed, the grams that stay as they are name one list of
the index, so a near word must stand in one of the same lists.  The lists are
merged, and the words that meet there are compared letter by letter.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import stored
from visitlake.llm.wordhash import FACTOR, mixed, stretch_hashes

#: Least and greatest length of a gram.  Words need one letter less than both together.
SHORTEST, LONGEST = 3, 5
#: The dictionary has the grams that make up at least one in so many of all; so it has no more entries.
ENTRIES = 50_000
#: From this length on, two near words are only sought by the half that they share.
LONG = 48
#: Letters of words that a task merges at a time.
CELL = 5_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "\0"


def count_words(docs: DataFrame, letters: str = "A-Za-zÀ-ÿ", shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and ``n`` of all words with ``shortest`` letters and ``least`` occurrences or more.

    Words are runs of ``letters`` in the column ``text``; A-Z count as a-z.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{shortest},}}+"), F.lit(0))
    counted = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    counted = counted.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least)


def letters_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each letter of some words, each followed by an end mark; where words start, and their lengths."""
    lengths = np.asarray(pc.utf8_length(words), np.int64)
    text = END.join([*words.to_pylist(), ""])
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return mixed((letters + np.uint64(1)) * np.uint64(FACTOR)), np.cumsum(lengths + 1) - lengths - 1, lengths


def common_grams(words: DataFrame) -> np.ndarray:
    """The dictionary, as sorted hashes: grams, shorter than the longest, that at least one in ``ENTRIES`` places has."""
    marked = F.concat("word", F.lit(END))

    def of_size(size: int):
        return F.transform(F.sequence(F.lit(1), F.length(marked) - size + 1), lambda p: F.substring(marked, p, F.lit(size)))

    grams = F.concat(*[of_size(size) for size in range(SHORTEST, LONGEST)])
    counted = stored(words.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("held")), "grams")
    places = counted.agg(F.sum("held")).head()[0] or 0
    common = counted.where(F.col("held") * ENTRIES >= places).select("gram").toArrow()["gram"].combine_chunks()
    values, starts, lengths = letters_of(common.cast(pa.string()))
    return np.sort(stretch_hashes(values, starts, starts + lengths))


def lists_of(words: pa.Array, common: np.ndarray) -> pa.Array:
    """The lists of the index that hold each word.

    A list is named by the greater length of two near words and by the letters
    that they share: up to the end of the last gram before the change, and from
    the first gram after it on.
    """
    values, starts, lengths = letters_of(words)
    place = np.arange(len(values))
    start, length = np.repeat(starts, lengths + 1), np.repeat(lengths, lengths + 1)
    end = start + length
    # Grams grow as long as the dictionary has them; the end mark may be their last letter.
    grams = np.flatnonzero(place + SHORTEST <= end + 1)
    reach = grams + SHORTEST
    for size in range(SHORTEST, LONGEST):
        growing = np.flatnonzero((reach == grams + size) & (reach <= end[grams]))
        known = np.isin(stretch_hashes(values, grams[growing], reach[growing]), common)
        reach[growing[known]] += 1
    last = np.zeros(len(values), np.int64)
    whole = reach[reach <= end[grams]]
    last[whole] = whole
    before = np.maximum(np.maximum.accumulate(last), start)

    def named(greater: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        after = np.where(after + SHORTEST <= end + 1, after, end)
        half = greater // 2
        later, long = place - start >= half, greater > LONG
        # In the first half of a long word any change leaves the second half, and the other way round.
        ends = np.where(long, np.where(later, start + half, start), before)
        begins = np.where(long, np.where(later, end, end - (greater - half - 1)), after)
        left, right = stretch_hashes(values, start, ends), stretch_hashes(values, begins, end)
        return mixed(left + right * np.uint64(FACTOR) + greater.astype(np.uint64)), ~long | (place == start) | (place == start + half)

    # The letter at a place is replaced or removed, or a letter is put in before it.
    (changed, few), (longer, some) = named(length, np.minimum(place + 1, end)), named(length + 1, place)
    kept = np.stack([few & (place < end), some], axis=1).ravel()
    lists = np.stack([changed, longer], axis=1).ravel()[kept]
    offsets = np.concatenate([[0], np.cumsum(np.add.reduceat(kept, 2 * starts))]) if len(starts) else [0]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(lists.view(np.int64)))


def one_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words differ by exactly one letter, row by row.

    Words are rows of code points, filled up with 0; ``b`` has as many letters as ``a`` or one more.
    """
    differ = a != b
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])[:, None]
    places = np.arange(a.shape[1])
    replaced = ~(differ & (places > first)).any(axis=1)
    rest = np.concatenate([b[:, 1:], np.zeros((len(b), 1), b.dtype)], axis=1)
    put_in = ~((a != rest) & (places >= first)).any(axis=1)
    longer = (b != 0).sum(axis=1) > (a != 0).sum(axis=1)
    return (first[:, 0] < a.shape[1]) & np.where(longer, put_in, replaced)


def near_pairs(lists: np.ndarray, words: list[str], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that differ by one letter from another of the same list; lists and their lengths are sorted."""
    width = int(lengths.max(initial=1))
    letters = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    pairs = [np.empty((2, 0), np.int64)]
    active, step = np.arange(len(lists)), 1
    while len(active):
        # Each word against the one so many places on, as long as that is in the same list.
        active = active[active + step < len(lists)]
        active = active[lists[active + step] == lists[active]]
        some = active[lengths[active + step] - lengths[active] <= 1]
        near = some[one_apart(letters[some], letters[some + step])]
        pairs.append(np.stack([near, near + step]))
        step += 1
    a, b = np.concatenate(pairs, axis=1)
    return np.concatenate([a, b]), np.concatenate([b, a])


def merge_lists(part: pa.Table) -> pa.Table:
    """Words of the same list that differ by one letter, each with the other as ``near`` and its count.

    ``part`` has ``list``, ``word`` and ``n``.
    """
    words = part["word"].combine_chunks()
    lists, counts, lengths = np.asarray(part["list"]), np.asarray(part["n"]), np.asarray(pc.utf8_length(words))
    order = np.lexsort((lengths, lists))
    same = lists[order[1:]] == lists[order[:-1]]
    order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    ends = np.flatnonzero(np.append(np.diff(lists[order]) != 0, True))[: len(order)]
    longest = np.repeat(lengths[order[ends]], np.diff(ends, prepend=-1))
    found = []
    for some in (order[longest <= LONG], order[longest > LONG]):  # apart, as one long word makes all rows of letters wide
        one, other = near_pairs(lists[some], words.take(pa.array(some)).to_pylist(), lengths[some])
        found.append(pa.table({"word": words.take(pa.array(some[one])), "near": words.take(pa.array(some[other])), "near_n": counts[some[other]]}))
    return pa.concat_tables(found)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: every two words that differ by one letter, in both directions.

    ``words`` has ``word``, once each, and ``n``.  Words need seven letters or more.
    """
    sent = words.sparkSession.sparkContext.broadcast(common_grams(words))

    @F.arrow_udf("array<bigint>")
    def lists(some: pa.Array) -> pa.Array:
        return lists_of(some, sent.value)

    length = F.length("word").cast("long")
    cells = (words.agg(F.sum(length * F.when(length > LONG, 4).otherwise(2 * length + 1))).head()[0] or 0) // CELL + 1
    entries = words.select("word", "n", F.explode(lists("word")).alias("list"))
    merged = entries.groupBy(F.pmod("list", F.lit(cells))).applyInArrow(merge_lists, "word string, near string, near_n bigint")
    return merged.distinct()


def variants(docs: DataFrame, ratio: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of the words in the column ``text``.

    Words have seven letters and two occurrences (``n``) or more; those that
    differ by one letter put in, left out or replaced are near, ``n_near`` in
    number.  A word's ``form`` is the most frequent near word (of several the
    first in code point order) if that is at least ``ratio`` times as frequent
    as the word itself, else missing.  ``root`` is where the forms lead in the end: the
    word itself if it has no form.  Missing texts have no words; other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    words = stored(count_words(docs), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    form = F.when(-F.col("best.rank") >= F.col("n") * ratio, F.struct(F.col("best.near").alias("word"), (-F.col("best.rank")).alias("n")))
    known = words.join(near, "word", "left").withColumn("form", form)
    known = stored(known.select("word", "form.word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form.n").toDF("word", "form", "n", "n_near", "form_n"), "variants")

    # Forms grow more frequent by ``ratio`` at each step, so few steps lead to any root.
    most = known.agg(F.max("n")).head()[0] or 1
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio))))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    result = known.join(roots, "word", "left")
    return result.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
