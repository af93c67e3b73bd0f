"""Find runs of words that repeat with a fixed period, and collapse them to one period.

Each text is read word by word along the diagonals of its comparison with
itself: a word that equals the one ``q`` words earlier adds to the match
length of lag ``q``, and a diagonal that ends with enough matches is a run.
Most diagonals never matter, so they are kept sparse.  A lag of more than
``scale / 2`` and at most ``scale`` words (a power of two) is active only
where the last ``scale`` words stood exactly so much earlier, and nowhere
nearer.  Every word thus adds to one lag of each scale at most, however
often it occurs, and the time grows with ``n log n``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
FOUND = f"struct<n_words: bigint, runs: {RUNS}, collapsed: string>"

#: Words that are searched together; a longer text is searched alone.
BLOCK_WORDS = 400_000


def earlier(places: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places whose name came before, how long ago, and the places and numbers of all names that come twice."""
    order = np.argsort(names, kind="stable")
    same = names[order[1:]] == names[order[:-1]]
    numbers = np.concatenate([[0], np.cumsum(~same)])
    twice = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    sorted_places = places[order]
    again, lag = sorted_places[1:][same], np.diff(sorted_places)[same]
    return again, lag, sorted_places[twice], numbers[twice]


def find_runs(words: np.ndarray, shortest: int, repeats: int) -> np.ndarray:
    """Start, length and period of all runs, sorted by start, then period.

    ``words`` has equal numbers for equal words.  A run is a stretch with the
    smallest period ``q``, as long as it can be, of at least ``shortest`` words
    and ``repeats`` (3 or more) times ``q``.
    """
    found = []
    places, names, scale = np.arange(len(words)), words, 1
    while len(places) > 1:
        again, lag, places, numbers = earlier(places, names)
        near = (2 * lag > scale) & (lag <= scale)
        order = np.argsort(again[near])
        again, lag = again[near][order], lag[near][order]
        # The match length of a lag grows from word to word until the diagonal ends.
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(again) != 1) | (np.diff(lag) != 0)])[: len(again)])
        period = lag[begins]
        length = np.diff(np.append(begins, len(again))) + scale - 1 + period
        start = again[begins] - scale + 1 - period
        enough = length >= np.maximum(shortest, repeats * period)
        found.append(np.stack([start, length, period], axis=1)[enough])
        # Twice as many words can come again only if both halves do.
        own = np.full(len(words), -1)
        own[places] = numbers
        ends = places[places >= scale]
        ends = ends[own[ends - scale] >= 0]
        places, names = ends, own[ends - scale] * len(words) + own[ends]
        scale *= 2
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def blocks(texts: pa.Array) -> Iterator[tuple[list[list[bytes]], np.ndarray]]:
    """The words of some texts, and a number for each; texts have no numbers in common."""
    split: list[list[bytes]] = []
    numbers: list[int] = []
    known = 0
    for text in texts:
        words = (text.as_py() or "").encode().split()
        own = {word: known + k for k, word in enumerate(dict.fromkeys(words))}
        known += len(own)
        numbers += map(own.__getitem__, words)
        split.append(words)
        if len(numbers) >= BLOCK_WORDS:
            yield split, np.array(numbers, np.int64)
            split, numbers, known = [], [], 0
    if split:
        yield split, np.array(numbers, np.int64)


def collapse(texts: pa.Array, shortest: int, repeats: int) -> pa.Array:
    """Word count, runs and what is left of each text, as structs of type ``FOUND``."""
    rows = []
    for split, numbers in blocks(texts):
        runs = find_runs(numbers, shortest, repeats)
        first = np.concatenate([[0], np.cumsum([len(words) for words in split])])
        # Of each run only the first period stays.
        change = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(change) == 0
        bounds = np.searchsorted(runs[:, 0], first)
        for t, words in enumerate(split):
            own = runs[bounds[t] : bounds[t + 1]]
            if len(own):
                words = [words[k] for k in np.flatnonzero(kept[first[t] : first[t + 1]])]
            spans = [{"start": s - first[t], "length": n, "period": q} for s, n, q in own]
            rows.append({"n_words": first[t + 1] - first[t], "runs": spans, "collapsed": b" ".join(words).decode()})
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())]))


def periodic(text: Column, shortest: int = 6, repeats: int = 4) -> Column:
    """The periodic runs of ``text``, as a struct of type ``FOUND``.

    Words are parted by ASCII white space and numbered from 0.  A run is a
    stretch of words with the smallest period ``q``, at least ``shortest`` and
    ``repeats`` times ``q`` words long, that can't be longer at either end.
    ``collapsed`` has the words that no run repeats, joined by blanks: of each
    run only the first ``q`` words stay.  A missing or blank text has no words.
    """
    if repeats < 3:
        raise ValueError("a run needs at least three repeats")

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return collapse(texts, shortest, repeats)

    return search.asNondeterministic()(text)


def with_runs(docs: DataFrame, shortest: int = 6, repeats: int = 4) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every document.

    Repeated rows and missing ids are kept as they are; other columns are ignored.
    """
    return docs.select("doc_id", periodic(F.col("text"), shortest, repeats).alias("found")).select("doc_id", "found.*")


def summary(found: DataFrame) -> DataFrame:
    """The number of runs of each document, its longest run, and digests of all runs and of what is left.

    The longest run is the first of those with most words, by start, then
    period; ``exponent_milli`` tells how often its period fits, in thousandths.
    """
    ranked = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    longest = F.array_max(ranked)["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("*", longest.alias("longest")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
