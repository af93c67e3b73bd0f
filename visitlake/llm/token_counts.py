"""Count the tokens that a byte-level BPE vocabulary gives for each text.

Only counts are needed, so no token is looked up: each piece of text starts
as one symbol per byte and every merge takes one symbol away.
"""

from __future__ import annotations

import heapq
import json
import re

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Splits a text into the pieces within which bytes may merge.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: White space side by side, which may share a piece, and blanks that begin a piece for certain.
TOUCHING = re.compile(r"\s\s")
APART = re.compile(r"(?<=\S) (?=\S)")

#: Most words whose counts a worker remembers, and their greatest length.
REMEMBERED, REMEMBERED_LENGTH = 1_500_000, 40


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_merges(path: str) -> tuple[dict[int, int], list[int], list[str]]:
    """The merges and the special tokens of a ``tokenizers`` JSON file.

    Symbols are numbered, the bytes first.  The merges map a pair ``(a << 32) + b``
    to its rank; the list has the symbol that each merge makes, by rank.
    """
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    numbers = {symbol: b for b, symbol in enumerate(byte_symbols())}
    ranks, made = {}, []
    for rank, merge in enumerate(saved["model"]["merges"]):
        a, b = merge.split(" ") if isinstance(merge, str) else merge
        made.append(numbers.setdefault(a + b, len(numbers)))
        ranks[(numbers[a] << 32) + numbers[b]] = rank
    return ranks, made, [token["content"] for token in saved["added_tokens"]]


def count_merged(text: bytes, ranks: dict[int, int], made: list[int]) -> int:
    """Symbols left after merging the adjacent pair of lowest rank, again and again.

    The symbols form a linked list; a heap holds the pairs that can merge, the
    lowest rank first, then the leftmost.  A pair that has changed since it was
    pushed no longer has its rank and is skipped.
    """
    symbols = list(text)
    left = len(symbols)
    after, before = [*range(1, left), -1], [*range(-1, left - 1)]
    heap = []
    for i in range(left - 1):
        if (rank := ranks.get((symbols[i] << 32) + symbols[i + 1])) is not None:
            heap.append((rank << 32) + i)
    heapq.heapify(heap)
    while heap:
        first = heapq.heappop(heap)
        rank, i = first >> 32, first & 0xFFFFFFFF
        j = after[i]
        if j < 0 or ranks.get((symbols[i] << 32) + symbols[j]) != rank:
            continue
        symbol = symbols[i] = made[rank]
        after[i] = k = after[j]
        after[j] = symbols[j] = -1
        left -= 1
        if k >= 0:
            before[k] = i
            if (rank := ranks.get((symbol << 32) + symbols[k])) is not None:
                heapq.heappush(heap, (rank << 32) + i)
        h = before[i]
        if h >= 0 and (rank := ranks.get((symbols[h] << 32) + symbol)) is not None:
            heapq.heappush(heap, (rank << 32) + h)
    return left


class TokenCounter:
    """Counts the tokens of texts; remembers the counts of words."""

    def __init__(self, ranks: dict[int, int], made: list[int], special: list[str]):
        self.ranks, self.made = ranks, made
        longest_first = sorted(special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)")
        self.known: dict[str, int] = {}

    def count_part(self, part: str) -> int:
        """Tokens of a text without special tokens."""
        return sum(count_merged(piece.encode(), self.ranks, self.made) for piece in PIECE.findall(part))

    def remember(self, word: str) -> int:
        """Tokens of a word with the space before it."""
        count = self.count_part(" " + word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's string counts as one."""
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            first, *words = APART.split(part) if TOUCHING.search(part) else part.split(" ")
            total += self.count_part(first)
            counts = list(map(self.known.get, words))
            if None in counts:
                counts = [self.remember(w) if c is None else c for w, c in zip(words, counts, strict=True)]
            total += sum(counts)
        return total


_counters: dict[str, TokenCounter] = {}


def counter_of(vocabulary: Broadcast) -> TokenCounter:
    """This worker's counter, kept from task to task."""
    path, merges = vocabulary.value
    if path not in _counters:
        _counters.clear()
        _counters[path] = TokenCounter(*merges)
    return _counters[path]


def token_count(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """Number of tokens of ``text``; a missing text has none.

    The vocabulary's merges (a fixed table of the file's size) are sent to every executor.
    """
    vocabulary = spark.sparkContext.broadcast((vocabulary_path, read_merges(vocabulary_path)))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = counter_of(vocabulary)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document.

    A missing text counts as empty.  Repeated rows and missing ids are kept
    as they are; other columns are ignored.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, F.col("text"), vocabulary_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
