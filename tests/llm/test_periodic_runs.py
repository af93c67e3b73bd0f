"""Periodic runs against a direct search, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from visitlake.llm import periodic_runs

TEXTS = [None, "", " \t\n ", "a", "a a a a a", "a a a a a a", "x " + "a b " * 4 + "a", "a b " * 5 + "a a " * 4, "A a " * 9 + "é", "to be or not " * 300]


def smallest_period(words: list) -> int:
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[: len(words) - q])


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """All runs, found by trying every period at every place."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q) and smallest_period(words[start:end]) == q:
                found.append((start, end - start, q))
            start = end - q + 1
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    made = []
    for _ in range(300):
        parts = []
        for _ in range(draw.randint(1, 4)):
            period = [draw.choice("abc"[: draw.randint(1, 3)]) for _ in range(draw.randint(1, 9))]
            parts += (period * 9)[: draw.randint(1, 9 * len(period))]
        made.append(draw.choice([" ", "\n", "  "]).join(parts))
    return TEXTS + made


def test_runs_equal_those_of_a_direct_search(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string, collapsed string")
    found = {row["doc_id"]: row for row in periodic_runs.with_runs(docs.repartition(3)).collect()}
    digests = {row["doc_id"]: row for row in periodic_runs.summary(periodic_runs.with_runs(docs)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_of(words)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        left = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert [tuple(r) for r in found[i]["runs"]] == runs, text
        assert (found[i]["n_words"], found[i]["collapsed"]) == (len(words), left.decode())
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        exponent = 1000 * longest[1] // longest[2] if runs else None
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        digest = [hashlib.sha256(x).hexdigest() for x in (listed.encode(), left)]
        assert tuple(digests[i]) == (i, len(runs), *longest, exponent, *digest)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert periodic_runs.summary(periodic_runs.with_runs(empty)).count() == 0
    with pytest.raises(ValueError, match="three repeats"):
        periodic_runs.with_runs(empty, repeats=2)
