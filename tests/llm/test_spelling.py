"""Spelling variants against a comparison of all words; the words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from visitlake.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one letter put in, left out or replaced makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list) -> set[tuple]:
    found = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in found.items() if len(w) >= 7 and n >= 2}
    forms, rows = {}, set()
    for word, n in words.items():
        others = [(-words[w], w) for w in words if near(w, word)]
        best = min(others, default=(0, None))
        forms[word] = best[1] if others and -best[0] >= 10 * n else None
        rows.add((word, forms[word], n, len(others), -best[0] if forms[word] else None))

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {(word, form, root(word), n, count, form_n) for word, form, n, count, form_n in rows}


def changed(word: str, draw: random.Random) -> str:
    i, letter = draw.randrange(len(word) + 1), draw.choice("abéÿ×")
    return draw.choice([word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :], word[:i] + word[i + 1 :]])


@pytest.mark.parametrize("alphabet", ["ab", "abcdefghij"])
def test_variants_equal_those_of_a_full_comparison(spark, alphabet):
    draw = random.Random(len(alphabet))
    words = ["".join(draw.choice(alphabet) for _ in range(draw.randint(7, 12))) for _ in range(30)]
    words += [changed(w, draw) for w in words for _ in range(4)]
    words += [changed(w, draw) for w in words]
    texts = [" ".join([w] * draw.choice([1, 2, 3, 25, 400])) for w in words]
    long = ["".join(draw.choice(alphabet) for _ in range(n)) for n in (46, 47, 48, 49, 50, 51, 300)]
    texts += [" ".join([w, changed(w, draw), changed(w, draw), w[:-1], w[1:]] * draw.randint(2, 30)) for w in long]
    texts += [None, "", "Éclairs éclairs ÉCLAIRS eclairs Eclairs", "tooshort " * 2, "short short", "ab1cdefghi-abcdefghi_abcdefghi " * 2, "x" * 3000 + " " + "x" * 3000 + " " + "x" * 2999]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = [tuple(r) for r in spelling.variants(docs).collect()]
    assert sorted(found, key=str) == sorted(expected(texts), key=str)


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
