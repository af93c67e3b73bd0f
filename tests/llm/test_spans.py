"""Secrets and personal data of known form against a plain search; all values are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from visitlake.llm import personal_data_scan, secret_scan

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def luhn(text: str) -> bool:
    number = [int(d) for d in re.findall("[0-9]", text)][::-1]
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(number)) % 10 == 0


def digits_of(text: str) -> int:
    return len(re.findall("[0-9]", text))


SECRETS = {
    "assign": (ASSIGNED, lambda m: len(m[2]) >= 8),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= digits_of(m[0]) <= 19 and luhn(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= digits_of(m[0]) <= 15),
}
PIECES = {
    "secrets": ["token", "API_KEY", "apikey", ":", " = ", '"', "'", "AKIA", "B2C3D4E5F6G7", "0123456789abcdef", "dead", "xyz", "é", " ", "=", "\n"],
    "personal": ["me@a.b", "@", ".", "10.0.0.1", "255", "300", "4111 1111 1111 1111", "411", "-", "+", "+49 (30) 123456", "1", " ", "x", "é", "\n", "0"],
}


def listed(text: str, kinds: dict) -> tuple[list[int], str]:
    found = []
    for k, (name, (pattern, keep)) in enumerate(kinds.items()):
        found += [(m.start(), k, m.end(), name) for m in re.finditer(pattern, text) if keep(m)]
    return [sum(f[1] == k for f in found) for k in range(len(kinds))], ",".join(f"{name}:{a}:{b}" for a, _, b, name in sorted(found))


@pytest.mark.parametrize("job", ["secrets", "personal"])
def test_spans_of_known_form_equal_a_plain_search(spark, job):
    draw = random.Random(21)
    texts = ["".join(draw.choice(PIECES[job]) for _ in range(draw.randint(0, 60))) for _ in range(1500)]
    texts.append("".join(draw.choice(PIECES[job]) for _ in range(4000)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = secret_scan.summary(secret_scan.find_secrets(docs)) if job == "secrets" else personal_data_scan.summary(personal_data_scan.find_personal_data(docs))
    kinds = SECRETS if job == "secrets" else PERSONAL
    for row in found.collect():
        counts, spans = listed(texts[row["doc_id"]], kinds)
        assert list(row)[1 : 1 + len(kinds)] == counts, texts[row["doc_id"]]
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def test_long_texts_take_time_in_proportion(spark):
    def seconds(job, text: str) -> float:
        docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
        start = time.monotonic()
        job(docs).agg(F.count("*")).collect()
        return time.monotonic() - start

    for job in (secret_scan.find_secrets, personal_data_scan.find_personal_data):
        for text in ("10.0.0.1 AKIAB2C3D4E5F6G7H8 room 12-3456 ", "漢字"):
            seconds(job, text)
            assert seconds(job, text * (400_000 // len(text))) < 40
