"""Corpus jobs against plain Python on small texts, all made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from visitlake.llm import (
    decontamination,
    line_chunks,
    mixing,
    neighbours,
    personal_data_scan,
    repeated_text,
    secret_scan,
    similar_texts,
    token_counts,
    toxicity,
    wordhash,
)
from visitlake.llm.suffixes import suffix_array

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n: int) -> str:
    """Made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "lo", "mi", "té", "su", "ra"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    shared = "\n".join(prose(900 + i, 9) for i in range(40))
    own = [prose(i, 60) for i in range(12)]
    odd = [None, "", " \n\t ", "one", "a b", "x" * 3000, "é" * 200, own[0], own[0], own[1] + " end", own[2].upper()]
    return [*own, *odd, *(f"{prose(50 + i, 12)}\n{shared}\n{prose(70 + i, 12)}" for i in range(3))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", [None, "a", "b", ""][i % 4], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(table):
    return {row["doc_id"]: row for row in table.collect()}


def test_tokens_are_those_of_the_tokenizer(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found, judge = by_id(token_counts.count_tokens(docs, path)), Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert found[i]["n_tokens"] == len(judge.encode(text or "", add_special_tokens=False).ids)
        assert found[i]["n_bytes"] == len((text or "").encode())
    counter = token_counts.TokenCounter(*token_counts.read_merges(path))
    for text in ("a   b \n\n c", "<|endoftext|>x<|endoftext|><|end", "it's 12 o'clock!!", "  　z\x1c"):
        assert counter.count(text) == len(judge.encode(text, add_special_tokens=False).ids)
    draw = random.Random(1)
    for _ in range(5000):  # white space of all kinds, next to blanks
        text = "".join(draw.choice([" ", " ", "\t", "\n", "\u00a0", "\u3000", "\x1c", "\x85", "a", "b'", "1", "."]) for _ in range(draw.randint(1, 12)))
        assert counter.count(text) == len(judge.encode(text, add_special_tokens=False).ids), repr(text)
    assert token_counts.count_tokens(empty, path).count() == 0


def shingles(text: str | None, n: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1))))


def linked(sets: list[frozenset], percent: int) -> list[int]:
    """The smallest document that each one reaches by links."""
    smallest = list(range(len(sets)))
    for _ in sets:
        before = smallest.copy()
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    smallest[i] = min(smallest[i], smallest[j])
        if smallest == before:
            break
    return smallest


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_link(docs, texts, n, percent):
    sets = [shingles(t, n) for t in texts]
    found = by_id(similar_texts.similar_documents(docs, n, str(percent / 100)))
    expected = [(len(s), c) for s, c in zip(sets, linked(sets, percent), strict=True)]
    assert [(found[i]["n_shingles"], found[i]["component_id"]) for i in range(len(sets))] == expected


def test_documents_of_a_frequent_ngram_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK", 7)
    monkeypatch.setattr(similar_texts, "CELL", 2000)
    draw, base, texts = random.Random(3), prose(1, 90).split(), []
    for i in range(60):  # near copies of one text, some too far from each other to link
        words = base.copy()
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(90)] = f"own{i}"
        texts.append(" ".join(words))
    texts += [f"{prose(100 + i, 25)} qu qa qe {prose(200 + i // 2, 60)}" for i in range(40)]
    draw.shuffle(texts)
    sets = [shingles(t, 3) for t in texts]
    found = by_id(similar_texts.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 3, "0.9"))
    assert [found[i]["component_id"] for i in range(len(sets))] == linked(sets, 90)


def test_search_finds_the_links_of_a_large_group():
    draw = random.Random(5)
    base = list(range(200))
    sets = [np.array(sorted({x if draw.random() > 0.06 else draw.randrange(10**6) for x in base}), np.uint64) for _ in range(60)]
    share = similar_texts.Fraction("0.9")
    groups, truth = similar_texts.Union(len(sets)), similar_texts.Union(len(sets))
    for i, j in similar_texts.search(sets, np.zeros(len(sets), int), share):
        groups.join(i, j)
    for i in range(len(sets)):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if common * 10 >= (len(sets[i]) + len(sets[j]) - common) * 9:
                truth.join(i, j)
    assert [groups.root(i) for i in range(60)] == [truth.root(i) for i in range(60)]


def test_benchmark_overlap(spark, docs, texts, empty):
    items = [(1, " ".join(texts[3 - 3].split()[10:40])), (2, "One!"), (3, None), (4, ""), (5, prose(999, 30)), (None, "a b")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    found = by_id(decontamination.contamination(docs, benchmark))
    for i, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for name, item in items:
            own = split(item)
            size = min(13, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= {*range(k, k + size)}
                    names |= {str(name)} if name is not None else set()
        row = found[i]
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(words), len(hit), len(names))
        assert row["items_sha256"] == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert decontamination.without_benchmark(docs.withColumnRenamed("lang", "overlap"), benchmark).columns[2] == "overlap"
    assert decontamination.contamination(empty, benchmark.limit(0)).count() == 0


def test_repeated_strings_are_removed(docs, texts, empty):
    found, seen = by_id(repeated_text.with_removed(docs)), set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {b for k, s in enumerate(strings) if s in seen for b in range(k, k + 50)}
        seen |= {*strings}
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        assert tuple(found[i])[1:] == (len(data), len(gone), spans, hashlib.sha256(kept).hexdigest())
    assert repeated_text.with_removed(empty).count() == 0


def test_texts_around_a_frequent_word_are_dealt_apart(spark, monkeypatch):
    draw = np.random.default_rng(5)
    # The word that comes before all others stands in every text.
    hashes = wordhash.mixed(np.frombuffer(b"".join(b"word%04d" % k for k in range(10_000)), "<u8").astype(np.uint64))
    word = "word%04d" % int(np.argmin(hashes))
    around = ["".join(chr(97 + c) for c in draw.integers(0, 26, 80)) for _ in range(600)]
    texts = [a[:40] + word + a[40:] for a in around]
    # Copies of the text before the word, after it, and on both sides.
    texts += [texts[1][:60] + around[2], around[3] + texts[4][35:], around[5] + texts[6][20:75] + around[7]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(repeated_text, "SHARE", 16_384)
    sizes = {}
    for row in repeated_text.dealt(docs).collect():
        sizes[row.share] = sizes.get(row.share, 0) + int.from_bytes(row.text[:8], "little")
    assert max(sizes.values()) < 2 * 16_384

    found, seen = by_id(repeated_text.with_removed(docs)), set()
    for i, text in enumerate(texts):
        strings = [text[k : k + 50] for k in range(len(text) - 49)]
        assert found[i]["n_removed"] == len({b for k, s in enumerate(strings) if s in seen for b in range(k, k + 50)})
        seen |= {*strings}
    assert sum(row["n_removed"] > 0 for row in found.values()) >= 3


def test_suffixes_are_in_order():
    draw = np.random.default_rng(3)
    for n in (1, 2, 40, 300):
        for letters in (1, 2, 5):
            text = draw.integers(97, 97 + letters, n).astype(np.uint8)
            order = suffix_array(text, 50)
            heads = [text.tobytes()[i : i + 50] for i in order]
            assert sorted(order.tolist()) == list(range(n)) and heads == sorted(heads)


def test_shared_passages_leave_all_but_the_first_document(docs, texts, empty):
    found = {row["doc_id"]: row["remaining"] for row in line_chunks.with_remaining(docs).collect()}
    first, *later = range(len(texts) - 3, len(texts))
    assert found[first]["text"] == texts[first] and found[0]["text"] == texts[0] and found[12]["text"] is None
    for i in later:
        assert found[i]["n_removed"] > 20 and found[i]["n_lines"] == 42
        kept = found[i]["text"].split("\n")
        assert kept[0] == texts[i].split("\n")[0] and kept[-1] == texts[i].split("\n")[-1]
    assert line_chunks.without_repeats(docs).columns == docs.columns
    assert line_chunks.with_remaining(empty).count() == 0


def test_short_shared_passages_leave_later_documents(spark):
    rows, expected = [], {}
    for n in range(1, 7):
        passage = [prose(100 * n + i, 9) for i in range(n)]
        for k, (before, after) in enumerate([(2, 2), (3, 1), (1, 0), (0, 2)]):
            own = [prose(5000 + 100 * n + 10 * k + i, 9) for i in range(before + after)]
            rows.append((10 * n + k, "\n".join([*own[:before], *passage, *own[before:]])))
            gone = n if k and n > 1 else 0  # a single repeated line stays
            left = "".join(f"{line}\n" for line in own) if gone else rows[-1][1]
            expected[10 * n + k] = (left.rstrip("\n"), before + n + after, gone)
    rows += [(100, "a\na\na"), (101, "b\nb\nb\nb\n"), (102, "\n")]
    expected |= {100: ("a\na\na", 3, 0), 101: ("b\nb", 4, 2), 102: ("", 1, 0)}
    found = line_chunks.with_remaining(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert {r["doc_id"]: (r["remaining"]["text"].rstrip("\n"), *r["remaining"][1:]) for r in found} == expected


def test_chunks_are_cut_alike_wherever_they_stand():
    passage = "\n".join(prose(8000 + i, 9) for i in range(40))
    alone, moved = line_chunks.lines(pa.array([passage, f"{prose(1, 9)}\n{prose(2, 5)}\n{passage}\n{prose(3, 9)}"]))
    shared = {*alone.chunks.tolist()} & {*moved.chunks.tolist()}
    assert len(alone.chunks) > 5 and len(shared) >= len(alone.chunks) - 2
    for text in (alone, moved):
        assert text.cuts[0] == 0 and text.cuts[-1] == len(text.pairs) == len(text.ends) - 1


def test_removed_lines_still_stand_in_an_earlier_text(spark):
    draw = random.Random(6)
    rows = [(i, "\n".join(draw.choice("ABCDEFGH") for _ in range(draw.randint(0, 9)))) for i in range(60)]
    rows = [(-3, "A,B"), (-2, "A,B,C"), (-1, "x,B,C,y"), *rows]
    rows = [(i, text.replace(",", "\n")) for i, text in rows]
    found = {r["doc_id"]: r["remaining"] for r in line_chunks.with_remaining(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [found[i]["text"].split("\n") for i in (-3, -2, -1)] == [["A", "B"], ["C"], ["x", "y"]]
    standing: set = set()
    for i, text in rows:
        kept = {*found[i]["text"].split("\n")}
        assert {*text.split("\n")} <= standing | kept
        standing |= kept


def test_pipeline_leaves_no_scraps_of_copies(spark):
    copied = ["\n".join(prose(7000 + 10 * i + k, 9) for k in range(10)) for i in range(20)]
    rows = [(i, copied[i % 20], "en", "a", None) for i in range(40)]
    found = by_id(corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, DOCS), ""))
    assert [found[i]["text"] for i in range(40)] == [*copied, *[""] * 20]


def test_mix_meets_its_targets(docs, texts, empty):
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(texts)
    assert sorted(tuple(r) for r in mixing.mix(docs.repartition(5)).collect()) == sorted(tuple(r) for r in rows)
    sources = {}
    for row in rows:
        assert 0 <= row["taken"] <= 2 * row["size"]
        sources.setdefault([None, "a", "b", ""][row["doc_id"] % 4], []).append(row)
    total = sum(row["size"] for row in rows)
    for own in sources.values():
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) < 1
        assert own[0]["target"] <= 2 * own[0]["source_size"]
    assert abs(sum(own[0]["target"] for own in sources.values()) - 1.5 * total) < 1
    ordered = mixing.in_training_order(docs.withColumnRenamed("lang", "moment"))
    assert ordered.columns == ["doc_id", "text", "document_moment", "source", "n_chars", "moment"]
    moments = [row["moment"] for row in ordered.collect()]
    assert moments == sorted(moments) and len(moments) == sum(len(row["moments"]) for row in rows)
    assert mixing.mix(empty).count() == 0


def test_secrets(spark, empty):
    draw = random.Random(4)
    # Made-up keys; one alone would say little about its class of strings.
    keys = ["".join(draw.choice("0123456789abcdefghijklmnopqrstuvwxyz") for _ in range(40)) for _ in range(30)]
    rows = [(0, f'é Token = "{"ab12" * 9}" x'), (1, "secret=token: abcdefghijk"), (2, "AKIA" + "B2" * 8), (3, None), (5, "an1onan1onan1onan1onan1on")]
    rows += [(10 + i, f"see {key} here") for i, key in enumerate(keys)]
    found = by_id(secret_scan.summary(secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string"))))
    assert found[0]["spans"] == "assign:2:47,hex:11:47" and found[1]["spans"] == "" and found[2]["spans"] == "access:0:20"
    assert sum(found[10 + i]["spans"] == "random:4:44" for i in range(30)) >= 27
    assert found[3]["spans"] == found[5]["spans"] == ""
    assert secret_scan.find_secrets(empty).count() == 0


def test_personal_data(spark, empty):
    # Addresses and numbers are made up; the last rows hold an identifier of no known form.
    rows = [(i, f"Please reach me: user{i}@example.com soon") for i in range(12)]
    rows += [(20, "at 10.0.0.300 or 10.0.0.30, card 4111 1111 1111 1111, +1 (017) 555-7713."), (21, None), (22, "Please reach me: KX-4471-2290 soon"), (23, "room number KX-4471-2291")]
    found = by_id(personal_data_scan.summary(personal_data_scan.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"))))
    assert found[20]["spans"] == "ip:17:26,card:33:52,phone:54:71"
    assert found[22]["spans"] == "learned:17:29" and found[23]["spans"] == found[21]["spans"] == ""
    assert personal_data_scan.find_personal_data(empty).count() == 0


def test_toxicity_on_held_out_texts(spark, empty):
    insults = ["grobat", "snurf", "plonkard"]  # made up
    rows = [(i, prose(i, 40) + (" " + " ".join(insults[: 1 + i % 3]) if i % 4 == 0 else ""), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(toxic)) for i, _, toxic in rows], "doc_id bigint, toxic int")
    found = by_id(toxicity.score_documents(docs, labels))
    held_out = [i for i in found if found[i]["held_out"]]
    assert sum(found[i]["predicted"] == rows[i][2] for i in held_out) >= 0.95 * len(held_out) > 50
    assert toxicity.score_documents(empty, labels).count() == 0
    assert toxicity.score_documents(docs, labels.limit(0)).agg({"score": "max"}).head()[0] < 0.01


def test_label_model_overrules_wrong_labels():
    draw = np.random.default_rng(2)
    truth = draw.random(2000) < 0.2
    wrong = draw.random(2000) < 0.05
    voters = [truth ^ wrong, *(draw.random(2000) < np.where(truth, 0.6, 0.02) for _ in range(12))]
    chance = toxicity.label_model(np.stack(voters, axis=1).astype(float))
    assert ((chance > 0.5) == truth)[wrong].mean() > 0.9 and ((chance > 0.5) == truth)[~wrong].mean() > 0.99


def test_nearest_vectors(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(600, 16)).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (620, [0.0] * 16), (640, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    hits = 0
    found: dict[int, list] = {}
    for row in neighbours.nearest(table, table["vec_id"] % 20 == 0, leaf=64, share=0.25).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    assert sorted(found) == list(range(0, 600, 20))
    for query, near in found.items():
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        hits += len({*near} & {*np.lexsort((np.arange(600), -np.round(scores, 9)))[:20].tolist()})
    assert hits >= 0.9 * 20 * len(found)
    assert neighbours.nearest(table.limit(0), table["vec_id"] % 20 == 0).count() == 0


def test_vectors_are_compared_with_those_of_their_length(spark):
    draw = np.random.default_rng(9)
    rows = [(i, draw.normal(size=3 if i in (20, 21) else 4).tolist()) for i in range(30)] + [(40, [float("nan")] * 9), (41, [0.0] * 7)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found: dict[int, set] = {}
    for row in neighbours.nearest(table, table["vec_id"] % 20 == 0, k=30).collect():
        found.setdefault(row["query_id"], set()).add(row["vec_id"])
    assert found == {0: {*range(1, 30)} - {20, 21}, 20: {21}}


def test_the_whole_pipeline(spark, scratch):
    insult = "grobat snurf plonkard"  # made up
    item = prose(4000, 40)
    toxic = {i: f"{prose(i, 60)} {insult}" for i in range(0, 400, 4)}
    rows = [(i, toxic.get(i, prose(i, 80)), "en", "ab"[i % 2], 1) for i in range(400)]
    passage = "\n".join(prose(5000 + i, 12) for i in range(6))
    rows += [(1000 + i, f"{prose(6000 + i, 80)}\n{passage}", "en", "a", 1) for i in range(5)]
    rows += [(2000 + i, prose(7000, 100) + f" end{i}", "en", "b", 1) for i in range(5)]
    rows += [(3000, f"{prose(8000, 60)} {item}", "en", "a", 1), (3001, None, None, None, None), (3002, "", "en", "a", 0)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(400)], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found: dict[int, set] = {}
    for row in corpus_pipeline.run(spark, scratch).collect():
        found.setdefault(row["doc_id"], set()).add(row["text"])
    assert len({*toxic} & {*found}) <= 5 and len({*range(400)} - {*toxic} - {*found}) <= 5
    assert found[1000] == {rows[400][1]} and all(found[i] == {f"{prose(5000 + i, 80)}\n"} for i in range(1001, 1005))
    assert 2000 in found and not {*found} & {2001, 2002, 2003, 2004, 3000}
