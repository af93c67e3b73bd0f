"""Score texts for toxicity with a classifier taught by many weak voters.

No single word list or pattern is right about every text.  Lists of words
that stand out in texts marked toxic, patterns of shouting and noise, and
the person who marked the text each vote on a sample of texts.  A generative model finds how often each
voter is right and which of them only repeat each other, and gives every
text of the sample a chance of being toxic.  A linear classifier learns those
chances from the words and scores the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm.wordhash import ALPHANUMERIC, BYTE_VALUES, LOWER, byte_class, stretch_hashes, text_blocks, words

#: Texts of each label that the model is fitted on, at most.
SAMPLE = 4000
#: Words and word beginnings are hashed to this many features.
FEATURE_BITS = 20
#: Word lists that vote, the features in each, and the features that the classifier may use.
LISTS, LIST_LENGTH, USED = 24, 8, 4096
#: The classifier takes one feature for so many texts of the sample.
TEXTS_PER_FEATURE = 4
#: From this score on, a text counts as toxic.
TOXIC = 0.3

UPPER_CASE, LETTERS = byte_class(range(0x41, 0x5B)), byte_class([*range(0x41, 0x5B), *range(0x61, 0x7B)])
CRIES, SIGNS = byte_class(b"!"), byte_class(b"#$%&*@^~|<>=_{}[]\\")


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of texts, and their first 4 and 6 bytes, as feature numbers with the text of each."""
    starts, ends, hashes, first = words(data, offsets, ALPHANUMERIC)
    lower = BYTE_VALUES[LOWER][data]
    parts = [hashes, *(stretch_hashes(lower, starts, np.minimum(starts + n, ends)) ^ np.uint64(n) for n in (4, 6))]
    numbers = np.concatenate(parts) >> np.uint64(64 - FEATURE_BITS)
    return numbers.astype(np.int64), np.tile(np.repeat(np.arange(len(offsets) - 1), np.diff(first)), len(parts))


def patterns(data: np.ndarray) -> list[int]:
    """Votes of the pattern voters on one text: shouting, exclamations, signs and line noise."""
    upper, letters = UPPER_CASE[data].sum(), LETTERS[data].sum()
    cries, signs = CRIES[data].sum(), SIGNS[data].sum()
    return [int(2 * upper > letters), int(50 * cries > len(data) > 0), int(50 * signs > len(data) > 0), int(10 * signs > len(data) > 0)]


def evidence(texts: pa.Array) -> pa.Array:
    """The distinct features of each text and its pattern votes."""
    rows = []
    for _, data, offsets in text_blocks(texts):
        numbers, of_text = features(data, offsets)
        order = np.argsort(of_text, kind="stable")
        bounds = np.searchsorted(of_text[order], np.arange(len(offsets)))
        for t in range(len(offsets) - 1):
            own = np.unique(numbers[order[bounds[t] : bounds[t + 1]]])
            rows.append({"features": own, "patterns": patterns(data[offsets[t] : offsets[t + 1]])})
    return pa.array(rows, pa.struct([("features", pa.list_(pa.int64())), ("patterns", pa.list_(pa.int64()))]))


def word_lists(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each feature the number of its word list, or -1.

    The lists share out the features that stand out most in toxic texts.
    """
    inside = np.bincount(columns, toxic[rows], 1 << FEATURE_BITS)
    outside = np.bincount(columns, 1 - toxic[rows], 1 << FEATURE_BITS)
    lift = np.log((inside + 0.5) / (toxic.sum() + 1)) - np.log((outside + 0.5) / ((1 - toxic).sum() + 1))
    worth = np.where((inside >= 3) & (lift > 1), inside * lift, 0)
    best = np.argsort(-worth, kind="stable")[: LISTS * LIST_LENGTH]
    lists = np.full(1 << FEATURE_BITS, -1)
    lists[best] = np.where(worth[best] > 0, np.arange(len(best)) % LISTS, -1)
    return lists


def label_model(votes: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Chance that each text is toxic, from the votes alone (texts x voters, 0 or 1).

    Expectation-maximisation over two classes, in each of which every voter
    has its own chance to fire.  The first voter, the person, says which class is
    the toxic one, and keeps a full say.  Voters that fire together more than the class
    explains share one say: each counts by the inverse of its correlations.
    """
    chance = np.where(votes[:, 0] > 0, 0.9, 0.1)
    say = np.ones(votes.shape[1])
    for _ in range(rounds):
        share = np.clip(chance.mean(), 0.01, 0.99)
        odds = np.full(len(votes), np.log(share / (1 - share)))
        fires = [(w @ votes + 0.1) / (w.sum() + 1) for w in (chance, 1 - chance)]
        odds += votes @ (say * np.log(fires[0] / fires[1]))
        odds += (1 - votes) @ (say * np.log((1 - fires[0]) / (1 - fires[1])))
        rest = votes - np.outer(chance, fires[0]) - np.outer(1 - chance, fires[1])
        spread = np.sqrt((rest**2).mean(0)) + 1e-6
        say = 1 / np.maximum(np.abs(rest.T @ rest / len(votes) / np.outer(spread, spread)).sum(0), 1)
        say[0] = 1
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def linear_fit(rows, columns, n_columns: int, chance: np.ndarray, rounds: int = 150) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on soft labels, by accelerated gradient steps."""
    weights, moving, base, base_moving = np.zeros(n_columns), np.zeros(n_columns), 0.0, 0.0
    step = 4 / (np.bincount(rows, minlength=len(chance)).max(initial=0) + 1)
    for k in range(rounds):
        ahead, base_ahead = weights + k / (k + 3) * moving, base + k / (k + 3) * base_moving
        odds = np.bincount(rows, ahead[columns], len(chance)) + base_ahead
        miss = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - chance
        new = ahead - step * (np.bincount(columns, miss[rows], n_columns) / len(chance) * 20 + 1e-3 * ahead)
        new_base = base_ahead - step * miss.mean() * 20
        weights, moving, base, base_moving = new, new - weights, new_base, new_base - base
    return weights, base


@dataclass(frozen=True)
class Model:
    """A fitted classifier: one weight for each feature, most of them 0, and an intercept."""

    weights: np.ndarray
    base: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Scores from 0 to 1, over all words of each text."""
        scores = [np.empty(0)]
        for _, data, offsets in text_blocks(texts):
            numbers, of_text = features(data, offsets)
            telling = np.flatnonzero(self.weights[numbers])
            pairs = np.unique((of_text[telling] << FEATURE_BITS) + numbers[telling])
            odds = np.bincount(pairs >> FEATURE_BITS, self.weights[pairs & ((1 << FEATURE_BITS) - 1)], len(offsets) - 1)
            scores.append(1 / (1 + np.exp(-np.clip(odds + self.base, -30, 30))))
        return pa.array(np.concatenate(scores))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit a model on at most ``sample`` texts of each label.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows without either are
    left out.  Without any toxic text, every text scores 0.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null")
    chosen = [marked.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for t in (0, 1)]
    texts = docs.select("doc_id", "text").join(chosen[0].union(chosen[1]), "doc_id")
    read = F.arrow_udf(evidence, "struct<features: array<bigint>, patterns: array<bigint>>").asNondeterministic()
    seen = texts.select("toxic", read("text").alias("e")).select("toxic", "e.*").toArrow()
    toxic = np.asarray(seen["toxic"], float)
    if not toxic.any():
        return Model(np.zeros(1 << FEATURE_BITS), -30.0)
    found = seen["features"].combine_chunks()
    columns = np.asarray(found.flatten())
    rows = np.repeat(np.arange(len(toxic)), np.asarray(found.value_lengths()))

    lists = word_lists(rows, columns, toxic)
    listed = np.flatnonzero(lists[columns] >= 0)
    votes = np.zeros((len(toxic), LISTS))
    votes[rows[listed], lists[columns[listed]]] = 1
    chance = label_model(np.hstack([toxic[:, None], votes, np.array(seen["patterns"].to_pylist(), float)]))

    # The classifier uses the features that tell most about the chances.
    count = np.bincount(columns, minlength=1 << FEATURE_BITS)
    apart = np.bincount(columns, chance[rows] - chance.mean(), 1 << FEATURE_BITS) ** 2 / (count + 5)
    # Few texts can't tell the worth of many features.
    used = np.argsort(-apart, kind="stable")[: min(USED, len(toxic) // TEXTS_PER_FEATURE + 1)]
    place = np.full(1 << FEATURE_BITS, -1)
    place[used] = np.arange(len(used))
    kept = np.flatnonzero(place[columns] >= 0)
    fitted, base = linear_fit(rows[kept], place[columns[kept]], len(used), chance)
    weights = np.zeros(1 << FEATURE_BITS)
    weights[used] = fitted
    # The sample may have more toxic texts than their share of all labels, which the intercept makes up for.
    held = {row["toxic"]: row["count"] for row in marked.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    sampled = np.bincount(toxic.astype(int), minlength=2)
    if sampled.all():
        base += np.log(held[1] / held[0] * sampled[0] / sampled[1])
    return Model(weights, base)


def toxicity(spark: SparkSession, text: Column, model: Model) -> Column:
    """Score of ``text`` from 0 to 1; a missing text scores as an empty one."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return sent.value.score(texts)

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``TOXIC`` on) of every document.

    The model learns from labels of documents that aren't held out.  Repeated
    rows and missing ids are kept as they are; other columns are ignored.
    """
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(docs.sparkSession, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``TOXIC``, unchanged."""
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(toxicity(docs.sparkSession, docs["text"], model) < TOXIC)
