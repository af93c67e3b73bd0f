"""Find personal data: by its usual forms, then by the words that lead up to it.

E-mail addresses, network addresses, card and phone numbers have forms of
their own.  They also teach the words that announce such data ("reach me
at", "card no.").  Patterns of leading words and the values seen behind
them form a graph; scores pass back and forth between the two until good
patterns stand out, and those find identifiers of no known form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.llm.spans import SPAN, Kind, apart, digits, in_order, listed, with_spans
from visitlake.llm.storage import stored

BYTE = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def luhn(value: Column) -> Column:
    """Whether the digits of a text pass the checksum of card numbers."""
    number = F.reverse(digits(value))

    def weighted(place: Column) -> Column:
        digit = F.substring(number, place, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(place % 2 == 1, digit).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    places = F.sequence(F.lit(1), F.greatest(F.length(number), F.lit(1)))
    return F.aggregate(F.transform(places, weighted), F.lit(0), lambda sum_, d: sum_ + d) % 10 == 0


def has_digits(least: int, most: int):
    """A check that a text has between ``least`` and ``most`` digits."""
    return lambda value: F.length(digits(value)).between(least, most)


def is_card(value: Column) -> Column:
    """Whether a run of digits has a card number's length and checksum."""
    return F.when(has_digits(12, 19)(value), luhn(value)).otherwise(False)


#: A match starts at the front of its run of characters, or right behind the match before.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", mark="@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda value: value.rlike(rf"^0*{BYTE}(\.0*{BYTE}){{3}}$")),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){11,}+", is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", has_digits(9, 15), mark="+"),
)

#: Anything that could be an identifier: a word with at least four digits in it, not too far apart.
IDENTIFIER = Kind("learned", r"(?<![\w.@+-])(?=(?:[A-Za-z_.@/+-]{0,64}+[0-9]){4})[\w+-](?:[\w.@/+-]*[\w])?+")

#: The last two words before a value, without punctuation or line breaks between them and it.
LEADING = r"(\p{L}++[^\p{L}\n]{1,3}+\p{L}++)[^\p{L}\p{N}\n]{1,4}$"


def leading_words(span: Column) -> Column:
    """The pattern that a span supports: its two leading words in lower case, or an empty text."""
    return F.lower(F.regexp_replace(F.regexp_extract(span["before"], LEADING, 1), r"[^\p{L}]+", " "))


def score_patterns(sightings: DataFrame, rounds: int, doubt: float) -> DataFrame:
    """Patterns with their ``score`` (0 to 1) and ``support``, from sightings of values behind them.

    ``sightings`` has ``pattern``, ``value`` and ``seed`` (1 for data of known
    form, else 0).  A pattern scores the mean of its distinct values, with
    ``doubt`` values of score 0 added; a value that is no seed scores the mean
    of its patterns.  Copies of a sighting count once.  ``support`` is the
    number of distinct seeds.
    """
    edges = stored(sightings.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "patterns")
    scored = edges.withColumn("value_score", F.col("seed").cast("double"))
    patterns = None
    for k in range(rounds):
        patterns = scored.groupBy("pattern").agg(
            (F.sum("value_score") / (F.count("*") + doubt)).alias("score"), F.sum("seed").alias("support")
        )
        if k < rounds - 1:
            values = (
                edges.join(patterns, "pattern").groupBy("value")
                .agg(F.greatest(F.max("seed").cast("double"), F.avg("score")).alias("value_score"))
            )
            scored = stored(edges.join(values, "value"), "patterns")
    return patterns


def find_personal_data(
    docs: DataFrame, rounds: int = 3, least_score: float = 0.6, least_support: int = 5, doubt: float = 2.0
) -> DataFrame:
    """``doc_id`` and the spans found in each document: ``email``, ``ip``, ``card``, ``phone`` and ``learned``.

    ``learned`` has words with four or more digits, apart from the other
    spans, that follow a pattern of leading words which scores at least
    ``least_score`` and was seen before ``least_support`` different values of
    known form.  A missing text has no spans.  Repeated rows and missing ids
    are kept as they are; other columns are ignored.
    """
    names = [k.name for k in KINDS]
    spans = with_spans(docs.select("doc_id", "text"), [*KINDS, IDENTIFIER])

    # The row number is written with the spans, so it stays the same however often they are read.
    found = stored(spans.withColumn("learned", apart(F.col("learned"), F.concat(*names))).withColumn("row", F.monotonically_increasing_id()), "personal-data")

    def sightings(spans: Column, seed: int) -> DataFrame:
        seen = found.select("row", F.explode(spans).alias("span"))
        return seen.select("row", "span", leading_words(F.col("span")).alias("pattern"), F.col("span.value").alias("value"), F.lit(seed).alias("seed")).where("pattern != ''")

    unknown = sightings(F.col("learned"), 0)
    columns = ["pattern", "value", "seed"]
    patterns = score_patterns(sightings(F.concat(*names), 1).select(columns).union(unknown.select(columns)), rounds, doubt)
    good = patterns.where((F.col("score") >= least_score) & (F.col("support") >= least_support))
    learned = unknown.join(good, "pattern", "left_semi").groupBy("row").agg(F.collect_list("span").alias("learned"))
    result = found.drop("learned").join(learned, "row", "left")
    return result.select("doc_id", *names, F.coalesce("learned", F.array().cast(f"array<{SPAN}>")).alias("learned"))


def summary(found: DataFrame) -> DataFrame:
    """Counts, digest and list of the spans of each document.

    ``base_sha256`` is the digest of the list of spans of known form, ``spans``
    lists all: ``kind:start:end`` by start, then kind, joined by commas.
    """
    names = [k.name for k in KINDS]
    return found.select(
        "doc_id",
        *[F.size(n).cast("long").alias(f"n_{n}") for n in names],
        F.sha2(listed(in_order(*names)), 256).alias("base_sha256"),
        listed(in_order(*names, "learned")).alias("spans"),
        F.size("learned").cast("long").alias("n_learned"),
    )
