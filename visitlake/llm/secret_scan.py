"""Find secrets: by their usual forms, and by how random a string looks.

Keys and tokens are drawn at random, words aren't.  Every long string of
letters and digits goes through three tests of randomness over the alphabet
that its characters point to.  Short strings give weak evidence, so strings
are judged against others of like length and alphabet, and the share of
ordinary strings among those reported is held down in each such class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.llm.spans import SPAN, Kind, apart, in_order, listed, with_spans
from visitlake.llm.storage import stored

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

KINDS = (
    Kind("assign", ASSIGNED, lambda value: F.length(F.regexp_extract(value, ASSIGNED, 2)) >= 8),
    Kind("access", r"AKIA[A-Z0-9]++", lambda value: F.length(value) >= 16, mark="AKIA"),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+"),
)

#: Long strings with both letters and digits.
RANDOM = Kind(
    "random",
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+",
    lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
)

#: The alphabet that a string is taken to be drawn from: the first whose characters cover it.
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = {
    "hex": DIGITS + LOWER[:6],
    "upper_hex": DIGITS + UPPER[:6],
    "base32": UPPER + DIGITS[2:8],
    "lower": DIGITS + LOWER,
    "upper": DIGITS + UPPER,
    "base62": UPPER + LOWER + DIGITS,
    "base64": UPPER + LOWER + DIGITS + "+/",
    "base64url": UPPER + LOWER + DIGITS + "-_",
    "any": UPPER + LOWER + DIGITS + "+/-_",
}


def tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (a logistic fit, right to 0.0002)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(700.0))))


def evenness(value: Column, size: Column) -> Column:
    """Chi-squared test that all letters of an alphabet of ``size`` are equally likely."""
    n = F.length(value).cast("double")
    squares = F.aggregate(
        F.array_distinct(F.split(value, "")),
        F.lit(0.0),
        lambda sum_, letter: sum_ + F.pow(n - F.length(F.replace(value, letter, F.lit(""))), F.lit(2)),
    )
    freedom = size - 1
    ratio = F.greatest((size / n * squares - n) / freedom, F.lit(0.0))
    return tail((F.pow(ratio, F.lit(1 / 3)) - (1 - 2 / (9 * freedom))) / F.sqrt(2 / (9 * freedom)))


def runs(halves: Column) -> Column:
    """Runs test: whether letters of the alphabet's two halves alternate as often as chance has them."""
    n = F.length(halves).cast("double")
    ones = F.length(F.replace(halves, F.lit("0"), F.lit("")))
    changes = sum((n - F.length(F.replace(halves, F.lit(pair), F.lit("")))) / 2 for pair in ("01", "10"))
    expected = 2 * ones * (n - ones) / n + 1
    spread = F.sqrt((expected - 1) * (expected - 2) / (n - 1))
    return F.when(spread > 0, 2 * tail(F.abs(changes + 1 - expected) / spread)).otherwise(0.0)


def correlation(places: Column, size: Column) -> Column:
    """Serial correlation test: whether a letter's place in the alphabet tells about the next one's."""
    n = F.size(places)
    products = F.zip_with(F.slice(places, F.lit(1), n - 1), F.slice(places, F.lit(2), n - 1), lambda a, b: a * b)
    total = F.aggregate(products, F.lit(0.0), lambda sum_, x: sum_ + x)
    return 2 * tail(F.abs(total) * 12 / ((size * size - 1) * F.sqrt(n - 1)))


def judged(spans: Column) -> Column:
    """Each span with its chance under randomness and its class of alphabet and length.

    The chance is that of a random string looking at least as ordered, by all
    three tests together.
    """
    alphabets = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(v).alias("letters")) for k, v in ALPHABETS.items()])

    def read(span: Column) -> Column:
        covers = F.filter(alphabets, lambda a: F.call_function("translate", span["value"], a["letters"], F.lit("")) == "")
        return F.struct(span.alias("span"), F.get(covers, F.lit(0)).alias("alphabet"))

    def tested(s: Column) -> Column:
        value, letters = s["span"]["value"], s["alphabet"]["letters"]
        size = F.length(letters)
        half = F.concat(F.repeat(F.lit("0"), F.floor(size / 2).cast("int")), F.repeat(F.lit("1"), F.ceil(size / 2).cast("int")))
        places = F.transform(F.split(value, ""), lambda letter: F.instr(letters, letter) - (size + 1) / 2)
        chances = F.array(
            evenness(value, size), runs(F.call_function("translate", value, letters, half)), correlation(places, size)
        )
        return F.struct(
            s["span"].alias("span"),
            F.aggregate(chances, F.lit(0.0), lambda sum_, p: sum_ - F.log(F.greatest(F.least(p, F.lit(1.0)), F.lit(1e-300)))).alias("doubt"),
            F.concat_ws("/", s["alphabet"]["name"], F.floor(2 * F.log2(F.length(value).cast("double")))).alias("class"),
        )

    def combined(s: Column) -> Column:
        # Fisher's method: the sum of the logs has a chi-squared law with 6 degrees of freedom.
        chance = F.exp(-s["doubt"]) * (1 + s["doubt"] + s["doubt"] * s["doubt"] / 2)
        return F.struct(s["span"].alias("span"), chance.alias("chance"), s["class"].alias("class"))

    return F.transform(F.transform(F.transform(spans, read), tested), combined)


def class_limits(strings: DataFrame, false_share: float, steps: int = 100) -> dict[str, float]:
    """The least chance at which each class of strings keeps its share of ordinary ones low.

    Chances of random strings spread evenly over 0 to 1; ordinary strings pile
    up near 0.  So the upper half tells how many random strings a class has,
    and what exceeds their number above a limit is ordinary.  The result has
    one entry for each alphabet and length class, a fixed small number.
    """
    bins = strings.groupBy("class", F.least(F.floor(F.col("chance") * steps), F.lit(steps - 1)).alias("bin")).count()
    limits = {}
    for row in bins.groupBy("class").agg(F.collect_list(F.struct("bin", "count")).alias("bins")).collect():
        counts = [0] * steps
        for b, count in row["bins"]:
            counts[b] = count
        random = 2 * sum(counts[steps // 2 :])
        for b in range(steps):
            above = sum(counts[b:])
            if above and 1 - random * (1 - b / steps) / above <= false_share:
                limits[row["class"]] = b / steps
                break
    return limits


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """``doc_id`` and the spans found in each document: ``assign``, ``access``, ``hex`` and ``random``.

    The first three are found by form: values assigned to names like
    ``password``, access key ids, and long hexadecimal strings.  ``random``
    has further strings that look random and overlap none of those; at most
    about ``false_share`` of them, in each class of alphabet and length, are
    ordinary.  A missing text has no spans.  Repeated rows and missing ids are
    kept as they are; other columns are ignored.
    """
    names = [k.name for k in KINDS]
    by_form = with_spans(docs.select("doc_id", "text"), [*KINDS, RANDOM])

    open_ = by_form.withColumn("random", apart(F.col("random"), F.concat(*names)))
    # Stored, so that the texts are read once for both the classes and the result.
    found = stored(open_.withColumn("random", judged(F.col("random"))), "secrets")
    limits = class_limits(found.select(F.explode("random").alias("r")).select("r.*"), false_share)
    least = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.lit(None).cast("map<string,double>")
    secret = F.filter("random", lambda r: r["chance"] >= F.try_element_at(least, r["class"]))
    return found.select("doc_id", *names, F.transform(secret, lambda r: r["span"]).cast(f"array<{SPAN}>").alias("random"))


def summary(found: DataFrame) -> DataFrame:
    """Counts, digest and list of the spans of each document.

    ``base_sha256`` is the digest of the list of spans found by form, ``spans``
    lists all: ``kind:start:end`` by start, then kind, joined by commas.
    """
    names = [k.name for k in KINDS]
    return found.select(
        "doc_id",
        *[F.size(n).cast("long").alias(f"n_{n}") for n in [*names, "random"]],
        F.sha2(listed(in_order(*names)), 256).alias("base_sha256"),
        listed(in_order(*names, "random")).alias("spans"),
    ).select("doc_id", *[f"n_{n}" for n in names], "base_sha256", "spans", "n_random")
