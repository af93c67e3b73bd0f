"""Find stretches of text by pattern, with their positions.

A span is a struct of ``start`` and ``end`` (code points, the end exclusive),
``kind`` (its number in the order that the caller lists the kinds), ``name``,
``value`` (the text found) and ``before`` (the text just before it).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start: bigint, kind: int, end: bigint, name: string, value: string, before: string>"

#: Characters kept of the text before a span.
CONTEXT = 48
#: Results that are gathered in one list before it is put aside.
PART = 64


@dataclass(frozen=True)
class Kind:
    """A kind of span: what to look for, and which matches to keep."""

    name: str
    pattern: str
    keep: Callable[[Column], Column] = lambda value: F.lit(True)
    #: A character that every match holds; texts without it aren't searched.
    mark: str = ""

    def kept(self, spans: Column) -> Column:
        """The spans whose text passes the check."""
        return F.filter(spans, lambda span: self.keep(span["value"]))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed only once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``step(state, item)`` for each item, where ``state`` is the result for the item before, at first ``start``.

    Every step copies the list of results, so it is kept short: the items go
    through in parts, whose lists are joined at the end.
    """

    def parts(items: Column) -> Column:
        last = F.floor((F.size(items) - 1) / PART).cast("int")
        return F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda k: F.slice(items, k * PART + 1, F.lit(PART)))

    def add(seen: Column, item: Column) -> Column:
        return once(step(seen["state"], item), lambda state: F.struct(state.alias("state"), F.concat(seen["results"], F.array(state)).alias("results")))

    def add_part(seen: Column, part: Column) -> Column:
        first = F.struct(seen["state"].alias("state"), F.slice(F.array(start), 1, 0).alias("results"))
        joined = lambda done: F.struct(done["state"].alias("state"), F.concat(seen["parts"], F.array(done["results"])).alias("parts"))
        return F.aggregate(part, first, add, joined)

    nothing = F.struct(start.alias("state"), F.slice(F.array(F.array(start)), 1, 0).alias("parts"))
    return F.aggregate(once(items, parts), nothing, add_part, lambda seen: F.flatten(seen["parts"]))


def located(text: Column, matches: Column, pattern: str, kind: int, name: str) -> Column:
    """The spans of all matches of ``pattern``: the text between them tells where they are."""
    pairs = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def place(before: Column, pair: Column) -> Column:
        start = before["end"] + F.length(pair["gap"])
        words = F.substring(pair["gap"], -CONTEXT, CONTEXT)
        return F.struct(start, F.lit(kind), start + F.length(pair["value"]), F.lit(name), pair["value"], words).cast(SPAN)

    nothing = F.struct(F.lit(0), F.lit(kind), F.lit(0), F.lit(name), F.lit(""), F.lit("")).cast(SPAN)
    return running(F.filter(pairs, lambda pair: pair["value"].isNotNull()), nothing, place)


def apart(spans: Column, known: Column) -> Column:
    """Those of ``spans`` that overlap none of the ``known`` ones, in order."""
    if_known = lambda m, known, other: F.when(m["span"].isNull(), known).otherwise(other)
    mark = lambda s, span: F.struct(s["start"].alias("start"), s["end"].alias("end"), span.alias("span"))
    every = F.concat(F.transform(known, lambda s: mark(s, F.lit(None).cast(SPAN))), F.transform(spans, lambda s: mark(s, s)))

    def free(marks: Column) -> Column:
        # Where the known spans before each mark end, and where those after it start.
        ends = running(marks, F.lit(0).cast("long"), lambda end, m: if_known(m, F.greatest(end, m["end"]), end))
        starts = running(F.reverse(marks), F.lit(1 << 62), lambda start, m: if_known(m, m["start"], start))
        begun = F.zip_with(marks, ends, lambda m, end: F.when(end <= m["start"], m))
        return F.zip_with(begun, F.reverse(starts), lambda m, start: F.when(m["end"] <= start, m["span"]))

    found = F.filter(once(F.array_sort(every), free), lambda span: span.isNotNull())
    return F.when((F.size(spans) > 0) & (F.size(known) > 0), found).otherwise(spans)


def with_spans(docs: DataFrame, kinds: Sequence[Kind]) -> DataFrame:
    """Replace the column ``text`` by one column of spans for each kind, named after it.

    The matches of a kind are the leftmost that don't overlap; those that fail
    its check are dropped afterwards.  Missing texts have no spans.
    """
    # The matches are a column of their own, so that no text is searched twice for them.
    others = [c for c in docs.columns if c != "text"]
    marked = {k.name: F.col("text").contains(k.mark) if k.mark else F.col("text").isNotNull() for k in kinds}
    matches = [F.when(marked[k.name], F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))).alias(k.name) for k in kinds]
    found = docs.select(*others, "text", *matches)
    spans = []
    for number, k in enumerate(kinds):
        every = located(F.col("text"), F.col(k.name), k.pattern, number, k.name)
        spans.append(F.coalesce(F.when(F.size(k.name) > 0, k.kept(every)), F.array().cast(f"array<{SPAN}>")).alias(k.name))
    return found.select(*others, *spans)


def in_order(*spans: Column) -> Column:
    """All spans by start, then kind."""
    return F.array_sort(F.concat(*spans))


def listed(spans: Column) -> Column:
    """Spans as text: ``name:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")


def digits(value: Column) -> Column:
    """The ASCII digits of a text."""
    return F.regexp_replace(value, "[^0-9]+", "")
