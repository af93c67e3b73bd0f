"""Field lists and schemas of the two feeds and of the raw zone.

Every feed field lands as text: the JSON token's text for numbers and flags,
the unescaped value for strings.  Typing happens during cleaning, so a field
that is a number in one file and a string in another never breaks a scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of the visitors feed, in file order; device appears in later files.
VISIT_FIELDS = (
    "visitor_id",
    "visit_start",
    "country",
    "region",
    "hits_avg",
    "logged_in",
    "visits",
    "device",
)
# Fields of the searches feed, in file order.
SEARCH_FIELDS = ("request_id", "visitor_id", "date_time", "session_id", "query", "page")
# Union of both feeds' fields: every decoded line carries all of them.
LINE_FIELDS = VISIT_FIELDS + tuple(f for f in SEARCH_FIELDS if f not in VISIT_FIELDS)
# Column holding the raw text of a line that is not a JSON object.
CORRUPT = "_corrupt_record"
# Column holding the fields of a line that its feed does not list, as a map of texts.
MORE = "more_fields"
# Drop-folder name of each feed and the fields it carries.
FEEDS = {"visitors": VISIT_FIELDS, "searches": SEARCH_FIELDS}
# Columns of the raw zone: lineage first, then all fields, then the corrupt text.
RAW_COLUMNS = ("feed", "batch", "source_file") + LINE_FIELDS + (CORRUPT,)


def raw_schema() -> T.StructType:
    """Schema of the raw zone; ``feed``, ``batch`` and ``source_file`` stay text."""
    texts = [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    return T.StructType([*texts, T.StructField(MORE, T.MapType(T.StringType(), T.StringType()))])
