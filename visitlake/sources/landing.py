"""Drop folders: listings, the file filter and JSON-lines decoding.

A listing is a DataFrame ``(folder, file_name, modified_at, size_bytes)``,
read from the folders with the ``binaryFile`` source (contents are not read)
or supplied as a table.  Decoding turns each line into the feed's fields as
text; a line that is not one complete JSON object keeps its text in
``_corrupt_record``.  Files and line tables share this decoder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.functions import is_feed_file
from visitlake.sources.schema import CORRUPT, FEEDS, LINE_FIELDS, MORE

# A number outside of any JSON string, after everything since the previous match.
_BARE_NUMBER = (
    r'(\G[^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
    r"(-?[0-9][0-9.eE+-]*+)"
)


def landing_listing(spark: SparkSession, folder_path: str, folder: str) -> DataFrame:
    """List the files of one drop folder without reading their contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder_path)
    return files.select(
        F.lit(folder).alias("folder"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
    )


def feed_files(listing: DataFrame, name_col: str = "file_name") -> DataFrame:
    """The listed files ingestion takes: names containing ``.json``."""
    return listing.where(is_feed_file(name_col))


def modified_since(listing: DataFrame, last_seen: dt.datetime | str, time_col: str = "modified_at") -> DataFrame:
    """Feed files modified strictly after ``last_seen``."""
    return feed_files(listing).where(F.col(time_col) > F.lit(last_seen).cast("timestamp"))


def decode_line(line: Column) -> Column:
    """Map of all fields of a line as text; NULL unless it is one complete JSON object.

    Numbers are put in quotes first, so that ``1.50`` stays as written.  Spark
    ignores what follows a complete value; reading the line both as the only
    element of an array and as a field leaves no room for such text.  Of a
    repeated key the first value counts.
    """
    quoted = F.regexp_replace(line, _BARE_NUMBER, '$1"$2"')
    wrapped = F.concat(F.lit('{"v":'), quoted, F.lit("}"))
    fields = F.from_json(wrapped, "v map<string,string>", {"allowSingleQuotes": "false"})["v"]
    return F.when(F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1, fields)


def unlisted_fields(fields: Column, feed: Column) -> Column:
    """The fields with a value that are none of the feed's columns."""
    columns = F.array(F.lit("source_file"), F.lit(CORRUPT))
    for name, listed in FEEDS.items():
        columns = F.when(feed == name, F.array(*map(F.lit, ("source_file", *listed, CORRUPT)))).otherwise(columns)
    return F.map_filter(fields, lambda k, v: v.isNotNull() & ~F.array_contains(columns, k))


def parse_lines(
    lines: DataFrame, line_col: str = "line", fields: tuple[str, ...] = LINE_FIELDS, feed_col: str | None = None
) -> DataFrame:
    """Decode every non-empty line; other columns of ``lines`` are kept in front.

    A line of only whitespace is no JSON object either, so its text becomes
    the corrupt record like any other malformed line.  With ``feed_col``, the
    column that names each line's feed, the fields which that feed does not
    list follow in ``more_fields``.
    """
    keep = [c for c in lines.columns if c != line_col]
    decoded = lines.where(F.col(line_col) != "").withColumn("_fields", decode_line(F.col(line_col)))
    listed = [F.col("_fields")[f].alias(f) for f in fields]
    corrupt = F.when(F.col("_fields").isNull(), F.col(line_col)).alias(CORRUPT)
    more = [] if feed_col is None else [unlisted_fields(F.col("_fields"), F.col(feed_col)).alias(MORE)]
    return decoded.select(*keep, *listed, corrupt, *more)
