"""Sources and sinks: drop folders, JSON-lines decoding, the raw zone, files out."""

from visitlake.sources.landing import (
    feed_files,
    landing_listing,
    modified_since,
    parse_lines,
)
from visitlake.sources.raw_zone import read_raw, to_raw_rows, write_raw
from visitlake.sources.schema import (
    CORRUPT,
    FEEDS,
    LINE_FIELDS,
    MORE,
    RAW_COLUMNS,
    SEARCH_FIELDS,
    VISIT_FIELDS,
    raw_schema,
)

__all__ = [
    "CORRUPT",
    "FEEDS",
    "LINE_FIELDS",
    "MORE",
    "RAW_COLUMNS",
    "SEARCH_FIELDS",
    "VISIT_FIELDS",
    "feed_files",
    "landing_listing",
    "modified_since",
    "parse_lines",
    "raw_schema",
    "read_raw",
    "to_raw_rows",
    "write_raw",
]
