"""File-name rules of the drop folders.

A landing file's name carries its batch stamp after the last ``-``, for
example ``visitor-log-00012-20240305.json`` has stamp ``20240305``.  The
stamp is kept as text: ``0240305`` keeps its zero and ``s-1-2024-03-05.json``
gives ``05``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlake.functions._col import ColumnLike, as_col

# Text a file name must contain for ingestion to take it.
FEED_FILE_MARK = ".json"


def is_feed_file(name: ColumnLike, mark: str = FEED_FILE_MARK) -> Column:
    """True when the name contains ``mark`` anywhere, case-sensitively."""
    return as_col(name).contains(mark)


def batch_stamp(name: ColumnLike) -> Column:
    """Text after the last ``-`` (the whole name if none) up to the next ``.``."""
    return F.substring_index(F.substring_index(as_col(name), "-", -1), ".", 1)


def source_stem(name: ColumnLike) -> Column:
    """The name up to, not including, its first ``.``."""
    return F.substring_index(as_col(name), ".", 1)


def stamp_date(stamp: ColumnLike) -> Column:
    """The stamp as a date when it is eight digits forming a valid yyyyMMdd."""
    s = as_col(stamp)
    return F.when(s.rlike(r"^[0-9]{8}\z"), F.try_to_date(s, "yyyyMMdd"))


def decoded_path(path: ColumnLike) -> Column:
    """A file's path as it is on disk; Spark gives it as in a web address, but keeps plus signs."""
    return F.url_decode(F.replace(as_col(path), F.lit("+"), F.lit("%2B")))
