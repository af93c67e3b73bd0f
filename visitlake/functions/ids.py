"""Visitor id normalisation.

Both feeds write the visitor id in several textual forms.  The join form
trims spaces (U+0020 only) from both ends and turns a missing id into a
placeholder, so that anonymous rows group together.  Tabs, case, a trailing
``.0`` and empty ids are kept: ``' 12 '`` meets ``'12'`` while ``'12\\t'`` and
``'12.0'`` stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlake.functions._col import ColumnLike, as_col

# Placeholder that stands for a missing visitor id in both feeds.
MISSING_ID = "na"


def fill_missing_id(c: ColumnLike, sentinel: str = MISSING_ID) -> Column:
    """The id as written, or ``sentinel`` where it is NULL."""
    return F.coalesce(as_col(c), F.lit(sentinel))


def normalize_id(c: ColumnLike, sentinel: str = MISSING_ID) -> Column:
    """Trim spaces from both ends, then replace NULL by ``sentinel``.

    ``F.trim`` removes only the space character, which is the rule here.
    """
    return F.coalesce(F.trim(as_col(c).cast("string")), F.lit(sentinel))
