"""Integer and flag parsing for the visit feed.

The feed's numbers were once cast leniently: ``'3.7'`` became 3 and bad text
became NULL.  With ANSI casts on, a plain cast raises instead, so these
helpers validate the text with a pattern and use ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlake.functions._col import ColumnLike, as_col

# Optional sign, then digits with an optional fraction, or a bare fraction.
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)\z"

# Texts read as true and as false, compared after trimming and lower-casing.
TRUE_TEXTS = ("t", "true", "y", "yes", "1")
FALSE_TEXTS = ("f", "false", "n", "no", "0")


def to_int(c: ColumnLike) -> Column:
    """Integer part of a decimal text, truncated toward zero.

    Outer spaces are ignored and an empty integer part means 0, so ``'.5'``
    gives 0 and ``'-2.5'`` gives -2.  Any other text, an empty text and values
    outside the 32-bit range give NULL.
    """
    t = F.trim(as_col(c).cast("string"))
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(_DECIMAL_TEXT), whole.try_cast("int"))


def to_boolean(c: ColumnLike) -> Column:
    """``t/true/y/yes/1`` are true and ``f/false/n/no/0`` false, any case.

    Outer spaces are ignored; everything else, ``'2'`` included, is NULL.
    """
    t = F.lower(F.trim(as_col(c).cast("string")))
    return F.when(t.isin(*TRUE_TEXTS), F.lit(True)).when(t.isin(*FALSE_TEXTS), F.lit(False))
