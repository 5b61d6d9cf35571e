"""String column expressions used by profiling and cleaning.

"Space" here always means U+0020 only: tabs and no-break spaces are data, not
padding, so they survive trimming and are never counted as blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text stand-ins for a missing value, compared after trimming spaces and lower-casing.
PLACEHOLDER_TOKENS = ("nan", "null", "n/a", "na", "none", "-", "")

# Characters U+0000 to U+0020: what an XML-aware trim removes around a value.
_CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.trim(_col(c), F.lit(" "))


def strip_control(c: str | Column) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020 (tabs, CR, LF, spaces)."""
    return F.btrim(_col(c), F.lit(_CONTROL_AND_SPACE))


def normalize_name(c: str | Column) -> Column:
    """Strip outer spaces, then lower-case by full Unicode rules.

    Spark's ``lower`` maps a final sigma to U+03C2 and a dotted capital I to
    ``i`` plus U+0307, so names differing only in case or padding meet.
    """
    return F.lower(strip_spaces(c))


def is_blank(c: str | Column) -> Column:
    """Non-NULL and empty once outer spaces are removed."""
    return _col(c).isNotNull() & (strip_spaces(c) == F.lit(""))


def is_padded(c: str | Column) -> Column:
    """Non-NULL and different from itself with outer spaces removed."""
    return _col(c).isNotNull() & (_col(c) != strip_spaces(c))


def is_placeholder(c: str | Column, tokens: tuple[str, ...] = PLACEHOLDER_TOKENS) -> Column:
    """A text stand-in for a missing value; a real NULL is not one."""
    return _col(c).isNotNull() & normalize_name(c).isin(list(tokens))
