"""Named quality checks on badge-shaped tables.

Each check is one ``Column`` predicate, offered two ways: as a count (so many checks
share one scan in a single aggregate) and as the offending rows (``where``). The
count and the rows cannot disagree because they use the same predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


VALID_CLASSES = (1, 2, 3)  # gold, silver, bronze


def invalid_class(c: str | Column = "_Class", allowed=VALID_CLASSES) -> Column:
    """Not NULL and outside the allowed values; NULL is not a violation."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~col.isin(list(allowed))


def negative(c: str | Column = "_UserId") -> Column:
    """Below zero; zero and NULL pass."""
    col = F.col(c) if isinstance(c, str) else c
    return col < 0


def rows_failing(df: DataFrame, predicate: Column, columns: list[str] | None = None) -> DataFrame:
    """The rows a check flags, repeated rows repeating."""
    out = df.where(predicate)
    return out.select(*columns) if columns else out


def required_null_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row: NULLs per required column, named by the mapping's values."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(n) for c, n in columns.items()])
