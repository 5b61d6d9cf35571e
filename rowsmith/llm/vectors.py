"""Helpers for tables of numeric vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for a vector with components that are all present and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def vector_table(frame: DataFrame, key: str, vector: str, kind: str = "double") -> DataFrame:
    """(id, vec) of the rows whose vector is usable and has the table's most frequent length."""
    rows = frame.select(F.col(key).alias("id"), F.col(vector).cast(f"array<{kind}>").alias("vec"))
    rows = rows.where(usable("vec") & F.col("id").isNotNull())
    length = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vec") == (length.n if length else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.empty((0, 0))
