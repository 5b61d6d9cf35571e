"""Exact repeats versus conflicting rows that share a key.

Rows are equal when every column is equal, NULL equal to NULL and strings compared
exactly; ``groupBy`` and ``distinct`` have exactly these semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_duplicate_rows(df: DataFrame, name: str = "n_copies") -> DataFrame:
    """Each distinct row occurring at least twice, with its number of copies.

    Copies collapse in the map-side partial aggregate, so even one row repeated
    across a third of the table costs one partial count per task.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; rows that merely share a key all stay."""
    return df.distinct()


def key_versions(df: DataFrame, key: str, only_conflicts: bool = True) -> DataFrame:
    """Per key: its rows and its distinct rows (versions).

    Two aggregation levels on purpose: distinct rows are first counted grouped by
    the whole row, which spreads the versions of one hot key across many tasks; the
    second level then sums one small partial per task and key. With
    ``only_conflicts`` keys whose repeats are all exact copies are left out;
    otherwise every key with more than one row is returned.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("__copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    cond = F.col("n_versions") >= 2 if only_conflicts else F.col("n_rows") > 1
    return per_key.where(cond)
