"""Comparing two full dumps of a table that come without a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def release_diff(old: DataFrame, new: DataFrame, key: str = "_Id") -> DataFrame:
    """Every row content of which the dumps hold different numbers of copies.

    Adds ``change`` (``insert`` if the old dump has no row with this key, ``delete`` if the
    new one has none, else ``update``), ``old_copies`` and ``new_copies``. NULL equals NULL,
    as a value and as a key. One grouped sum over both dumps finds the differences, so
    repeated rows and hot keys shrink before the shuffle, and only the differing contents
    meet the table of keys.
    """
    columns = old.columns
    both = old.select("*", F.lit(1).alias("__old")).unionByName(
        new.select(*columns, F.lit(0).alias("__old")))
    copies = both.groupBy(*columns).agg(
        F.sum("__old").alias("old_copies"), F.sum(1 - F.col("__old")).alias("new_copies"))
    held = both.groupBy(F.col(key).alias("__key")).agg(
        F.max("__old").alias("__in_old"), F.min("__old").alias("__only_old"))
    change = (
        F.when(F.col("__in_old") == 0, "insert").when(F.col("__only_old") == 1, "delete").otherwise("update")
    )
    return (
        copies.where("old_copies <> new_copies")
        .join(held, F.col(key).eqNullSafe(F.col("__key")))
        .select(*columns, change.alias("change"), "old_copies", "new_copies")
    )
