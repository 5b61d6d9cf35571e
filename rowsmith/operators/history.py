"""Every state that a changing table has had, as rows with the changes that began and ended them.

A version is a row the table held for some time. ``from_seq`` and ``from_time`` tell the
event that brought it (NULL for rows of the first snapshot), ``to_seq`` and ``to_time``
the one that ended it (NULL while the row is held).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.changes import classify_changes, with_previous_event

BOUNDS = ["from_seq", "from_time", "to_seq", "to_time"]


def row_versions(snapshot: DataFrame, events: DataFrame, key: str = "_Id", slice_size: int = 1 << 20) -> DataFrame:
    """All versions of the rows of ``snapshot`` under ``events``, one event per ``seq``.

    Events that change nothing begin and end no version. The event that ends a version is the
    next effective one of its key; it is searched by slices of ``seq``, so a key changed
    millions of times is spread over many tasks. Rows with a NULL key never change.
    """
    columns = snapshot.columns
    effective = classify_changes(snapshot, events, key, slice_size).where(
        F.col("outcome").isin("insert", "update", "delete")).select("seq")
    changes = events.join(effective, "seq").select("seq", "arrived_at", "change", *columns)
    # Counted backwards, the previous event is the next one.
    following = with_previous_event(changes.withColumn("seq", -F.col("seq")), key, ["arrived_at"], slice_size)
    brought = following.where("change = 'upsert'").select(
        *columns, (-F.col("seq")).alias("from_seq"), F.col("arrived_at").alias("from_time"),
        (-F.col("__prev.s")).alias("to_seq"), F.col("__prev.arrived_at").alias("to_time"))
    first = changes.groupBy(key).agg(F.min(F.struct("seq", "arrived_at")).alias("__end"))
    kept = snapshot.join(first, key, "left").select(
        *columns, F.lit(None).cast("long").alias("from_seq"), F.lit(None).cast("timestamp").alias("from_time"),
        F.col("__end.seq").alias("to_seq"), F.col("__end.arrived_at").alias("to_time"))
    return kept.unionByName(brought)


def as_of(versions: DataFrame, seq: int) -> DataFrame:
    """The table as it stood after event ``seq``."""
    begun = F.col("from_seq").isNull() | (F.col("from_seq") <= seq)
    return versions.where(begun & (F.col("to_seq").isNull() | (F.col("to_seq") > seq))).drop(*BOUNDS)
