"""Keeping the documents that a verdict table accepts, without moving their texts if possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.workspace import new_run_dir

BROADCAST_KEYS = 2_000_000
IDENTITY = "row_identity"


def with_identity(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """`docs` with the column IDENTITY, by which verdicts find their rows even if keys are reused or null.

    Only rows with equal key, text and language share it. It is never null and sorts by key,
    rows without one last.
    """
    return docs.withColumn(IDENTITY, F.struct(
        F.col(key).isNull().alias("unnamed"), F.col(key).alias("id"), F.col(lang).alias("lang"),
        F.md5(F.col(text).cast("binary")).alias("digest")))


def sized(keys: DataFrame) -> DataFrame:
    """The key table, marked for broadcast if it has few enough rows; else Spark picks the join."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def keep_accepted(docs: DataFrame, verdicts: DataFrame, accept: Column, key: str = "doc_id") -> DataFrame:
    """Rows of `docs` but for those whose key has verdicts and none that `accept` holds for.

    Rows sharing a key stay or go together; rows without a key stay.
    """
    rejected = verdicts.groupBy(key).agg(F.max(F.coalesce(accept, F.lit(False))).alias("kept")).where("not kept")
    # Stored, since the table is both counted and joined, and verdicts can be costly.
    path = new_run_dir(docs.sparkSession, "rejected")
    rejected.select(key).write.parquet(path)
    return docs.join(sized(docs.sparkSession.read.parquet(path)), key, "left_anti").select(docs.columns)


def keep_group_heads(docs: DataFrame, groups: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row of each group: the one whose key is the group's component_id; rows without a key stay."""
    heads = keep_accepted(docs, groups, F.col(key) == F.col("component_id"), key)
    repeated = groups.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
    if repeated.isEmpty():
        return heads
    repeated = sized(repeated)
    return heads.join(repeated, key, "left_anti").select(docs.columns).unionByName(
        heads.join(repeated, key, "left_semi").dropDuplicates([key]).select(docs.columns))
