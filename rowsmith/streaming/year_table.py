"""An award table stored by award year, into which changes are folded.

A fold writes the years that it changes to a folder of its own, then the list of folders that
make up the table. Readers so see the table as it was before or after a fold, files of other
years stay as they are, and a fold that was cut off is simply done again. A year that has lost
its last row is no longer listed.

The number of the latest event applied is kept per id beside the table, so an event that is
sent again, or arrives after a later one was folded, changes nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rowsmith.functions.temporal import utc_year
from rowsmith.operators.changes import latest_events, merge_changes, partition_impact
from rowsmith.sources.parquet_store import write_parquet
from rowsmith.sources.replace import drop_own
from rowsmith.specs import BADGE_AWARDS, BADGE_COLUMNS, BADGE_DELTAS
from rowsmith.streaming.versions import latest_version, version_path, write_version

YEAR = "badge_year"
EVENT_COLUMNS = ["seq", "change", *BADGE_COLUMNS]
EVENTS = StructType([BADGE_DELTAS[c] for c in EVENT_COLUMNS])
APPLIED = StructType([BADGE_DELTAS[c] for c in ("_Id", "seq")])


def _any(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _written_years(spark: SparkSession, root: str) -> DataFrame:
    """Every year folder ever written, replaced ones included."""
    folders = [StructField(YEAR, IntegerType()), StructField("fold", IntegerType())]
    return spark.read.schema(StructType([*BADGE_AWARDS, *folders])).parquet(f"{root}/years")


def _listed_years(spark: SparkSession, root: str) -> DataFrame:
    """(badge_year, fold) of the folders that make up the table: one row per year."""
    return spark.read.parquet(version_path(f"{root}/listed", latest_version(spark, f"{root}/listed")))


def _write_fold(awards: DataFrame, kept: DataFrame | None, root: str, fold: int) -> None:
    spark = awards.sparkSession
    write_parquet(awards.withColumn(YEAR, utc_year("_Date")), f"{root}/years/fold={fold}", [YEAR])
    listed = _written_years(spark, root).where(F.col("fold") == fold).select(YEAR, "fold").distinct()
    if kept is not None:
        listed = listed.unionByName(kept)
    write_version(listed.coalesce(1), f"{root}/listed", fold)


def create_year_table(awards: DataFrame, root: str) -> None:
    """Store the awards as a new table under ``root``."""
    write_version(awards.sparkSession.createDataFrame([], APPLIED), f"{root}/applied", 0)
    _write_fold(awards.select(*BADGE_COLUMNS), None, root, 0)


def read_year_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored awards with their ``badge_year``; only listed folders are scanned."""
    listed = [(F.col("fold") == r["fold"]) & F.col(YEAR).eqNullSafe(r[YEAR])
              for r in _listed_years(spark, root).collect()]
    return _written_years(spark, root).where(_any(listed)).drop("fold")


def fold_changes(spark: SparkSession, root: str, changes: DataFrame) -> int:
    """Apply a change feed, or any part of it, to the table under ``root``; the fold's number.

    Only the years that lose or gain a row are rewritten. To find them, the ids and dates of
    the table are read; whole rows are read from the touched years alone.
    """
    last = latest_version(spark, f"{root}/listed")
    applied = spark.read.schema(APPLIED).parquet(version_path(f"{root}/applied", last))
    newer = latest_events(changes).join(applied.withColumnRenamed("seq", "applied_seq"), "_Id", "left").where(
        "applied_seq IS NULL OR seq > applied_seq")
    write_version(newer.select(*EVENT_COLUMNS), f"{root}/events", last + 1)
    events_path = version_path(f"{root}/events", last + 1)
    new = spark.read.schema(EVENTS).parquet(events_path)
    latest = applied.unionByName(new.select("_Id", "seq")).groupBy("_Id").agg(F.max("seq").alias("seq"))
    write_version(latest, f"{root}/applied", last + 1)

    stored = read_year_table(spark, root)
    years = partition_impact(stored.select(*BADGE_COLUMNS), new).select(YEAR).collect()
    touched = _any([F.col(YEAR).eqNullSafe(r[YEAR]) for r in years])
    merged = merge_changes(stored.where(touched).select(*BADGE_COLUMNS), new)
    _write_fold(merged, _listed_years(spark, root).where(~touched), root, last + 1)
    drop_own(spark, events_path)
    return last + 1
