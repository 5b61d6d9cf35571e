"""A stored history of the award table, extended by each delivery of changes.

    versions   every row the table has held, with the events that began and ended it
    events     the events applied so far, once each

Both lie under one folder that is replaced by a rename, so readers see them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators import history as H
from rowsmith.operators.changes import events, valid_events
from rowsmith.sources.replace import beside, drop_own, replace_folder
from rowsmith.sources.tables import badge_awards, badge_deltas
from rowsmith.workspace import new_run_dir


def create_history(awards: DataFrame, path: str, feed: DataFrame) -> None:
    """Store the history of ``awards`` under the changes of ``feed`` at ``path``."""
    spark, folder = awards.sparkSession, beside(path, "publishing")
    try:
        events(valid_events(feed)).write.parquet(f"{folder}/events")
        H.row_versions(awards, spark.read.parquet(f"{folder}/events")).write.parquet(f"{folder}/versions")
        replace_folder(spark, folder, path)
    except Exception:
        drop_own(spark, folder)
        raise


def add_delivery(spark: SparkSession, path: str, delivery: DataFrame) -> None:
    """Extend the stored history by a delivery; events that it holds already change nothing.

    Deliveries may come in any order. Only the versions of ids with new events are worked out
    again, from their first rows and all their events.
    """
    folder = beside(path, "publishing")
    versions, applied = spark.read.parquet(f"{path}/versions"), spark.read.parquet(f"{path}/events")
    try:
        new = events(valid_events(delivery)).join(applied.select("seq"), "seq", "left_anti").select(*applied.columns)
        new.write.parquet(f"{folder}/new")
        new = spark.read.schema(applied.schema).parquet(f"{folder}/new")
        touched = new.select("_Id").distinct()
        applied.unionByName(new).write.parquet(f"{folder}/events")
        first_rows = versions.where("from_seq IS NULL").drop(*H.BOUNDS).join(touched, "_Id", "left_semi")
        again = H.row_versions(
            first_rows.select(*[c for c in versions.columns if c not in H.BOUNDS]),
            spark.read.parquet(f"{folder}/events").join(touched, "_Id", "left_semi"))
        versions.join(touched, "_Id", "left_anti").unionByName(again).write.parquet(f"{folder}/versions")
        replace_folder(spark, folder, path)
    except Exception:
        drop_own(spark, folder)
        raise


def awards_as_of(spark: SparkSession, path: str, seq: int) -> DataFrame:
    """The award table as it stood after event ``seq``."""
    return H.as_of(spark.read.parquet(f"{path}/versions"), seq)


def award_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every past state of the award table under its change feed; return all versions."""
    path = new_run_dir(spark, "award-history")
    create_history(badge_awards(spark, tables_dir), path, badge_deltas(spark, tables_dir))
    columns = badge_awards(spark, tables_dir).columns
    return spark.read.parquet(f"{path}/versions").select(*columns, *H.BOUNDS)
