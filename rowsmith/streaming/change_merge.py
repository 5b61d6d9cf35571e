"""Keep an award table merged with a change feed that arrives as a stream.

:func:`start_table_stream` folds every micro-batch into a table stored by award year, of
which only the touched years are rewritten; readers see whole rows and need no log. It suits
deliveries that come by the day or week.

For micro-batches by the minute, :func:`start_merge_stream` writes only each batch's latest
event per id to a log, into a folder named after the batch id, and :func:`compact` folds the
log into the table from time to time. In between, :func:`merged_table` merges on reading.

Both are exactly once in effect: the event with the highest ``seq`` per id wins, whatever the
order of arrival and the split into batches, and a batch replayed after a restart changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsmith.operators.changes import latest_events, merge_changes
from rowsmith.sources.replace import drop_own
from rowsmith.sources.tables import read_parquet
from rowsmith.specs import BADGE_AWARDS, BADGE_DELTAS, BADGE_PAYLOAD
from rowsmith.streaming.versions import ANY_FILE_AGE, latest_version, version_path, versions, write_version
from rowsmith.streaming.year_table import fold_changes, read_year_table

STATE_SCHEMA = "_Id bigint, seq bigint, change string, _UserId bigint, _Name string, " \
    "_Date timestamp, _Class bigint, _TagBased boolean"


def read_state(spark: SparkSession, state_dir: str, after: int = -1) -> DataFrame | None:
    """The latest event per id logged after the given batch, or None before the first batch."""
    if not versions(spark, state_dir):
        return None
    log = spark.read.schema(STATE_SCHEMA + ", batch int").parquet(state_dir).where(F.col("batch") > after)
    return latest_events(log, "_Id", BADGE_PAYLOAD)


def fold_batch(spark: SparkSession, batch: DataFrame, state_dir: str, batch_id: int) -> None:
    """Append one micro-batch's latest event per id to the log."""
    incoming = latest_events(batch, "_Id", BADGE_PAYLOAD)
    columns = [c.split(" ")[0] for c in STATE_SCHEMA.split(", ")]
    write_version(incoming.select(*columns), state_dir, batch_id)


def start_merge_stream(
    spark: SparkSession,
    feed_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream over Parquet feed files landing in ``feed_dir`` or below it.

    The feed is read with its declared schema; files are taken oldest first,
    ``max_files_per_trigger`` per micro-batch.
    """
    return start_feed_stream(
        spark, feed_dir, lambda df, bid: fold_batch(spark, df, state_dir, bid), checkpoint_dir, max_files_per_trigger, available_now)


def start_feed_stream(
    spark: SparkSession, feed_dir: str, apply: Callable[[DataFrame, int], None], checkpoint_dir: str,
    max_files_per_trigger: int, available_now: bool,
) -> StreamingQuery:
    feed = (
        spark.readStream.schema(BADGE_DELTAS)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_FILE_AGE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(feed_dir)
    )
    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_table_stream(
    spark: SparkSession,
    feed_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Fold the feed files landing in ``feed_dir`` into the table that ``create_year_table`` stored.

    The table is up to date after each micro-batch; read it with ``read_year_table``. What one
    fold notes about applied events replaces what the one before noted in the same run.
    """
    noted: list[int] = []

    def fold(batch: DataFrame, batch_id: int) -> None:
        noted.append(fold_changes(spark, table_dir, batch))
        if len(noted) > 1:
            drop_own(spark, version_path(f"{table_dir}/applied", noted.pop(0)))

    return start_feed_stream(spark, feed_dir, fold, checkpoint_dir, max_files_per_trigger, available_now)


def merged_table(spark: SparkSession, base_path: str, state_dir: str) -> DataFrame:
    """The award table as of the newest state: base rows with the feed applied."""
    base = read_parquet(spark, base_path, BADGE_AWARDS)
    state = read_state(spark, state_dir)
    if state is None:
        return base
    return merge_changes(base, state)


def compact(spark: SparkSession, state_dir: str, table_dir: str) -> DataFrame:
    """Fold the logged events into the table that ``create_year_table`` stored; return it.

    Only batches that no earlier call folded are read. A call cut off before it noted them
    reads them again, which changes nothing.
    """
    noted = f"{table_dir}/folded_batches"
    done, newest = latest_version(spark, noted), latest_version(spark, state_dir)
    if newest is not None and newest != done:
        fold_changes(spark, table_dir, read_state(spark, state_dir, after=-1 if done is None else done))
        write_version(spark.range(0), noted, newest)
    return read_year_table(spark, table_dir)
