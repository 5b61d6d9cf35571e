"""Daily award counts from the change feed read as a stream.

An upsert counts for the UTC day of its award time if it arrives no later than
seven days after that day ends; later arrivals are late and dropped. The rule is a
per-event filter on two columns of the event, so it gives the same answer for any
split into micro-batches.

Each micro-batch keeps its counted events (seq, day, deadline, user) in a folder
named after the batch id, overwritten on replay, so a restart neither loses nor
double-counts. A day is final once the stream has seen an arrival past that day's
deadline. Each batch writes the days it finalized to the daily table, reading only
kept events from the deadlines newly passed. Deliveries may land out of order: a final
day that gets more events is written again. ``close_feed`` writes the last days when a
bounded feed has ended; ``recount`` counts everything kept again, for an audit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsmith.functions.temporal import utc_date
from rowsmith.operators.changes import counted_upsert, late_deadline
from rowsmith.specs import BADGE_DELTAS
from rowsmith.streaming.versions import ANY_FILE_AGE, latest_version, version_path, write_version

EVENTS_SCHEMA = "seq bigint, day date, deadline timestamp, _UserId bigint"
PROGRESS_SCHEMA = "horizon bigint"
DAILY_SCHEMA = "day date, n_events bigint, n_users bigint"


def daily_counts(counted: DataFrame) -> DataFrame:
    """Per day: counted events (one per seq) and distinct non-NULL users."""
    one_per_event = counted.dropDuplicates(["seq"])
    return one_per_event.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("_UserId").alias("n_users")
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema + ", batch int").parquet(path).drop("batch")


def process_batch(spark: SparkSession, batch: DataFrame, work_dir: str, batch_id: int) -> None:
    """Keep the batch's counted events, advance the horizon, write the days now final."""
    events_dir, progress_dir, daily_dir = (f"{work_dir}/{n}" for n in ("events", "progress", "daily"))
    counted = batch.where(counted_upsert()).select(
        "seq", utc_date("_Date").alias("day"), late_deadline().alias("deadline"), "_UserId"
    )
    write_version(counted.dropDuplicates(["seq"]), events_dir, batch_id)

    previous = _horizon(spark, progress_dir, before=batch_id)
    arrived = batch.agg(F.max(F.unix_micros("arrived_at")).alias("latest")).first().latest
    horizon = max((h for h in (previous, arrived) if h is not None), default=None)
    write_version(spark.createDataFrame([(horizon,)], PROGRESS_SCHEMA), progress_dir, batch_id)
    if horizon is None:
        return
    events = _read(spark, events_dir, EVENTS_SCHEMA)
    final = events.where(F.col("deadline") < _instant(horizon))
    if previous is not None:
        # Days whose deadline has just passed, and days already final that got more events.
        late = (
            spark.read.schema(EVENTS_SCHEMA).parquet(version_path(events_dir, batch_id))
            .where(F.col("deadline") < _instant(previous)).select("day", "deadline").distinct()
        )
        reach = late.agg(F.min(F.unix_micros("deadline")).alias("first")).first()["first"]
        since = previous if reach is None else reach
        final = final.where(F.col("deadline") >= _instant(since))
        if reach is not None:
            rewritten = final.join(late.select("day"), "day", "left_semi").select(*final.columns)
            final = final.where(F.col("deadline") >= _instant(previous)).unionByName(rewritten)
    write_version(daily_counts(final), daily_dir, batch_id)


def _instant(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def _horizon(spark: SparkSession, progress_dir: str, before: int | None = None) -> int | None:
    """The latest arrival seen by the batches so far, in microseconds."""
    last = latest_version(spark, progress_dir, before)
    if last is None:
        return None
    return spark.read.schema(PROGRESS_SCHEMA).parquet(version_path(progress_dir, last)).first().horizon


def close_feed(spark: SparkSession, work_dir: str) -> None:
    """Write the days still open, once a bounded feed has ended and no more events can come.

    They go to the folder of the next batch, which replaces them if the feed goes on.
    """
    last = latest_version(spark, f"{work_dir}/progress")
    horizon = _horizon(spark, f"{work_dir}/progress")
    if horizon is None:
        still_open = spark.createDataFrame([], DAILY_SCHEMA)
    else:
        events = _read(spark, f"{work_dir}/events", EVENTS_SCHEMA)
        still_open = daily_counts(events.where(F.col("deadline") >= _instant(horizon)))
    write_version(still_open, f"{work_dir}/daily", 0 if last is None else last + 1)


def finalized_days(spark: SparkSession, work_dir: str) -> DataFrame:
    """The days finalized so far; a day written again counts as last written."""
    stored = spark.read.schema(DAILY_SCHEMA + ", batch int").parquet(f"{work_dir}/daily")
    newest = stored.groupBy("day").agg(F.max_by(F.struct("n_events", "n_users"), "batch").alias("last"))
    return newest.select("day", "last.*")


def recount(spark: SparkSession, work_dir: str) -> DataFrame:
    """Exact daily counts over every kept event, finalized or not."""
    return daily_counts(_read(spark, f"{work_dir}/events", EVENTS_SCHEMA))


def start_daily_counts_stream(
    spark: SparkSession,
    feed_dir: str,
    work_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; kept events, progress and finalized days go under ``work_dir``."""
    feed = (
        spark.readStream.schema(BADGE_DELTAS)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_FILE_AGE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(feed_dir)
    )
    writer = feed.writeStream.foreachBatch(
        lambda df, bid: process_batch(spark, df, work_dir, bid)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
