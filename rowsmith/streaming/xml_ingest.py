"""Ingest Badges.xml dump files as they land in a watched folder.

The file stream source records every file it has taken in its checkpoint, so a
file is read once even if it lands again under the same name, and a restart
resumes with the files not yet committed. Each micro-batch numbers its lines (see
:func:`rowsmith.sources.dump_files.number_lines`), classifies them with the batch
line parser, and writes parsed rows and quarantined lines into folders named after
the batch id. A replayed batch overwrites its own folders, so every file's rows
land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowsmith.plans.dump_jobs import PARSED_SCHEMA, QUARANTINE_SCHEMA, ingest_dump
from rowsmith.sources.dump_files import keep_splits, number_lines
from rowsmith.specs import BADGES_SPEC
from rowsmith.streaming.versions import ANY_FILE_AGE, version_path


def ingest_batch(batch: DataFrame, root: str, rows_dir: str, quarantine_dir: str, batch_id: int) -> None:
    """Parse one micro-batch of landed files into rows and quarantine folders.

    The batch's lines are classified once and stored in the shared work folder, from which
    both outputs are written (see :func:`rowsmith.plans.dump_jobs.ingest_dump`).
    """
    ingest_dump(
        number_lines(batch, root), version_path(rows_dir, batch_id), version_path(quarantine_dir, batch_id)
    )


def start_xml_ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    rows_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    name_filter: str | None = BADGES_SPEC.dump_file,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch ``landing_dir`` and every folder below it for dump files whose name
    matches ``name_filter`` (a glob on the file name; None takes every file) and
    append their parsed rows. ``file_name`` is the path below ``landing_dir``."""
    keep_splits(spark)
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_FILE_AGE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
    )
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    text = reader.load(landing_dir).select("value", "_metadata")
    writer = (
        text.writeStream.foreachBatch(
            lambda df, bid: ingest_batch(df, landing_dir, rows_dir, quarantine_dir, bid)
        )
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(spark: SparkSession, rows_dir: str) -> DataFrame:
    """Every parsed row appended so far."""
    return spark.read.schema(PARSED_SCHEMA + ", batch int").parquet(rows_dir).drop("batch")


def quarantined_lines(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA + ", batch int").parquet(quarantine_dir).drop("batch")
