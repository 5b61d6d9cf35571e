"""Publishing tables as partitioned Parquet and reading them back.

Publishing computes and verifies a dataset in a folder of its own, which then takes the
place of the previous one by a rename. So a failing job leaves that in place, rows are
written once, and a rerun leaves exactly one copy of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsmith.sources.replace import beside, drop_own, replace_folder


class RowCountMismatch(RuntimeError):
    """The stored dataset does not hold as many rows as were written."""


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...] | None = None,
    compression: str = "snappy",
    dynamic_overwrite: bool = False,
    mode: str = "overwrite",
) -> int:
    """Replace ``path`` with ``df`` as Parquet, one folder per partition value.

    Returns the number of rows written, counted by an :class:`Observation` during the
    write itself, so the input is scanned once. Rows are rebalanced on the partition
    columns first, so each partition folder gets few, large files instead of one
    file per task; AQE splits a partition value that is too big for one task.
    ``dynamic_overwrite`` replaces only the partitions present in ``df``;
    ``mode="errorifexists"`` refuses to touch an existing target.
    """
    obs = Observation()
    cols = list(partition_by or [])
    if cols:
        df = df.hint("rebalance", *cols)
    # Counted after the shuffle, in the tasks that write: those count once even if rerun.
    writer = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode(mode).option("compression", compression)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return int(obs.get["n"])


def read_published(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a published dataset with its known schema, partition columns included.

    A declared schema keeps the partition column's type even when every value is
    NULL (all rows in the default partition) and lets an empty dataset be read.
    """
    return spark.read.schema(schema).parquet(path)


def count_rows(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1)).alias("n")).first()["n"])


def verify_row_count(expected: int, stored_df: DataFrame) -> int:
    """Count the stored rows and fail when they differ from ``expected``."""
    stored = count_rows(stored_df)
    if stored != expected:
        raise RowCountMismatch(f"stored {stored} rows, expected {expected}")
    return stored


def partition_folders(stored: DataFrame, column: str) -> DataFrame:
    """Rows per partition folder, read from the stored file paths themselves."""
    folder = F.regexp_extract(F.col("_metadata.file_path"), rf"/({column}=[^/]*)/[^/]*$", 1)
    return (
        stored.select(folder.alias("partition_dir"))
        .groupBy("partition_dir")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def publish_and_verify(
    df: DataFrame,
    path: str,
    schema: StructType,
    partition_by: list[str] | tuple[str, ...] | None = None,
    compression: str = "snappy",
) -> DataFrame:
    """Write, read back with the known schema, and fail on a row count mismatch.

    The rows are written and verified in a hidden folder beside ``path`` and renamed to it
    last, so a job that fails at any step leaves the dataset at ``path`` as it was.
    Returns the stored dataset as a lazy DataFrame cut off from the input lineage.
    """
    spark = df.sparkSession
    aside = beside(path, "publishing")
    try:
        written = write_parquet(df, aside, partition_by, compression)
        verify_row_count(written, read_published(spark, aside, schema))
        replace_folder(spark, aside, path)
    except Exception:
        drop_own(spark, aside)
        raise
    return read_published(spark, path, schema)
