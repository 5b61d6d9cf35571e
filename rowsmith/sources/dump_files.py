"""Read raw dump files as numbered lines, split across tasks.

Spark's text source splits a large file into blocks that different tasks read, but
it does not number lines. Within one task, rows keep file order, so a line's number
is its position inside its block plus the lines of all earlier blocks of the same
file. Positions come from ``monotonically_increasing_id`` (consecutive within a
task), and the per-block line counts are a tiny table, which is sent to every task. So the
text itself is never moved, and no task ever holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# The block table has one row per file and split of a large file, some 100 bytes each.
BROADCAST_FILES = 500_000
_SPLIT_CONF = "spark.sql.files.minPartitionNum"


def keep_splits(spark: SparkSession) -> None:
    """Make the session cut files alike each time it reads them, also after executors join.

    Left alone, Spark derives the size of splits from the number of cores at that moment.
    """
    if not spark.conf.get(_SPLIT_CONF, None):
        spark.conf.set(_SPLIT_CONF, str(spark.sparkContext.defaultParallelism))


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system and without relative parts, as Spark reports it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(hadoop_path).toString()


def number_lines(text: DataFrame, root: str | None = None) -> DataFrame:
    """Number the lines of a text-source DataFrame.

    ``text`` must come straight from ``spark.read.text`` (or a file stream's
    micro-batch) so that ``_metadata`` is available and rows are in file order.
    ``file_name`` is the file path relative to ``root`` when given. The session should have
    :func:`keep_splits` applied before ``text`` is read; a block that the block table lacks
    fails the query.
    """
    # Paths come back as URIs (file:/..., s3a://...); compare without a file: scheme.
    # They are percent-encoded, in which a plus sign stands for itself.
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    path = F.regexp_replace(F.url_decode(encoded), "^file:(//)?", "")
    staged = text.select(
        path.alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__pos"),
        F.col("value").alias("line"),
    )
    blocks = staged.groupBy("__path", "__block").agg(
        F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    before = F.sum("__n").over(
        Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.select("__path", "__block", "__first", F.coalesce(before, F.lit(0)).alias("__offset"))
    if len(text.inputFiles()) <= BROADCAST_FILES:
        blocks = F.broadcast(blocks)
    numbered = staged.join(blocks, ["__path", "__block"], "left")
    offset = F.coalesce("__offset", F.raise_error(F.lit("a dump file was cut differently when read again")).cast("long"))
    name = F.col("__path")
    if root is not None:
        prefix = _qualified(text.sparkSession, root).removeprefix("file://").removeprefix("file:").rstrip("/") + "/"
        name = F.when(name.startswith(prefix), F.substring(name, len(prefix) + 1, 1 << 30)).otherwise(name)
    return numbered.select(
        name.alias("file_name"),
        (offset + F.col("__pos") - F.col("__first") + 1).cast("long").alias("line_no"),
        "line",
    )


def read_numbered_lines(
    spark: SparkSession, path: str, root: str | None = None, name_filter: str | None = None
) -> DataFrame:
    """Read text files under ``path`` as (file_name, line_no, line).

    ``name_filter`` is a glob that file names must match; None takes every file.

    Lines are split on ``\\n`` only, so a CR before it stays part of the line and
    CR-terminated files can be told apart.
    """
    keep_splits(spark)
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return number_lines(reader.text(path), root)
