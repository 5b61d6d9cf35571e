"""Batch-numbered output folders, so a replayed micro-batch overwrites its own output.

Folders are named ``batch=<id>`` under a root. Listing uses the Hadoop file system
of the session, so the same code works on local disk and on cluster storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "batch="
# Written once a folder is complete. Spark's own _SUCCESS file can be switched off.
_MARKER = "_batch_complete"

# A file stream skips files much older than the newest it has seen; dump files keep their
# old dates when they are copied or unpacked, so no age may be too old.
ANY_FILE_AGE = "36500d"


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{int(batch_id)}"


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write the batch's folder, replacing one from an earlier try, and mark it complete."""
    path = version_path(root, batch_id)
    df.write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, _MARKER)
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, True).close()


def versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids whose folder is complete."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _MARKER)):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest complete batch id, optionally only among ids below ``before``."""
    ids = [v for v in versions(spark, root) if before is None or v < before]
    return ids[-1] if ids else None
