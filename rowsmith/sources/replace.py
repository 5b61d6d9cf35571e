"""Putting a finished folder in the place of a published one.

The new dataset is complete before the old one moves, and both moves are renames, so a
failure at any step leaves one whole dataset in place. Where a folder holds several tables,
one replacement publishes them all at once.

The replaced dataset is kept beside the new one under a name that Spark's readers skip
(``_<name>.replaced-<id>``), for a return to it; removing it is left to its owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _system(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def beside(path: str, purpose: str) -> str:
    """A new hidden sibling of ``path``, on the same file system, so a rename can reach it."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}{'/' if _ else ''}_{name}.{purpose}-{uuid.uuid4().hex[:12]}"


def rename(spark: SparkSession, source: str, target: str) -> None:
    if not _system(spark, source).rename(_path(spark, source), _path(spark, target)):
        raise OSError(f"cannot rename {source} to {target}")


def drop_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has made itself."""
    _system(spark, path).delete(_path(spark, path), True)


def replace_folder(spark: SparkSession, finished: str, target: str) -> None:
    """Rename ``finished`` to ``target``; a dataset already there moves aside, and back if that fails."""
    system = _system(spark, target)
    if not system.exists(_path(spark, target)):
        system.mkdirs(_path(spark, target).getParent())
        rename(spark, finished, target)
        return
    old = beside(target, "replaced")
    rename(spark, target, old)
    try:
        rename(spark, finished, target)
    except Exception:
        rename(spark, old, target)
        raise
