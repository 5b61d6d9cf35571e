"""Where jobs keep what they write: outputs, quarantines and stream checkpoints.

On a cluster every executor must see the same folder, so the library takes it from
the session's ``spark.checkpoint.dir`` (the shared folder the cluster names for
lineage cuts) and never invents a machine-local one. Only a local-mode session
with nothing configured gets a fresh temporary folder, which is then registered as
its checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="rowsmith-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return _join(shared_root(spark), f"rowsmith-{purpose}-{uuid.uuid4().hex[:12]}")


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name if "://" in root or root.startswith("file:") else os.path.join(root, name)
