"""Session settings and the shared work folder.

Jobs that write tables (ingest, retention, quarantine, streaming sinks and
their checkpoints) place them under the folder named by the session's
``spark.checkpoint.dir``, which a cluster sets to shared storage. Only a local
session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the operators rely on. Timestamps are formatted in UTC, AQE
#: re-plans joins and coalesces small shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one if unset.

    A cluster names shared storage in ``spark.checkpoint.dir``; that value is
    used as is. A local-mode session without it gets a fresh scratch folder,
    which is also registered as the checkpoint folder for ``checkpoint()``.
    Any other session without the setting is an error, because executors
    cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so that jobs can write their tables and checkpoints there")
    root = tempfile.mkdtemp(prefix="proclens-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/") or root


#: Folders created by :func:`new_work_dir` in this process. Only files under
#: these may be removed by the library (retention, replaced partitions).
_CREATED: set[str] = set()


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/proclens/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    _CREATED.add(path.rstrip("/"))
    return path


def created_here(path: str) -> bool:
    """True when ``path`` lies in a folder made by :func:`new_work_dir` in
    this process."""
    path = path.rstrip("/")
    return any(path == root or path.startswith(root + "/") for root in _CREATED)
