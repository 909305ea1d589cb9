"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Times are zoneless wall-clock values, so the
# session zone must be UTC for casts between timestamp flavours to be exact.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Messages may repeat a key inside a nested object; they are read all the same.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Bounds what a Python worker holds when rows are long.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library depends on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster the setting names durable shared storage and must be set.
    Only a local-mode session without the setting gets a fresh folder of its
    own, which is then recorded as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for this job's "
                "tables, checkpoints and stream state")
        root = tempfile.mkdtemp(prefix="hingewatch-")
        spark.conf.set("spark.checkpoint.dir", root)
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``."""
    root = shared_root(spark)
    path = f"{root}/hingewatch/{job}-{uuid.uuid4().hex[:12]}"
    if _is_local(spark) and path.startswith(("/", "file:")):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
