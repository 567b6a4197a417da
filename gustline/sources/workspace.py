"""Where jobs write their layers, models and checkpoints.

On a cluster the output root must be a shared folder.  It is taken from the
session: ``spark.gustline.workRoot`` when set, else the session's
``spark.checkpoint.dir``.  Only a local-mode session with neither setting
gets a fresh temporary folder, which then also becomes its checkpoint dir.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_ROOT_KEY = "spark.gustline.workRoot"
CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared root for job outputs, read from the session settings."""
    root = spark.conf.get(WORK_ROOT_KEY, None)
    if root:
        return root
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/") + "/gustline"
    if not _is_local(spark):
        raise RuntimeError(
            f"set {WORK_ROOT_KEY} or {CHECKPOINT_KEY} to a shared folder before running jobs"
        )
    root = tempfile.mkdtemp(prefix="gustline-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    spark.conf.set(WORK_ROOT_KEY, root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of a job."""
    return f"{work_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"
