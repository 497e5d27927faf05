"""Shared-storage locations for jobs that write.

Jobs that materialize output (the consolidated table, the live feed, stream
snapshots and checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``: a location every executor and the Spark driver can see.
On a local session with no such setting a fresh scratch folder is created and
recorded, so repeated calls in one session share it. On a cluster the setting is
required, because a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session."""
    current = spark.conf.get(_CHECKPOINT_KEY, None)
    registered = spark.sparkContext.getCheckpointDir()
    if current and not registered:
        spark.sparkContext.setCheckpointDir(current)
    current = current or registered
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running jobs that write."
        )
    local = tempfile.mkdtemp(prefix="threatlens-")
    spark.conf.set(_CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used location below the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
