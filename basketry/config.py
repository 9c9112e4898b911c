"""Session settings the jobs rely on: checkpoint and scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    Reads the SparkContext's checkpoint directory, or the
    ``spark.checkpoint.dir`` setting when the context has none yet.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Like :func:`checkpoint_dir`, but raise when the session names none."""
    found = checkpoint_dir(spark)
    if not found:
        raise RuntimeError(
            "this job cuts lineage with checkpoint(); set spark.checkpoint.dir "
            "to a folder shared by all executors")
    return found


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint folder for tables a job stores."""
    base = require_checkpoint_dir(spark).rstrip("/")
    return f"{base}/basketry-{purpose}-{uuid.uuid4().hex[:12]}"
