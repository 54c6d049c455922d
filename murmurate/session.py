"""Session helpers: the shared work folder and unique run folders under it."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Models, result tables and stream checkpoints live here, so every executor
    and a restarted driver see them. On a cluster the setting must be present
    and point at shared storage; only a local-mode session without it gets a
    fresh folder of its own (as in tests), recorded back into the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or an object store) before running jobs")
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the work root."""
    return posixpath.join(work_root(spark), "murmurate", *parts)


def new_run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder below the work root for one run of a job."""
    return work_path(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")
