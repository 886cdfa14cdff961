"""Spark session settings and the shared work folder.

The engine runs on any Spark session.  ``build_session`` gives the settings it
is tuned for: UTC session time, adaptive execution (runtime partition
coalescing, skew-join splitting and broadcast conversion behind the size
threshold) and no web UI.  ``work_folder`` returns the shared folder where jobs
write state (streaming checkpoints, merged tables); on a cluster it must be the
one named in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the engine relies on for reproducible results and good plans.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
}


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app_name: str = "grantflow",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the engine's settings.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds
    roughly 128-256 MB at the target scale; adaptive execution coalesces small
    ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when none is set."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    try:
        folder = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        folder = None
    return folder or None


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for one job run.

    On a local master with no checkpoint folder configured, a private folder
    is created and registered as the checkpoint folder.  On a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of an executor.
    """
    root = checkpoint_folder(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="grantflow-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return join_path(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def join_path(root: str, *parts: str) -> str:
    """Join path parts, keeping URI schemes such as ``file:`` or ``s3a:`` intact."""
    out = root.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out
