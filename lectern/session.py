"""Session helpers: building a session and locating durable working folders.

Jobs that must cut lineage or keep streaming state write under the shared
folder named by ``spark.checkpoint.dir``.  On a cluster that setting must point
at storage every executor can reach (HDFS, S3, ...); it is read from the
session and never replaced.  Only a local-mode session with the setting unset
(tests, a laptop) receives a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "lectern", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with settings that suit these jobs.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones, which matters because chapter views are dominated by a few heavy
    accounts.  Time is handled in UTC throughout.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and written tables.

    Uses the session's ``spark.checkpoint.dir``.  When it is unset, a local
    session gets a new temporary folder; a cluster session raises, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at storage shared by all executors")
    folder = tempfile.mkdtemp(prefix="lectern-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/lectern/{purpose}/{uuid.uuid4().hex}"
