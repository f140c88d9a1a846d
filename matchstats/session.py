"""Spark session helpers: building a session and finding the shared scratch folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or write intermediate tables use the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that setting must
point at shared storage; only a local-mode session without it gets a fresh private
folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "matchstats", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need.

    The number of shuffle partitions is left to the cluster unless given, and ``extra``
    settings come last, so a caller's own values win.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(_DEFAULTS)
    for key, value in settings.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint directory or ``spark.checkpoint.dir``. When neither is
    set and the session runs in local mode, a new private folder is created and
    registered; a cluster session without the setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchstats-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder path under the shared scratch area, unique to this call."""
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), f"{purpose}-{uuid.uuid4().hex}")


def stable(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan is read twice and must give the same rows both times (for example
    partition-local numbering), and where recomputation after a lost executor would
    otherwise repeat a long lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
