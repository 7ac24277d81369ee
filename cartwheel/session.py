"""Spark session and shared-storage helpers."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning,
# partition coalescing, skew-join splitting), UTC session time and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of shuffle partitions after adaptive coalescing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "cartwheel",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and Spark runs in local mode, a new temporary folder
    is created and registered as the checkpoint folder; on a cluster an unset
    folder is an error, since a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        cp = sc._jsc.sc().getCheckpointDir()
        root = cp.get() if cp.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="cartwheel-")
    cp = sc._jsc.sc().getCheckpointDir()
    if not cp.isDefined():
        sc.setCheckpointDir(root)
    return str(root).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run's tables."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"
