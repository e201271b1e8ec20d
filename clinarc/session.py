"""Session settings and shared storage for clinarc jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every clinarc job relies on.  The session time zone must be UTC:
# instants in the deliveries are UTC and calendar dates are cut in UTC.
# Writes that replace batch partitions ask for dynamic overwrite themselves,
# so the session's own overwrite mode is left alone.  Python workers and the JVM
# both hold the Arrow batch at hand, whose buffers grow by doubling.
JOB_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_local_root: dict[str, str] = {}


def build_session(app_name: str = "clinarc", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings clinarc expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for key, value in {**JOB_CONFIG, **defaults, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings of JOB_CONFIG to an existing session."""
    for key, value in JOB_CONFIG.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints written by jobs.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting (a test or a laptop run) gets a
    fresh temporary folder of its own; a cluster without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _local_root:
        return _local_root[app]
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for clinarc jobs")
    if app not in _local_root:
        _local_root[app] = tempfile.mkdtemp(prefix="clinarc-")
        spark.sparkContext.setCheckpointDir(os.path.join(_local_root[app], "_checkpoints"))
    return _local_root[app]


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder under the shared root that no other run uses."""
    return f"{storage_root(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"
