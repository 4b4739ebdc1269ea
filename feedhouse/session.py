"""Spark session settings the library relies on, and where durable scratch output goes."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes. Wall-clock times are parsed and compared in UTC so that
# results do not depend on the cluster's zone; AQE re-plans joins and shuffle sizes
# from runtime statistics and splits skewed join partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Rows that go to Python at once when they hold long texts.
BATCH_BYTES = 4 << 20


def build_session(app_name: str = "feedhouse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def send_small_batches(spark: SparkSession) -> None:
    """Let Spark hand a few megabytes of rows to Python at once, unless the session sets a size itself.

    Spark counts rows, of which long texts need far more memory, in the executor and in Python.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, BATCH_BYTES)


def shared_scratch(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state between runs write below it, so the files
    survive the loss of any executor. On a cluster the setting must be present; only a
    local-mode session without it gets a fresh temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="feedhouse-checkpoints-"))
    raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for durable output")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``spark.checkpoint.dir`` when set, else set it to ``fallback`` (for local runs)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        folder = fallback
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder (created on first write)."""
    return f"{shared_scratch(spark)}/{job}-{uuid.uuid4().hex[:12]}"
