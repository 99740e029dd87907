"""Session settings and small helpers for sizing joins and placing output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs expect (idempotent)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Intermediate tables are written below it so that they survive the loss
    of an executor. The session must name one (``spark.checkpoint.dir``).
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        # A local session runs every executor on this machine, so a fresh
        # folder here is shared by all of them.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelstat-"))
        return sc.getCheckpointDir().rstrip("/")
    raise ValueError(
        "No shared folder: start the session with spark.checkpoint.dir set "
        "to a folder every executor can reach."
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"
