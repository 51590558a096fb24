"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions (a catch-all encounter
# holds many rows) and turns joins into broadcasts only when the measured
# side is under the threshold, so no join is forced to broadcast.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "renalwatch") -> SparkSession:
    """A local session with the recommended settings, for tests and single-node runs."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    b = b.config("spark.driver.memory", "8g")
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Taken from ``spark.checkpoint.dir`` when the cluster names one. Only a
    local session without it gets a fresh folder of its own; elsewhere a
    missing setting is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ctx = spark.sparkContext
    existing = ctx.getCheckpointDir() if hasattr(ctx, "getCheckpointDir") else None
    if existing:
        return existing.rstrip("/")
    if not ctx.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")
    path = tempfile.mkdtemp(prefix="renalwatch-")
    ctx.setCheckpointDir(path)
    return ctx.getCheckpointDir().rstrip("/")
