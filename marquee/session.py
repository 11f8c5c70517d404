"""Spark session settings and the shared work folder.

Jobs never pick a machine-local folder: folders for checkpoints, stream
state and written snapshots come from the session's ``spark.checkpoint.dir``
(a shared file system on a cluster) or from an explicit argument.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: one time zone, adaptive execution (coalesces
# small shuffles, splits skewed join partitions at run time).
SESSION_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A local session for tests and benchmarks (no web UI)."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("marquee")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in {**SESSION_CONF, **extra}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession, purpose: str, folder: str | None = None) -> str:
    """A fresh folder for one run of a job, under ``folder`` if given, else
    under the session's checkpoint folder (``spark.checkpoint.dir``).  Only a
    local-mode session without one falls back to a new temporary folder."""
    base = folder or spark.sparkContext.getCheckpointDir() or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not base and spark.sparkContext.master.startswith("local"):
        # A local session has no cluster: its executors share this machine's disk.
        base = tempfile.mkdtemp(prefix="marquee-")
    if not base:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir or pass a folder explicitly"
        )
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
