"""Session settings and the shared work folder.

Stored tables, staging folders and streaming checkpoints live under one shared
folder. On a cluster that folder is the one named by ``spark.checkpoint.dir``;
it is read from the session and never replaced. Only a local session without
that setting (tests, a laptop) gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clocks, adaptive execution (coalescing
# small shuffle partitions and splitting skewed join partitions at run time), and
# many partition folders listed by each task (by default each gets its own task).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "48",
}


def local_session(
    app: str = "strata", cores: int = 8, shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A local session for tests and small runs, with the UI switched off.
    In local mode the driver JVM runs every task, so it gets the memory."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the settings the jobs' results depend on (time zone) and enable AQE."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints.

    Reads ``spark.checkpoint.dir``. When it is unset, a local session gets a
    fresh temporary folder (and the setting is filled in); a cluster session
    without it is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")
    root = tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_name(prefix: str) -> str:
    """A name that no earlier run used: prefix plus a short random suffix."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
