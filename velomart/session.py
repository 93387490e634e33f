"""Session settings and shared folders.

Jobs that cut lineage or write intermediate tables use the shared folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared storage
(HDFS, S3, ...); only a local-mode session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "velomart", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir``.  When it is unset, a local-mode session gets a new
    temporary folder (recorded back into the setting); any other master must set it,
    since a machine-local folder is not visible to every executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        path = tempfile.mkdtemp(prefix="velomart-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint()`` at the shared folder and return it."""
    path = shared_dir(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
