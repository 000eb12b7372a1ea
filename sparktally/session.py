"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution (runtime coalescing and skew splits),
# UTC for every timestamp rendered as text, and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app_name: str = "sparktally",
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A local session for development: ``cores`` task threads and no web UI."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach: ``spark.checkpoint.dir`` as configured.

    Jobs keep their output tables, quarantines and reliable checkpoints below it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def qualified(path: str) -> str:
    """``path`` as Spark reads it: without a scheme it lies in the default file system, which may be a remote one."""
    spark = SparkSession.getActiveSession()
    default = spark.conf.get("spark.hadoop.fs.defaultFS", "file:///") if spark else "file:///"
    return path if ":/" in path or default.startswith("file:") else default.rstrip("/") + path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/sparktally/{job}/{uuid.uuid4().hex}"

