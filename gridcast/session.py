"""Spark session settings the operators are written for, and shared folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session options the operators rely on: UTC day boundaries, adaptive
# execution (runtime join choice, partition coalescing, skew splitting),
# Arrow for pandas UDFs.
SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "gridcast") -> SparkSession:
    """Local session for tests and small runs; clusters pass their own settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_OPTIONS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_session_options(spark: SparkSession) -> None:
    """Set the options that change results (time zone) on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from ``spark.checkpoint.dir``.

    A cluster must name it. Only a local session (tests, single-machine
    runs) without one gets a fresh temporary folder, which the Spark context
    then keeps."""
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if not configured and not current:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="gridcast-shared-")
    if not current:
        context.setCheckpointDir(configured)
    return configured or current


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Path of a new, unique folder under the shared folder for one job run;
    whoever writes there first creates it."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
