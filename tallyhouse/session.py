"""Spark session settings and the shared work folder.

Everything the library writes (staging batches, target versions, ledgers, stream
checkpoints) lives below the folder named by ``spark.checkpoint.dir``. On a cluster that
is a shared, durable file system, so a lost executor never loses committed state.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from tallyhouse.errors import ConfigError

# Settings every job relies on: UTC session time (all timestamps are UTC instants),
# adaptive execution for runtime coalescing and skew-join splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "tallyhouse", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on (safe on an existing session)."""
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, SESSION_DEFAULTS[key])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (session conf or context)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if value and not context_dir:
        # DataFrame.checkpoint() writes below the context's folder: keep both the same.
        spark.sparkContext.setCheckpointDir(value)
    value = value or context_dir
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise ConfigError("spark.checkpoint.dir must name a folder that all executors share")
        # A local run has one machine: use a private folder.
        value = tempfile.mkdtemp(prefix="tallyhouse-checkpoints-")
        spark.sparkContext.setCheckpointDir(value)
        value = spark.sparkContext.getCheckpointDir() or value
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder (not created yet)."""
    return f"{checkpoint_dir(spark)}/tallyhouse/{label}-{uuid.uuid4().hex[:12]}"
