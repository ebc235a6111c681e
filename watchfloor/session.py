"""Session settings the library's semantics depend on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job applies before building a plan.
#  - UTC session zone: calendar buckets, shifts and zoneless vendor times are UTC.
#  - ANSI mode: a payload leaf that fails its cast fails the job instead of
#    silently becoming NULL.
#  - LAST_WIN map keys / duplicate JSON keys: a JSON object that repeats a key
#    is well-formed and keeps its last value.
#  - AQE with skew-join splitting: a single hot hostname or alert id can hold a
#    large share of rows; AQE splits such partitions at run time and turns
#    joins whose side turns out small into broadcast joins after measuring it;
#    splitting is forced even where it costs an extra shuffle.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the transforms rely on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that write tables or cut lineage put their output below this folder,
    which every executor can reach.  Raises if the cluster names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location all executors can reach"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/watchfloor/{job}/{uuid.uuid4().hex}"


def stored(rows: DataFrame, job: str) -> DataFrame:
    """Write rows as a table below the shared checkpoint folder and read them back.

    Like a checkpoint, but compressed, by column, and of known size, so that
    Spark can choose its joins by it.  The folder belongs to the checkpoint
    folder and goes when the cluster clears that.
    """
    folder = job_folder(rows.sparkSession, job)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder named by the session."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
