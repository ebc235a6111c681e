"""Session set-up shared by the document jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchfloor.session import configure, ensure_checkpoint_dir

# Rows handed to Python at a time.  Texts can be long, so batches are small.
BATCH_ROWS = "250"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's settings, a shared checkpoint folder and small Arrow batches."""
    configure(spark)
    ensure_checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table stored as ``<root>/<name>.parquet``."""
    return prepare(spark).read.parquet(f"{root}/{name}.parquet")
