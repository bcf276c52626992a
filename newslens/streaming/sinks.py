"""Idempotent micro-batch sinks and the readers of their final state.

``foreachBatch`` writes each micro-batch into its own ``batch=<id>`` folder with
overwrite, so a batch replayed after a failure replaces its own output instead of
duplicating it; together with the checkpoint this gives exactly-once results.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(path, f"batch={batch_id}"))
    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batches written by :func:`batch_writer` (empty when none was written yet)."""
    from pyspark.errors import AnalysisException

    full = schema + ", batch long" if schema else None
    reader = spark.read.schema(full) if full else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException:
        if full is None:
            raise
        return spark.createDataFrame([], full)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Final state of an update-mode aggregate: the row of each key from the newest batch."""
    newest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return updates.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", "batch")
