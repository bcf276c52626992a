"""Incremental interaction fact table from arriving impression-log files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from newslens import storage
from newslens.operators import behaviors as B
from newslens.operators.joins import bounded_broadcast
from newslens.operators.news import categories_dim
from newslens.plans.silver import INTERACTION_COLUMNS, interactions
from newslens.sources.tables import BEHAVIORS_SCHEMA, news


def interaction_stream(spark: SparkSession, source_dir: str, catalog: DataFrame, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming interactions: repeated impression lines dropped across batches (keyed
    state on impression_id), items exploded and joined to the static catalog.

    ``file_glob`` names files of ``source_dir``, or folders of files."""
    reader = spark.readStream.schema(BEHAVIORS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(posixpath.join(source_dir, file_glob)).dropDuplicates(["impression_id"])
    parsed = B.parse_behaviors(raw, dedupe=False)
    dim = bounded_broadcast(catalog)
    return interactions(parsed, dim)


def stream_interactions(spark: SparkSession, source_dir: str, catalog_dir: str, file_glob: str = "*.parquet",
                        sink: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append new interactions to the silver table (Parquet file sink, checkpointed)."""
    sink = sink or storage.fresh_table_path(spark, "silver_interactions_stream")
    checkpoint = checkpoint or storage.fresh_checkpoint_path(spark, "stream_interactions")
    catalog = categories_dim(news(spark, catalog_dir)).select("news_id", "category", "subcategory")
    stream = interaction_stream(spark, source_dir, catalog, file_glob, max_files_per_trigger)
    q = (stream.writeStream.format("parquet").outputMode("append").partitionBy("dataset")
         .option("path", sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(stream.schema).parquet(sink).select(*INTERACTION_COLUMNS)
