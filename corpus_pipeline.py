"""Turns a document corpus into a training set: clean, without near copies and benchmark
passages, mixed to target weights and cut into shards.

Each stage works on all documents that the one before it kept.  ``run`` writes a stage's
result to shared storage and reads it back, so a lost executor repeats one stage at most.
Every row is a document of its own, also if it repeats an id or has none; rows without text
pass the filters.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm import contamination, curriculum, shards, similar_texts, toxicity
from newslens.llm.words import word_count
from newslens.operators.joins import bounded_broadcast
from newslens.storage import materialize

SCORE = "toxicity score"
ROW = "row number"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels doesn't find toxic."""
    model = toxicity.train(*toxicity.labelled_sample(docs, table(spark, data_dir, "labels")))
    return toxicity.score_toxicity(docs, model, score=SCORE).where(F.col(SCORE) < 0.5).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, the first of those with the smallest id, of each group of similar texts."""
    rows = materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    groups = materialize(similar_texts.group_similar_texts(rows, key=ROW).select(F.col("doc_id").alias(ROW), "component_id"), "text-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW))
    kept = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first.alias("first")).select(F.col("first")[ROW].alias(ROW))
    copies = materialize(groups.select(ROW).join(kept, ROW, "left_anti"), "text-copies")
    return rows.join(bounded_broadcast(copies), ROW, "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are benchmark passages."""
    found = contamination.find_benchmark_passages(docs.select(F.struct("*").alias("row"), "text"), table(spark, data_dir, "benchmark"))
    return found.where(~contamination.is_contaminated(F.col("n_hit"), F.col("n_words"))).select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often and in the order in which the mix of sources takes them."""
    return curriculum.training_sequence(curriculum.mix_sources(docs, word_count(F.col("text"))))


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return shards.assign_shards(docs, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
