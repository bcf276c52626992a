"""Explicit schemas and readers of the input tables (one Parquet file or folder each).

Reading with a fixed schema keeps the plan stable when files differ in inferred types
and lets the Parquet reader prune columns and push filters into the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, TS, B = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


NEWS_SCHEMA = _schema(
    ("news_id", S), ("category", S), ("subcategory", S), ("title", S), ("abstract", S),
    ("url", S), ("title_entities", S), ("abstract_entities", S), ("split", S))

BEHAVIORS_SCHEMA = _schema(
    ("impression_id", L), ("user_id", S), ("time", S), ("history", S),
    ("impressions", S), ("split", S))

ENTITY_VECTORS_SCHEMA = _schema(("line", S))

FEATURE_LOG_SCHEMA = _schema(
    ("record_id", L), ("feature_name", S), ("entity_id", S), ("entity_type", S),
    ("value", S), ("ts", TS))

TELEMETRY_SCHEMA = _schema(
    ("seq", L), ("kind", S), ("name", S), ("value", D), ("trace_id", S), ("status", S),
    ("props", S), ("service", S), ("ts", TS), ("received_at", TS))

MODEL_VERSIONS_SCHEMA = _schema(
    ("model_id", L), ("model_name", S), ("version", S), ("uri", S), ("metrics", S),
    ("parameters", S), ("created_at", TS), ("is_active", B))

ARTICLE_PAGES_SCHEMA = _schema(
    ("page_id", L), ("url", S), ("html", S), ("fetched_at", TS))

ENTITY_KNOWLEDGE_SCHEMA = _schema(
    ("record_id", L), ("wikidata_id", S), ("label", S), ("description", S), ("link", S), ("fetched_at", TS))

SCHEMAS = {
    "news": NEWS_SCHEMA,
    "behaviors": BEHAVIORS_SCHEMA,
    "entity_vectors": ENTITY_VECTORS_SCHEMA,
    "feature_log": FEATURE_LOG_SCHEMA,
    "telemetry_events": TELEMETRY_SCHEMA,
    "model_versions": MODEL_VERSIONS_SCHEMA,
    "article_pages": ARTICLE_PAGES_SCHEMA,
    "entity_knowledge": ENTITY_KNOWLEDGE_SCHEMA,
}

INPUT_TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def news(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news")


def behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behaviors")


def entity_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_vectors")


def feature_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_log")


def telemetry_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry_events")


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions")


def article_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_pages")


def entity_knowledge(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_knowledge")


def tag_split(df: DataFrame, split: str, column: str = "split") -> DataFrame:
    """Add the literal split name of a file's rows."""
    from pyspark.sql import functions as F

    return df.withColumn(column, F.lit(split))


def union_splits(frames: dict[str, DataFrame], column: str = "split") -> DataFrame:
    """Union per-split frames by column name, tagging each with its split."""
    out = None
    for split, df in frames.items():
        tagged = tag_split(df, split, column)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
