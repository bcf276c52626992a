"""Append-only feature store and model registry operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.operators.behaviors import safe_ratio

KEY = ("feature_name", "entity_id", "entity_type")


def latest(features: DataFrame) -> DataFrame:
    """Latest row per feature key: greatest ts, ties broken by the greatest record_id."""
    pick = F.max_by(F.struct("value", "ts", "record_id"), F.struct("ts", "record_id"))
    return features.groupBy(*KEY).agg(pick.alias("r")).select(
        *KEY, F.col("r.value").alias("value"), F.col("r.ts").alias("ts"), F.col("r.record_id").alias("record_id"))


def feature_map(features: DataFrame) -> DataFrame:
    """All latest features of an entity as one map from feature name to JSON value."""
    last = latest(features)
    return last.groupBy("entity_id", "entity_type").agg(
        F.map_from_entries(F.collect_list(F.struct("feature_name", "value"))).alias("features"),
        F.max("ts").alias("last_update")).select(
        "entity_id", "entity_type", "features", F.size("features").alias("n_features"), "last_update")


def user_engagement_features(parsed: DataFrame) -> DataFrame:
    """(entity_id, feature_name, value JSON) for history_length and ctr of every user."""
    per_user = parsed.groupBy("user_id").agg(
        F.avg("history_length").alias("history_length"),
        safe_ratio(F.sum("click_count"), F.sum("impressions_count")).alias("ctr"))
    long = per_user.unpivot(["user_id"], ["history_length", "ctr"], "feature_name", "v")
    return long.select(F.col("user_id").alias("entity_id"), "feature_name",
                       F.col("v").cast("double").cast("string").alias("value"))


def new_feature_rows(store: DataFrame, values: DataFrame) -> DataFrame:
    """Feature rows to append: ids above the store's largest record_id, ts = run time.

    Ids are the store maximum + 1 + a unique per-row id, so no single task numbers rows.
    """
    top = store.agg(F.coalesce(F.max("record_id"), F.lit(0)).alias("top"))
    return values.crossJoin(F.broadcast(top)).select(
        (F.col("top") + 1 + F.monotonically_increasing_id()).alias("record_id"),
        "feature_name", "entity_id", F.lit("user").alias("entity_type"), "value",
        F.current_timestamp().alias("ts"))


def registry_state(versions: DataFrame) -> DataFrame:
    """Versions per model newest first, and the one row per model left active by a deploy."""
    order = Window.partitionBy("model_name").orderBy(F.col("created_at").desc(), F.col("model_id").desc())
    ranked = versions.withColumn("recency_rank", F.row_number().over(order))
    per_model = Window.partitionBy("model_name")
    best_active = F.min(F.when(F.col("is_active"), F.col("recency_rank"))).over(per_model)
    chosen = F.coalesce(best_active, F.lit(1))
    return ranked.select("model_id", "model_name", "version", "created_at", "recency_rank",
                         F.col("is_active").alias("was_active"),
                         (F.col("recency_rank") == chosen).alias("active_after_deploy"))
