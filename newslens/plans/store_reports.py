"""Feature-store and model-registry jobs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from newslens import storage
from newslens.operators import feature_store as FS
from newslens.plans.common import parsed_behaviors
from newslens.sources import tables


def feature_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored value of every feature key."""
    return FS.latest(tables.feature_log(spark, data_dir))


FEATURE_LATEST_SQL = r"""
select feature_name, entity_id, entity_type, "value", ts, record_id
from (select *, row_number() over (partition by feature_name, entity_id, entity_type
                                   order by ts desc, record_id desc) rn from feature_log)
where rn = 1
"""


def feature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest features of each entity gathered into a map."""
    return FS.feature_map(tables.feature_log(spark, data_dir))


FEATURE_MAP_SQL = r"""
with l as (select feature_name, entity_id, entity_type, "value" v, ts
           from (select *, row_number() over (partition by feature_name, entity_id, entity_type
                                              order by ts desc, record_id desc) rn from feature_log)
           where rn = 1)
select entity_id, entity_type, map_from_entries(list((feature_name, v))) features, count(*)::int n_features,
       max(ts) last_update
from l group by 1, 2
"""


def feature_store_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append per-user history_length and ctr features to a copy of the feature store.

    The store table is loaded from the input log and then only appended to.
    """
    store = tables.feature_log(spark, data_dir)
    path = posixpath.join(storage.fresh_table_path(spark, "feature_store"))
    storage.write_parquet(store, path)
    written = spark.read.parquet(path)
    values = FS.user_engagement_features(parsed_behaviors(spark, data_dir))
    new_rows = FS.new_feature_rows(written, values)
    storage.write_parquet(new_rows.select(*store.columns), path, mode="append")
    return spark.read.schema(store.schema).parquet(path)


def model_registry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency rank per model and the single version left active by a deploy.

    The deployed registry (is_active rewritten) is written as a new table.
    """
    versions = tables.model_versions(spark, data_dir)
    state = FS.registry_state(versions)
    deployed = versions.drop("is_active").join(
        state.select("model_id", state["active_after_deploy"].alias("is_active")), "model_id")
    storage.materialize(deployed, "model_registry")
    return state


MODEL_REGISTRY_STATE_SQL = r"""
with r as (select *, row_number() over (partition by model_name order by created_at desc, model_id desc) rk
           from model_versions),
c as (select model_name, coalesce(min(rk) filter (where is_active), 1) chosen from r group by 1)
select model_id, model_name, version, created_at, rk::int recency_rank, is_active was_active,
       rk = chosen active_after_deploy
from r join c using (model_name)
"""
