"""Data-quality, drift and manifest jobs."""

from __future__ import annotations

import posixpath

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens import storage
from newslens.operators import quality as Q
from newslens.operators.rules import Check, Rule, validate_tables
from newslens.plans.behavior_reports import WITH
from newslens.plans.common import parsed_behaviors
from newslens.sources import tables


def dq_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad counts per column and rule of the impression log, in one pass."""
    return Q.dq_validate(tables.behaviors(spark, data_dir))


DQ_VALIDATE_SQL = r"""
with t as (select *, list_filter(string_split_regex(coalesce(impressions, ''), '\s+'), lambda x: x <> '') toks
           from behaviors),
a as (select count(*) checked,
        count(*) filter (where impression_id is null) c1,
        count(*) - count(distinct impression_id) c2,
        count(*) filter (where user_id is null) c3,
        count(*) filter (where user_id is not null and not regexp_full_match(user_id, 'U[0-9]+')) c4,
        count(*) filter (where not coalesce(regexp_full_match(time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                          and try_strptime(time, '%m/%d/%Y %I:%M:%S %p') is not null, false)) c5,
        0 c6,
        count(*) filter (where len(list_filter(toks, lambda x: regexp_full_match(x, 'N[0-9]+(-[01])?'))) = 0) c7,
        count(*) filter (where not coalesce(split in ('train', 'dev', 'test'), false)) c8
      from t)
select unnest(['impression_id', 'impression_id', 'user_id', 'user_id', 'time', 'history', 'impressions', 'split'])
         column_name,
       unnest(['not_null', 'unique', 'not_null', 'pattern', 'log_format', 'is_string_or_null', 'min_items_1', 'enum'])
         rule,
       checked, unnest([c1, c2, c3, c4, c5, c6, c7, c8])::bigint bad_count,
       unnest([c1, c2, c3, c4, c5, c6, c7, c8]) = 0 passed
from a
"""


#: What the catalog, the telemetry feed and the feature store are expected to keep to.
EXPECTED = (
    Rule("news", "news_id", "unique"),
    Rule("news", "abstract", "not_null"),
    Rule("news", "title", "max_length", 80),
    Rule("news", "language", "required"),
    Rule("telemetry_events", "value", "type", "numeric"),
    Rule("telemetry_events", "value", "min", 0),
    Rule("telemetry_events", "value", "max", 500),
    Rule("telemetry_events", "ts", "type", "string"),
    Rule("telemetry_events", "props", "custom", "JSON object"),
    Rule("feature_log", "record_id", "unique"),
    Rule("feature_log", "value", "not_null"),
    Rule("feature_log", "ts", "type", "datetime"),
)
CHECKS: dict[str, Check] = {"JSON object": lambda text: F.json_object_keys(text).isNotNull()}


def rule_validation(spark: SparkSession, data_dir: str, rules: Iterable[Rule] = EXPECTED,
                    checks: Mapping[str, Check] = CHECKS) -> DataFrame:
    """Bad counts of any tables under the caller's rules and custom column checks."""
    rules = [Rule(*r) for r in rules]
    named = {r.table: spark.read.parquet(tables.table_path(data_dir, r.table)) for r in rules}
    return validate_tables(named, rules, checks)


RULE_VALIDATION_SQL = r"""
with n as (select count(*) checked, count(*) - count(distinct news_id) c1, count(*) filter (where abstract is null) c2,
                  count(*) filter (where length(title) > 80) c3 from news),
t as (select count(*) checked, count(*) filter (where value < 0) c1, count(*) filter (where value > 500 and not isnan(value)) c2,
             count(*) filter (where props is not null and not coalesce(json_valid(props) and json_type(props) = 'OBJECT', false)) c3
      from telemetry_events),
f as (select count(*) checked, count(*) - count(distinct record_id) c1, count(*) filter (where value is null) c2 from feature_log),
r as (select 'news' table_name, unnest(['news_id', 'abstract', 'title', 'language']) column_name,
             unnest(['unique', 'not_null', 'max_length', 'required']) "rule", checked, unnest([c1, c2, c3, 1]) bad_count from n
      union all
      select 'telemetry_events', unnest(['value', 'value', 'value', 'ts', 'props']), unnest(['type', 'min', 'max', 'type', 'custom']),
             checked, unnest([0, c1, c2, 1, c3]) from t
      union all
      select 'feature_log', unnest(['record_id', 'value', 'ts']), unnest(['unique', 'not_null', 'type']), checked, unnest([c1, c2, 0]) from f)
select *, bad_count = 0 passed from r
"""


def raw_structure_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure checks over every raw row of the catalog, impression log and vector file."""
    return Q.raw_structure_checks(tables.news(spark, data_dir), tables.behaviors(spark, data_dir),
                                  tables.entity_vectors(spark, data_dir))


RAW_STRUCTURE_CHECKS_SQL = r"""
with bt as (select *, list_filter(string_split_regex(coalesce(impressions, ''), '\s+'), lambda x: x <> '') toks
            from behaviors),
bb as (select count(*) n,
         count(*) filter (where len(list_filter(toks, lambda t: not case when split = 'test'
             then regexp_full_match(t, 'N[0-9]+') else regexp_full_match(t, 'N[0-9]+-[01]') end)) > 0) m,
         count(*) filter (where coalesce(try_strptime(time, '%m/%d/%Y %I:%M:%S %p'),
                                         try_strptime(time, '%Y-%m-%d %H:%M:%S')) is null) ti,
         count(*) - count(distinct impression_id) r from bt),
nn as (select count(*) n,
         count(*) filter (where (title_entities is not null and not coalesce(json_valid(title_entities)
                                   and json_type(title_entities) = 'ARRAY', false))
                             or (abstract_entities is not null and not coalesce(json_valid(abstract_entities)
                                   and json_type(abstract_entities) = 'ARRAY', false))) e,
         count(*) - (select count(*) from (select distinct * from news)) r from news),
vv as (select count(*) n,
         count(*) filter (where len(string_split(regexp_replace(line, '\t+$', ''), chr(9))) - 1 <> 100) w,
         count(*) - count(distinct string_split(regexp_replace(line, '\t+$', ''), chr(9))[1]) r from entity_vectors)
select 'behaviors' table_name, 'items_malformed' "check", n checked, m bad_count from bb
union all select 'behaviors', 'time_invalid', n, ti from bb
union all select 'behaviors', 'repeated_id', n, r from bb
union all select 'news', 'entities_invalid', n, e from nn
union all select 'news', 'repeated_line', n, r from nn
union all select 'entity_vectors', 'width_mismatch', n, w from vv
union all select 'entity_vectors', 'repeated_id', n, r from vv
"""


def drift_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and standard-deviation drift of engagement columns, train vs dev rows."""
    return Q.drift_numeric(parsed_behaviors(spark, data_dir))


DRIFT_NUMERIC_SQL = WITH + r"""
r as (select split, history_length::double history_length, impressions_count::double impressions_count,
             case when impressions_count > 0 then click_count / impressions_count else 0 end click_ratio
      from rowstats where split in ('train', 'dev')),
l as (unpivot r on history_length, impressions_count, click_ratio into name column_name value v),
s as (select column_name, avg(v) filter (where split = 'train') ref_mean, avg(v) filter (where split = 'dev') cur_mean,
             stddev_pop(v) filter (where split = 'train') ref_std, stddev_pop(v) filter (where split = 'dev') cur_std
      from l group by 1)
select column_name, ref_mean, cur_mean, ref_std, cur_std, abs(cur_mean - ref_mean) mean_diff,
       case when ref_mean <> 0 then abs(cur_mean - ref_mean) / abs(ref_mean) end mean_rel,
       abs(cur_std - ref_std) std_diff,
       case when ref_std <> 0 then abs(cur_std - ref_std) / abs(ref_std) end std_rel
from s
"""


def layer_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each input table; also written as a JSON manifest file."""
    frames = {name: spark.read.parquet(tables.table_path(data_dir, name)) for name in tables.INPUT_TABLES}
    manifest = storage.materialize(Q.layer_manifest(frames), "layer_manifest")
    target = posixpath.join(storage.fresh_table_path(spark, "layer_manifest_json"))
    manifest.coalesce(1).write.mode("overwrite").json(target)
    return manifest


LAYER_MANIFEST_SQL = r"""
select 'news' table_name, count(*) n_rows, 9 n_columns from news
union all select 'behaviors', count(*), 6 from behaviors
union all select 'entity_vectors', count(*), 1 from entity_vectors
union all select 'feature_log', count(*), 6 from feature_log
union all select 'telemetry_events', count(*), 10 from telemetry_events
union all select 'model_versions', count(*), 8 from model_versions
union all select 'article_pages', count(*), 4 from article_pages
union all select 'entity_knowledge', count(*), 6 from entity_knowledge
"""
