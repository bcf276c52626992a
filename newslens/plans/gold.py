"""Gold (serving) layer: catalog merge, users and articles tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens import storage
from newslens.operators import news_stats as NS
from newslens.operators import user_features as U
from newslens.operators.news import ARTICLES_SQL, split_rank
from newslens.plans.common import parsed_behaviors
from newslens.sources import tables

CATALOG_CONTENT = ("category", "subcategory", "title", "abstract", "url", "title_entities",
                   "abstract_entities")
CATALOG_COLUMNS = ("news_id", *CATALOG_CONTENT, "splits", "first_split")


def catalog_from_files(news_raw: DataFrame) -> DataFrame:
    """One row per news_id: content of the latest split file, sorted split names, first split."""
    content = F.struct(*CATALOG_CONTENT)
    g = news_raw.groupBy("news_id").agg(
        F.max_by(content, F.struct(split_rank("split"), F.col("split"))).alias("c"),
        F.sort_array(F.collect_set("split")).alias("splits"),
        F.min_by("split", F.struct(split_rank("split"), F.col("split"))).alias("first_split"),
        F.max(F.struct(split_rank("split").alias("r"), F.col("split").alias("s"))).alias("last"))
    return g.select("news_id", *[F.col(f"c.{c}").alias(c) for c in CATALOG_CONTENT],
                    "splits", "first_split", F.col("last.r").alias("last_rank"))


def merge_catalog(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    """Upsert: content comes from the latest split file, the newer load among equal ones;
    split lists are united."""
    if existing is None:
        return new.select(*CATALOG_COLUMNS)
    listed = F.when(F.array_contains("splits", "test"), 2).when(F.array_contains("splits", "dev"), 1).when(
        F.array_contains("splits", "train"), 0).otherwise(-1)
    old = existing.select(*CATALOG_COLUMNS, listed.alias("last_rank"), F.lit(0).alias("load"))
    both = old.unionByName(new.select(*CATALOG_COLUMNS, "last_rank", F.lit(1).alias("load")))
    rank_first = F.struct(split_rank("first_split"), F.col("first_split"))
    g = both.groupBy("news_id").agg(
        F.max_by(F.struct(*CATALOG_CONTENT), F.struct("last_rank", "load")).alias("c"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("splits")))).alias("splits"),
        F.min_by("first_split", rank_first).alias("first_split"))
    return g.select("news_id", *[F.col(f"c.{c}").alias(c) for c in CATALOG_CONTENT],
                    "splits", "first_split")


def news_catalog_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the per-split catalog files into the catalog table keyed by news_id (upsert)."""
    target = table_dir or storage.fresh_table_path(spark, "news_catalog")
    new = catalog_from_files(tables.news(spark, data_dir))
    return storage.upsert(new, target, merge_catalog).select(*CATALOG_COLUMNS)


NEWS_CATALOG_MERGE_SQL = r"""
with r as (select *, case split when 'train' then 0 when 'dev' then 1 when 'test' then 2 else -1 end sr from news),
c as (select news_id, arg_max((category, subcategory, title, abstract, url, title_entities, abstract_entities),
                               (sr, split)) c,
             list_sort(list_distinct(list(split))) splits, arg_min(split, (sr, split)) first_split
      from r group by 1)
select news_id, c[1] category, c[2] subcategory, c[3] title, c[4] abstract, c[5] url, c[6] title_entities,
       c[7] abstract_entities, splits, first_split
from c
"""


def merge_users(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    """Keep one row per user: the earliest first_seen and the larger history count."""
    if existing is None:
        return new
    both = existing.select(*new.columns).unionByName(new)
    return both.groupBy("user_id").agg(F.min("first_seen").alias("first_seen"),
                                       F.max("history_count").alias("history_count"))


def gold_users(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the serving users table keyed by user_id and return it."""
    target = table_dir or storage.fresh_table_path(spark, "gold_users")
    new = U.gold_users(parsed_behaviors(spark, data_dir))
    return storage.upsert(new, target, merge_users)


def gold_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the serving articles table partitioned by category and return it."""
    df = NS.gold_articles(tables.news(spark, data_dir))
    return storage.materialize(df, "gold_articles", partition_by=["category"]).select(*df.columns)


GOLD_ARTICLES_SQL = "with " + ARTICLES_SQL + r"""
select news_id, category, subcategory, title, abstract, url,
       list_transform(te, lambda e: e.WikidataId) title_entity_ids,
       list_transform(ae, lambda e: e.WikidataId) abstract_entity_ids,
       list_sort(list_distinct(list_filter(list_transform(te, lambda e: e.WikidataId)
                                           || list_transform(ae, lambda e: e.WikidataId), lambda x: x is not null)))
         entity_ids,
       len(list_filter(string_split_regex(coalesce(title, ''), '\s+'), lambda t: t <> ''))::int title_words,
       abstract is not null and abstract <> '' has_abstract
from ne join (select news_id, url from na) u using (news_id)
"""
