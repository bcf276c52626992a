"""Silver layer: the interaction fact table and the feature tables, written as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens import storage
from newslens.operators import categories as C
from newslens.operators import user_features as U
from newslens.operators.behaviors import PARSED_BEHAVIORS_SQL, explode_items
from newslens.operators.joins import lookup_join
from newslens.plans.common import articles, category_dim, parsed_behaviors
from newslens.plans.news_reports import silver_news_features_frame

INTERACTION_COLUMNS = ("impression_id", "position", "user_id", "news_id", "clicked", "time",
                       "category", "subcategory", "dataset")


def interactions(parsed: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per kept impression item joined to the catalog (the central fact table).

    The catalog is broadcast when its size is proven small; otherwise AQE splits the
    partitions of popular articles in the shuffle join.
    """
    items = explode_items(parsed, "user_id", "time", "split")
    joined = lookup_join(items, dim.select("news_id", "category", "subcategory"), "news_id", "left")
    return joined.select("impression_id", "position", "user_id", "news_id", "clicked", "time",
                         "category", "subcategory", F.col("split").alias("dataset"))


def silver_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the interaction fact table partitioned by dataset and return it."""
    df = interactions(parsed_behaviors(spark, data_dir), category_dim(spark, data_dir))
    return storage.materialize(df, "silver_interactions", partition_by=["dataset"]).select(
        *INTERACTION_COLUMNS)


SILVER_INTERACTIONS_SQL = "with " + PARSED_BEHAVIORS_SQL + r"""
select it.impression_id, it.position, it.user_id, it.news_id, it.clicked, it.time, n1.category, n1.subcategory,
       it.split dataset
from it left join n1 using (news_id)
"""


def interaction_features(parsed: DataFrame, arts: DataFrame, *extra: str) -> DataFrame:
    """Interactions with the user's history share of the article's category and title length.

    ``extra`` names further columns of ``parsed`` to keep.
    """
    prefs = C.user_category_prefs(parsed, arts).select("user_id", "category", F.col("pref"))
    items = explode_items(parsed, "user_id", *extra)
    joined = lookup_join(items, arts.select("news_id", "category", F.length("title").alias("title_chars")),
                         "news_id", "left")
    return joined.join(prefs, ["user_id", "category"], "left").select(
        "impression_id", "position", "user_id", "news_id", "clicked", "category", "title_chars",
        F.coalesce(F.col("pref"), F.lit(0.0)).alias("user_category_pref"), *extra)


def silver_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-interaction click-model features and return them."""
    df = interaction_features(parsed_behaviors(spark, data_dir), articles(spark, data_dir, "category", "title"))
    return storage.materialize(df, "silver_interaction_features").select(*df.columns)


SILVER_INTERACTION_FEATURES_SQL = "with " + PARSED_BEHAVIORS_SQL + r""",
uc as (select user_id, n1.category, count(*) n from hist join n1 using (news_id) group by 1, 2),
up as (select user_id, category, n / sum(n) over (partition by user_id) pref from uc)
select it.impression_id, it.position, it.user_id, it.news_id, it.clicked, n1.category,
       length(n1.title)::int title_chars, coalesce(up.pref, 0) user_category_pref
from it left join n1 using (news_id) left join up on up.user_id = it.user_id and up.category = n1.category
"""


def silver_news_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-article silver features and return them."""
    df = silver_news_features_frame(spark, data_dir)
    return storage.materialize(df, "silver_news_features").select(*df.columns)


def silver_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the combined user feature table (four blocks, full outer join, gaps as 0)."""
    parsed = parsed_behaviors(spark, data_dir, stored=True)
    df = U.all_user_features(parsed, category_dim(spark, data_dir))
    return storage.materialize(df, "silver_user_features").select(*df.columns)
