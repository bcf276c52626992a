"""Ad-hoc SQL and batch functions over the input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from newslens.sources import tables


def register_views(spark: SparkSession, data_dir: str, names=tables.INPUT_TABLES) -> list[str]:
    """Register the input tables as temporary views under their own names."""
    for name in names:
        tables.read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return list(names)


def run_sql(spark: SparkSession, data_dir: str, query: str, args: dict | None = None) -> DataFrame:
    """Run a (parameterised) SQL query over the registered input tables."""
    register_views(spark, data_dir)
    return spark.sql(query, args=args or {})


def apply_in_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a pandas frame -> frame function to every Arrow batch of every partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameterised SQL over the views: articles and their distinct clicks (one per user
    and article) per category."""
    return run_sql(spark, data_dir, """
        with clicks as (
          select news_id, count(distinct user_id) as clicks
          from (select user_id, substring_index(item, '-', 1) as news_id
                from behaviors lateral view explode(split(impressions, ' ')) as item
                where split <> 'test' and item rlike :clicked_item)
          group by news_id)
        select n.category, count(n.news_id) as articles, coalesce(sum(c.clicks), 0) as clicks
        from (select distinct news_id, category from news) n left join clicks c on n.news_id = c.news_id
        group by n.category
    """, {"clicked_item": "^N[0-9]+-1$"})


SQL_VIEW_SQL = r"""
with clicks as (
  select news_id, count(distinct user_id) clicks
  from (select user_id, split, unnest(string_split(impressions, ' ')) item from behaviors)
       , lateral (select split_part(item, '-', 1) news_id)
  where split <> 'test' and regexp_full_match(item, 'N[0-9]+-1') group by news_id)
select n.category, count(n.news_id) articles, coalesce(sum(c.clicks), 0)::bigint clicks
from (select distinct news_id, category from news) n left join clicks c on n.news_id = c.news_id
group by n.category
"""
