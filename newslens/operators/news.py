"""Article catalog operators: one row per article, parsed entities, lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.parsing import entity_json_valid, parse_entities, whitespace_tokens

SPLIT_ORDER = ("train", "dev", "test")


def split_rank(col: str = "split"):
    """0, 1, 2 for train, dev, test; later files rank higher."""
    c = F.col(col)
    return F.when(c == "train", 0).when(c == "dev", 1).when(c == "test", 2).otherwise(-1)


def articles(news_raw: DataFrame, *columns: str) -> DataFrame:
    """One row per news_id.

    Split files repeat an article; when their lines differ, the line of the latest
    split file (train < dev < test) wins, which makes the choice independent of file
    and partition order.  A grouped ``max_by`` keeps it a partial aggregate.  Passing
    ``columns`` projects them (with news_id and split) before the aggregation, so the
    scan reads only those columns.
    """
    if columns:
        keep = ["news_id", *[c for c in columns if c not in ("news_id", "split")], "split"]
        news_raw = news_raw.select(*keep)
    cols = news_raw.columns
    latest = F.max_by(F.struct(*cols), F.struct(split_rank("split"), F.col("split")))
    return news_raw.groupBy("news_id").agg(latest.alias("a")).select(
        *[F.col(f"a.{c}").alias(c) for c in cols])


def categories_dim(news_raw: DataFrame) -> DataFrame:
    """news_id -> category, subcategory (one row per article)."""
    return articles(news_raw.select("news_id", "category", "subcategory", "split"))


def with_entities(df: DataFrame) -> DataFrame:
    """Add parsed ``title_entities_arr`` / ``abstract_entities_arr`` columns."""
    return df.withColumn("title_entities_arr", parse_entities("title_entities")) \
             .withColumn("abstract_entities_arr", parse_entities("abstract_entities"))


def bronze_news(news_raw: DataFrame) -> DataFrame:
    """Bronze article rows: one per distinct (news_id, split) with parsed entities."""
    df = news_raw.dropDuplicates(["news_id", "split"])
    te, ae = parse_entities("title_entities"), parse_entities("abstract_entities")
    return df.select(
        "news_id", "split", "category", "subcategory", "title", "abstract", "url",
        te.alias("title_entities"), ae.alias("abstract_entities"),
        entity_json_valid("title_entities", "abstract_entities").alias("entity_json_valid"),
    ).select(
        "news_id", "split", "category", "subcategory", "title", "abstract", "url",
        "title_entities", "abstract_entities",
        F.length("title").alias("title_length"),
        F.coalesce(F.length("abstract"), F.lit(0)).alias("abstract_length"),
        F.size("title_entities").alias("title_entity_count"),
        F.size("abstract_entities").alias("abstract_entity_count"),
        "entity_json_valid",
    )


def word_count(col: str):
    return F.size(whitespace_tokens(col))


# DuckDB form of one-row-per-article with parsed entities and one row per mention; the
# shared prelude of reference queries over the catalog.
ENTITY_JSON_SQL_TYPE = ('[{"Label":"VARCHAR","Type":"VARCHAR","WikidataId":"VARCHAR",'
                        '"Confidence":"DOUBLE","OccurrenceOffsets":["INTEGER"],'
                        '"SurfaceForms":["VARCHAR"]}]')

ARTICLES_SQL = r"""
na as (select * exclude (rn__) from (select *, row_number() over (partition by news_id order by
       case split when 'test' then 2 when 'dev' then 1 when 'train' then 0 else -1 end desc, split desc) rn__
       from news) where rn__ = 1),
ne as (select news_id, category, subcategory, title, abstract,
              from_json(case when json_valid(title_entities) and json_type(title_entities) = 'ARRAY'
                             then title_entities else '[]' end, '""" + ENTITY_JSON_SQL_TYPE + r"""') te,
              from_json(case when json_valid(abstract_entities) and json_type(abstract_entities) = 'ARRAY'
                             then abstract_entities else '[]' end, '""" + ENTITY_JSON_SQL_TYPE + r"""') ae
       from na),
m as (select news_id, 'title' source, title text, unnest(range(len(te)))::int position, unnest(te) e from ne
      union all
      select news_id, 'abstract', abstract, unnest(range(len(ae)))::int, unnest(ae) from ne)
"""
