"""Sentiment reports under a lexicon of the caller's choice: a table of words and valences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import lexicon as LX
from newslens.operators.news import ARTICLES_SQL
from newslens.plans.common import parsed_behaviors
from newslens.sources import tables

#: Words that colour a headline.
HEADLINE_WORDS = {
    "good": 1.9, "great": 3.1, "excellent": 2.7, "happy": 2.7, "love": 3.2, "best": 3.2, "bad": -2.5, "terrible": -2.1,
    "awful": -2.0, "horrible": -2.5, "sad": -2.1, "crisis": -3.1, "tragedy": -3.4, "attack": -2.1,
}
#: Words that colour the name of an entity.
NAME_WORDS = {"mutual": 1.1, "union": 1.4, "harbor": 0.9, "group": -0.1, "works": -0.7, "collective": -0.8, "province": -1.1}


def lexicon_table(spark: SparkSession, words: dict[str, float]) -> DataFrame:
    return spark.createDataFrame(list(words.items()), "word string, valence double")


def ctr_by_sentiment(spark: SparkSession, data_dir: str, lexicon: DataFrame | None = None) -> DataFrame:
    """Click rate by headline sentiment."""
    lexicon = lexicon_table(spark, HEADLINE_WORDS) if lexicon is None else lexicon
    return LX.ctr_by_sentiment(parsed_behaviors(spark, data_dir), tables.news(spark, data_dir), lexicon)


def entity_sentiment_by_type(spark: SparkSession, data_dir: str, lexicon: DataFrame | None = None) -> DataFrame:
    """Sentiment of entity names within each entity type."""
    lexicon = lexicon_table(spark, NAME_WORDS) if lexicon is None else lexicon
    return LX.entity_sentiment_by_type(tables.news(spark, data_dir), lexicon)


def sentiment_sql(texts: str, words: dict[str, float]) -> str:
    """DuckDB views: ``rated`` (text, sentiment) of the distinct texts that the query ``texts`` gives."""
    listed = ", ".join(f"('{w}', {v})" for w, v in words.items())
    return rf"""
lex(word, valence) as (values {listed}),
txt as (select distinct text from ({texts})),
hit as (select text, sum(valence) s from (select text, unnest(regexp_extract_all(lower(text), '\p{{L}}+')) word from txt)
        join lex using (word) group by 1),
rated as (select text, case when text = '' then 'Unknown' when coalesce(s, 0) / sqrt(coalesce(s, 0) ** 2 + 15) >= 0.05 then 'Positive'
                            when coalesce(s, 0) / sqrt(coalesce(s, 0) ** 2 + 15) <= -0.05 then 'Negative' else 'Neutral' end sentiment
          from txt left join hit using (text))"""


CTR_BY_SENTIMENT_SQL = "with " + ARTICLES_SQL + "," + sentiment_sql("select title as text from na", HEADLINE_WORDS) + r""",
rows as (select distinct on (impression_id) impression_id, impressions from behaviors where split in ('train', 'dev')),
it as (select unnest(string_split_regex(impressions, '\s+')) item from rows),
shown as (select split_part(item, '-', 1) news_id, count(*) n, count(*) filter (where item like '%-1') c
          from it where regexp_full_match(item, 'N[0-9]+-[01]') group by 1)
select sentiment, count(*) articles, coalesce(sum(n), 0)::bigint impressions, coalesce(sum(c), 0)::bigint clicks,
       case when sum(n) > 0 then sum(c) / sum(n) end ctr
from na join rated on rated.text = na.title left join shown using (news_id) group by 1
"""

ENTITY_SENTIMENT_BY_TYPE_SQL = ("with " + ARTICLES_SQL + "," + sentiment_sql("select e.Label as text from m where e.Label is not null", NAME_WORDS) + r"""
select e.Type as type, sentiment, count(*) mentions, 100.0 * count(*) / sum(count(*)) over (partition by e.Type) pct
from m join rated on rated.text = e.Label where e.Type is not null and sentiment <> 'Unknown' group by 1, 2
""")
