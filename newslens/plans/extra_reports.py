"""Further jobs: impression parsing conventions, wide and compact entity forms and the
combined per-article text-feature block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.parsing import IMPRESSION_PARSE_MODES, failing_item, impression_items_mode
from newslens.operators import behaviors as B
from newslens.operators import engagement as E
from newslens.operators import entities as EN
from newslens.operators import news_stats as NS
from newslens.operators import text_features as TF
from newslens.operators.behaviors import PARSED_BEHAVIORS_SQL, distinct_rows
from newslens.operators.news import ARTICLES_SQL, articles
from newslens.plans.common import parsed_behaviors
from newslens.sources import tables


def impression_parse_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of every distinct impression row under each parsing convention, long form:
    impression_id, mode, position, news_id, clicked, failed_item.

    Two conventions reject a whole row for one malformed item.  Such a row gives one line
    that names the first such item, without position, news_id and clicked.
    """
    return items_by_mode(distinct_rows(tables.behaviors(spark, data_dir)))


def items_by_mode(rows: DataFrame) -> DataFrame:
    rejected = F.array(F.struct(F.lit(None).cast("string").alias("news_id"), F.lit(None).cast("int").alias("clicked")))

    def parsed(mode: str) -> Column:
        failed = failing_item("impressions", "split", mode)
        items = F.when(failed.isNull(), impression_items_mode("impressions", "split", mode)).otherwise(rejected)
        return F.struct(F.lit(mode).alias("mode"), failed.alias("failed_item"), items.alias("items"))

    return (rows.select("impression_id", F.inline(F.array(*[parsed(m) for m in IMPRESSION_PARSE_MODES])))
            .select("impression_id", "mode", "failed_item", F.posexplode("items").alias("at", "item"))
            .select("impression_id", "mode", F.when(F.col("failed_item").isNull(), F.col("at")).alias("position"),
                    "item.news_id", "item.clicked", "failed_item"))


def entities_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five title and first five abstract entities of every article as columns."""
    return EN.entities_wide(tables.news(spark, data_dir), 5)


def entities_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-joined entity labels, types, ids and confidences per article."""
    return EN.entities_compact(tables.news(spark, data_dir))


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readability, sentiment and text statistics of every article in one row."""
    return TF.text_feature_block(tables.news(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of every distinct impression row."""
    return B.time_features(parsed_behaviors(spark, data_dir))


TIME_FEATURES_SQL = "with " + PARSED_BEHAVIORS_SQL + r"""
select impression_id, time, hour(time) "hour", day(time) "day", (isodow(time) - 1)::int day_of_week,
       dayname(time) day_name, week(time)::int "week", month(time) "month", year(time) "year",
       isodow(time) in (6, 7) is_weekend,
       case when time is null then null when hour(time) >= 5 and hour(time) < 12 then 'Morning'
            when hour(time) >= 12 and hour(time) < 17 then 'Afternoon'
            when hour(time) >= 17 and hour(time) < 22 then 'Evening' else 'Night' end time_of_day,
       case when time is null then null when hour(time) >= 6 and hour(time) < 12 then 'morning'
            when hour(time) >= 12 and hour(time) < 18 then 'afternoon'
            when hour(time) >= 18 then 'evening' else 'night' end day_part
from b
"""


def behavior_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row engagement columns with the five-level engagement bucket."""
    return B.behavior_metrics(parsed_behaviors(spark, data_dir))


BEHAVIOR_METRICS_SQL = "with " + PARSED_BEHAVIORS_SQL + r"""
select impression_id, user_id, split, history_length::int history_length, impressions_count::int impressions_count,
       click_count::int click_count,
       case when impressions_count > 0 then click_count / impressions_count else 0 end click_ratio,
       case when history_length = 0 then 'No Engagement' when history_length <= 5 then 'Low'
            when history_length <= 15 then 'Medium' when history_length <= 30 then 'High'
            else 'Very High' end engagement_level
from rowstats
"""


def clicks_and_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicked and not-clicked id lists, counts and CTR per row."""
    return B.clicks_and_impressions(parsed_behaviors(spark, data_dir))


def training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, article, label) pairs of the labelled impression items."""
    return B.training_pairs(parsed_behaviors(spark, data_dir))


def news_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-article lengths, counts, full text and lower-case copies."""
    return NS.news_text(tables.news(spark, data_dir))


def category_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot category columns over the sorted category list."""
    news = tables.news(spark, data_dir)
    cats = sorted(r[0] for r in articles(news, "category").select("category").distinct().collect()
                  if r[0] is not None)
    return NS.category_onehot(news, cats)


def category_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article counts per (category, subcategory) and per category (rollup)."""
    return NS.category_subcategory(tables.news(spark, data_dir))


CATEGORY_SUBCATEGORY_SQL = "with " + ARTICLES_SQL + r"""
select category, subcategory, count(*) articles, 0 level from na group by 1, 2
union all select category, null, count(*), 1 from na group by 1
"""


def default_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 100 articles by news_id."""
    return NS.default_candidates(tables.news(spark, data_dir), 100)


DEFAULT_CANDIDATES_SQL = "with " + ARTICLES_SQL + r"""
select news_id, category, title from na order by news_id desc limit 100
"""


def entity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most mentioned entity labels with percentages."""
    return EN.entity_distribution(tables.news(spark, data_dir), 50)


ENTITY_DISTRIBUTION_SQL = "with " + ARTICLES_SQL + r""",
c as (select e.Label label, count(*) mentions from m where e.Label is not null group by 1)
select (row_number() over (order by mentions desc, label))::int rank, label, mentions,
       round(100.0 * mentions / (select sum(mentions) from c), 2) pct
from c order by mentions desc, label limit 50
"""


def news_wikidata_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """WikidataId lists of title, abstract and both per article."""
    return EN.news_wikidata_ids(tables.news(spark, data_dir))


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean history length, mean impressions and rows per user."""
    return E.user_stats(parsed_behaviors(spark, data_dir))


USER_STATS_SQL = "with " + PARSED_BEHAVIORS_SQL + r"""
select user_id, avg(history_length) avg_history_length, avg(impressions_count) avg_impressions,
       count(*) behavior_count
from rowstats group by 1
"""


def user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's clicked articles in time order."""
    return E.user_clicks(parsed_behaviors(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of sentiment labels and reading levels with Unknown excluded."""
    return TF.label_distribution(tables.news(spark, data_dir))


def dq_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of nested fields of impression items and entity structs."""
    from newslens.operators.quality import dq_enum as validate

    return validate(distinct_rows(tables.behaviors(spark, data_dir)), EN.mentions(tables.news(spark, data_dir)))


def bow_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent vocabulary terms (bag of words) of every article."""
    return TF.bow_terms(tables.news(spark, data_dir))
