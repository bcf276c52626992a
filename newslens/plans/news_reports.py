"""Reports over the article catalog and its entities.

Each job takes ``(spark, data_dir)``; the ``*_SQL`` constants restate the results in
DuckDB SQL over the raw tables for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import entities as EN
from newslens.operators import news_stats as NS
from newslens.operators.news import ARTICLES_SQL
from newslens.sources import tables

WITH = "with " + ARTICLES_SQL + ",\n"


def _news(spark, data_dir):
    return tables.news(spark, data_dir)


def news_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and percentage per category."""
    return NS.news_categories(_news(spark, data_dir))


NEWS_CATEGORIES_SQL = WITH + r"""
x as (select category, count(*) articles from na group by 1)
select category, articles, round(100.0 * articles / sum(articles) over (), 2) pct from x
"""


def news_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest subcategories with percentages."""
    return NS.news_subcategories(_news(spark, data_dir))


NEWS_SUBCATEGORIES_SQL = WITH + r"""
x as (select subcategory, count(*) articles from na group by 1)
select (row_number() over (order by articles desc, subcategory))::int rank, subcategory, articles,
       round(100.0 * articles / (select count(*) from na), 2) pct
from x order by articles desc, subcategory limit 20
"""


def top_subcategories_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five largest subcategories within each category."""
    return NS.top_subcategories_per_category(_news(spark, data_dir))


TOP_SUBCATEGORIES_PER_CATEGORY_SQL = WITH + r"""
x as (select category, subcategory, count(*) articles from na group by 1, 2),
r as (select category, (row_number() over (partition by category order by articles desc, subcategory))::int rank,
             subcategory, articles, articles / sum(articles) over (partition by category) share from x)
select * from r where rank <= 5
"""


def title_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title length statistics in characters and words."""
    return NS.title_length_stats(_news(spark, data_dir))


def _length_stats_sql(col: str, where: str) -> str:
    return rf"""
x as (select length({col}) chars, len(list_filter(string_split_regex(coalesce({col}, ''), '\s+'),
                                                  lambda t: t <> '')) words from na {where})
select 'chars' unit, unnest(['mean', 'median', 'min', 'max', 'std']) statistic,
       unnest([avg(chars), median(chars), min(chars), max(chars), stddev_samp(chars)])::double value from x
union all
select 'words', unnest(['mean', 'median', 'min', 'max', 'std']),
       unnest([avg(words), median(words), min(words), max(words), stddev_samp(words)])::double from x
"""


TITLE_LENGTH_STATS_SQL = WITH + _length_stats_sql("title", "")


def abstract_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abstract length statistics plus the count and share of missing abstracts."""
    return NS.abstract_length_stats(_news(spark, data_dir))


ABSTRACT_LENGTH_STATS_SQL = WITH + _length_stats_sql(
    "abstract", "where abstract is not null and abstract <> ''") + r"""
union all
select 'missing', 'count', count(*) filter (where abstract is null or abstract = '')::double from na
union all
select 'missing', 'pct', 100.0 * count(*) filter (where abstract is null or abstract = '') / count(*) from na
"""


def news_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sports articles 21 to 30 in news_id order."""
    return NS.news_page(_news(spark, data_dir), "sports", 20, 10)


NEWS_PAGE_SQL = WITH + r"""
x as (select news_id, category, subcategory, title, abstract, url from na where category = 'sports'
      order by news_id limit 10 offset 20)
select (20 + row_number() over (order by news_id))::int position, * from x
"""


def numeric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin equal-width histogram of title length with mean and median."""
    return NS.numeric_histogram(_news(spark, data_dir), 20)


NUMERIC_HISTOGRAM_SQL = WITH + r"""
x as (select length(title)::double x from na),
b as (select min(x) mn, max(x) mx, avg(x) mean, median(x)::double median from x),
i as (select case when mx = mn then 0 else least(floor((x - mn) / ((mx - mn) / 20)), 19) end bin from x, b)
select g.bin_index::int bin_index, mn + g.bin_index * (mx - mn) / 20 lo, mn + (g.bin_index + 1) * (mx - mn) / 20 hi,
       (select count(*) from i where bin = g.bin_index) "count", mean, median
from range(20) g(bin_index), b
"""


def encoder_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted category and subcategory code lists; also written as one JSON document
    ({"category": [...], "subcategory": [...]}) for the feature jobs."""
    from newslens import storage

    codes = storage.materialize(NS.encoder_metadata(_news(spark, data_dir)), "encoder_codes")
    NS.encoder_document(codes).coalesce(1).write.mode("overwrite").text(
        storage.fresh_table_path(spark, "encoder_metadata_json"))
    return codes


ENCODER_METADATA_SQL = r"""
with v as (select distinct 'category' kind, category "value" from news where category is not null
           union select distinct 'subcategory', subcategory from news where subcategory is not null)
select kind, "value", (row_number() over (partition by kind order by "value") - 1)::int code from v
"""


def silver_news_features_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return NS.silver_news_features(_news(spark, data_dir))


SILVER_NEWS_FEATURES_SQL = WITH + r"""
cc as (select category, (row_number() over (order by category) - 1)::int category_code
       from (select distinct category from na)),
sc as (select subcategory, (row_number() over (order by subcategory) - 1)::int subcategory_code,
       from (select distinct subcategory from news)),
sf as (select subcategory, count(*) subcategory_frequency from na group by 1)
select ne.news_id, ne.category, ne.subcategory, length(title)::int title_chars,
       coalesce(length(abstract), 0)::int abstract_chars,
       len(list_filter(string_split_regex(coalesce(title, ''), '\s+'), lambda t: t <> ''))::int title_words,
       len(list_filter(string_split_regex(coalesce(abstract, ''), '\s+'), lambda t: t <> ''))::int abstract_words,
       abstract is not null and abstract <> '' has_abstract, len(te)::int title_entity_count,
       len(ae)::int abstract_entity_count, category_code, subcategory_code, subcategory_frequency
from ne join cc using (category) join sc using (subcategory) join sf using (subcategory)
"""


def entities_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entity mention with its article, source and array position."""
    return EN.entities_long(_news(spark, data_dir))


ENTITIES_LONG_SQL = WITH + r"""
x as (select 1)
select news_id, source, position, e.Label label, e.Type "type", e.WikidataId wikidata_id,
       e.Confidence confidence, e.OccurrenceOffsets occurrence_offsets, e.SurfaceForms surface_forms
from m
"""


def entity_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities per article and source: mean, median, max and share with any."""
    return EN.entity_presence(_news(spark, data_dir))


ENTITY_PRESENCE_SQL = WITH + r"""
c as (select 'title' source, len(te) n from ne union all select 'abstract', len(ae) from ne)
select source, avg(n) mean_count, median(n)::double median_count, max(n)::int max_count,
       count(*) filter (where n > 0) with_any, 100.0 * count(*) filter (where n > 0) / count(*) pct_with_any
from c group by 1
"""


def entity_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence statistics and counts in seven right-closed bins."""
    return EN.entity_confidence(_news(spark, data_dir))


ENTITY_CONFIDENCE_SQL = WITH + r"""
c as (select e.Confidence c from m),
bins as (select * from (values ('0-0.25', 0.0, 0.25), ('0.25-0.5', 0.25, 0.5), ('0.5-0.75', 0.5, 0.75),
                              ('0.75-0.9', 0.75, 0.9), ('0.9-0.95', 0.9, 0.95), ('0.95-0.99', 0.95, 0.99),
                              ('0.99-1.0', 0.99, 1.0)) v(name, lo, hi))
select 'stat' kind, unnest(['mean', 'median', 'min', 'max', 'std']) "name",
       unnest([avg(c), median(c), min(c), max(c), stddev_samp(c)])::double "value" from c
union all
select 'bin', name, (select count(*) from c where c > lo and c <= hi)::double from bins
"""


def entity_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per entity type code with percentages."""
    return EN.entity_types(_news(spark, data_dir))


ENTITY_TYPES_SQL = WITH + r"""
x as (select e.Type "type", count(*) mentions from m where e.Type is not null group by 1)
select "type", mentions, round(100.0 * mentions / sum(mentions) over (), 2) pct from x
"""

COOCCURRENCE_SQL = r"""
lm as (select news_id, source, position, e.Label label from m where e.Label is not null),
pr as (select least(a.label, b.label) entity1, greatest(a.label, b.label) entity2, count(*) "count"
       from lm a join lm b on a.news_id = b.news_id and a.source = b.source and a.position < b.position
       group by 1, 2)
"""


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of label pairs occurring together in one title or abstract."""
    return EN.entity_cooccurrence(_news(spark, data_dir))


ENTITY_COOCCURRENCE_SQL = WITH + COOCCURRENCE_SQL + "select * from pr"


def entity_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence edges (count >= 3) among the 30 best-connected labels."""
    return EN.entity_network(_news(spark, data_dir))


ENTITY_NETWORK_SQL = WITH + COOCCURRENCE_SQL + r""",
k as (select * from pr where "count" >= 3),
d as (select label, count(*) degree from (select entity1 label from k union all select entity2 from k) group by 1),
t as (select * from d order by degree desc, label limit 30)
select k.entity1, k.entity2, k."count", t1.degree degree1, t2.degree degree2
from k join t t1 on t1.label = k.entity1 join t t2 on t2.label = k.entity2
"""


def entity_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions and normalised first offset per article, source and label."""
    return EN.entity_occurrences(_news(spark, data_dir))


ENTITY_OCCURRENCES_SQL = WITH + r"""
x as (select news_id, source, e.Label label, count(*) mentions, min(list_min(e.OccurrenceOffsets)) first_offset,
             coalesce(length(any_value(text)), 0)::int text_length
      from m group by 1, 2, 3)
select news_id, source, label, mentions, first_offset, text_length,
       case when text_length > 0 then first_offset / text_length end normalised_position
from x
"""


def title_abstract_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels in the top 20 by mentions of both titles and abstracts."""
    return EN.title_abstract_common(_news(spark, data_dir))


TITLE_ABSTRACT_COMMON_SQL = WITH + r"""
c as (select source, e.Label label, count(*) n from m group by 1, 2),
r as (select *, row_number() over (partition by source order by n desc, label) rk,
             n / sum(n) over (partition by source) share from c where label is not null),
tot as (select source, sum(n) total from c group by 1),
r2 as (select r.*, r.n / tot.total share2 from r join tot using (source))
select t.label, t.n title_count, a.n abstract_count, t.share2 title_share, a.share2 abstract_share
from r2 t join r2 a on t.label = a.label
where t.source = 'title' and a.source = 'abstract' and t.rk <= 20 and a.rk <= 20
"""


def political_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Political entity labels (keyword in label or geo-political type) with counts."""
    return EN.political_entities(_news(spark, data_dir))


POLITICAL_ENTITIES_SQL = WITH + r"""
p as (select news_id, e.Label label, e.Type "type" from m
      where e.Label is not null and (e.Type = 'G' or len(list_filter(
        ['president','senator','congress','parliament','minister','governor','election','campaign','vote',
         'ballot','democrat','republican','party','government','administration','policy','political',
         'candidate','legislation','senate','representative','constitution','court','justice','federal',
         'law','regulation','treaty','diplomat'], lambda k: contains(lower(e.Label), k))) > 0)),
t as (select label, "type", count(*) n from p group by 1, 2),
tt as (select label, arg_min("type", (-n, "type")) "type" from t group by 1)
select label, tt."type", count(*) mentions, count(distinct news_id) articles
from p join tt using (label) group by label, tt."type"
"""


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles, impression rows, users, categories, subcategories and entities."""
    return EN.dataset_overview(_news(spark, data_dir), tables.behaviors(spark, data_dir))


DATASET_OVERVIEW_SQL = WITH + r"""
z as (select e.WikidataId w from m)
select (select count(distinct news_id) from news) articles,
       (select count(distinct impression_id) from behaviors) behaviors,
       (select count(distinct user_id) from behaviors) users,
       (select count(distinct category) from news) categories,
       (select count(distinct subcategory) from news) subcategories,
       (select count(distinct w) from z) entities
"""


def entity_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity mention with a readable type and the knowledge base's name, description and link."""
    return EN.entity_enrichment(_news(spark, data_dir), tables.entity_knowledge(spark, data_dir))


ENTITY_ENRICHMENT_SQL = WITH + r"""
k as (select * from entity_knowledge
      qualify row_number() over (partition by wikidata_id order by fetched_at desc, record_id desc) = 1),
t(code, type_description) as (values """ + ", ".join(f"('{code}', '{name}')" for code, name in EN.ENTITY_TYPES.items()) + r""")
select news_id, source, position, e.Label as label, e.Type as type, type_description, e.WikidataId wikidata_id,
       k.label official_name, description, link
from m left join t on t.code = e.Type left join k on k.wikidata_id = e.WikidataId
"""
