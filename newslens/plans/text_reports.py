"""Text jobs over the article catalog: statistics, readability, rhetoric, heuristics,
political flags, sentiment, cleaning, tokens, vocabularies and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators import text_features as TF
from newslens.operators.news import ARTICLES_SQL, articles
from newslens.sources import tables

WITH = "with " + ARTICLES_SQL + ",\n"


def _news(spark, data_dir):
    return tables.news(spark, data_dir)


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character, word, sentence, capital, digit and special counts and ratios."""
    return TF.text_stats(_news(spark, data_dir))


TEXT_STATS_SQL = WITH + r"""
t as (select news_id, coalesce(title, '') || ' ' || coalesce(abstract, '') t from na),
c as (select news_id, length(t) chars,
             list_filter(string_split_regex(t, '\s+'), lambda w: w <> '') ws,
             len(string_split_regex(t, '[.!?]+')) sentences,
             len(regexp_extract_all(t, '\p{Lu}')) capitals, len(regexp_extract_all(t, '\p{Nd}')) digits,
             len(regexp_extract_all(t, '[^\p{L}\p{N}\s\p{Z}]')) specials from t)
select news_id, chars::int chars, len(ws)::int words, sentences::int sentences, capitals::int capitals,
       digits::int digits, specials::int specials,
       case when chars > 0 then capitals / chars else 0 end capital_ratio,
       case when chars > 0 then digits / chars else 0 end digit_ratio,
       case when chars > 0 then specials / chars else 0 end special_ratio,
       case when len(ws) > 0 then chars / len(ws) else 0 end avg_word_length,
       len(list_distinct(list_transform(ws, lambda w: lower(w))))::int unique_words,
       case when len(ws) > 0 then len(list_distinct(list_transform(ws, lambda w: lower(w)))) / len(ws) else 0 end
         unique_ratio
from c
"""


def readability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flesch reading ease, Flesch-Kincaid grade and reading level."""
    return TF.readability(_news(spark, data_dir))


READABILITY_COUNTS_SQL = r"""
t as (select news_id, coalesce(title, '') || ' ' || coalesce(abstract, '') t from na),
c as (select news_id, regexp_extract_all(t, '[A-Za-z]+') ws,
             greatest(len(regexp_extract_all(t, '[^.!?]*[.!?]+'))
                      + case when regexp_matches(regexp_extract(t, '[^.!?]*$'), '[A-Za-z]') then 1 else 0 end, 1) s
      from t),
r as (select news_id, len(ws) w, s,
             list_sum(list_transform(ws, lambda x: greatest(len(regexp_extract_all(x, '[aeiouyAEIOUY]+')), 1))) y
      from c),
g as (select news_id, w::int words, s::int sentences, coalesce(y, 0)::int syllables,
             case when w > 0 then 206.835 - 1.015 * w / s - 84.6 * y / w end ease,
             case when w > 0 then 0.39 * w / s + 11.8 * y / w - 15.59 end grade from r),
lv as (select *, case when grade is null then 'Unknown' when grade <= 5 then 'Elementary'
                      when grade <= 8 then 'Middle School' when grade <= 12 then 'High School'
                      else 'College Level' end level from g)
"""

READABILITY_SQL = WITH + READABILITY_COUNTS_SQL + "select * from lv"


def reading_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per reading level (Unknown excluded) with percentages."""
    return TF.reading_level_distribution(_news(spark, data_dir))


READING_LEVEL_DISTRIBUTION_SQL = WITH + READABILITY_COUNTS_SQL + r"""
select level, count(*) articles, 100.0 * count(*) / sum(count(*)) over () pct
from lv where level <> 'Unknown' group by 1
"""


def rhetoric_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rhetoric intensity and level of each title and abstract."""
    return TF.rhetoric_intensity(_news(spark, data_dir))


def content_heuristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base value, rhetoric and depth factors and word-list sentiment per article."""
    return TF.content_heuristics(_news(spark, data_dir))


CONTENT_HEURISTICS_SQL = WITH + r"""
t as (select news_id, coalesce(title, '') || chr(10) || coalesce(abstract, '') t from na),
c as (select news_id, t, list_filter(string_split_regex(t, '\s+'), lambda w: w <> '') ws,
             len(list_filter(['good','great','excellent','amazing','wonderful','happy','joy','success','beautiful',
                              'love'], lambda w: contains(lower(t), w))) pos,
             len(list_filter(['bad','terrible','awful','horrible','poor','sad','hate','failure','ugly','angry'],
                             lambda w: contains(lower(t), w))) neg
      from t)
select news_id,
       (coalesce(list_sum(list_transform(string_split(left(t, 100), ''), lambda ch: unicode(ch))), 0) % 80) / 100 + 0.1
         base,
       least(1.0, (length(t) - length(regexp_replace(t, '[!?:;]', '', 'g'))) / 10) rhetoric_factor,
       0.5 * least(len(ws) / 200, 1.0)
         + 0.5 * case when len(ws) > 0 then len(list_distinct(ws)) / len(ws) else 0 end text_factor,
       pos::int pos, neg::int neg,
       case when pos > neg then 'positive' when neg > pos then 'negative' else 'neutral' end sentiment_label,
       case when pos = neg then 0.5 else 0.5 + least(greatest(pos, neg) / 20, 0.5) end sentiment_score
from c
"""

RHETORIC_SQL = WITH + r"""
s as (select news_id, 'title' source, title t from na union all select news_id, 'abstract', abstract from na),
k as (select news_id, source, list_filter(string_split_regex(lower(coalesce(t, '')), '\s+'), lambda w: w <> '') ws
      from s),
c as (select news_id, source, len(ws) n,
        len(list_filter(ws, lambda w: list_contains(['very','extremely','incredibly','absolutely','completely',
          'totally','utterly','entirely','definitely','certainly','undoubtedly','unquestionably','enormously',
          'tremendously','exceedingly','immensely','thoroughly','decidedly','positively','strongly','highly',
          'amazingly','astonishingly','extraordinarily'], w))) i,
        len(list_filter(ws, lambda w: list_contains(['outrage','scandal','shocking','devastating','horrible',
          'terrible','disastrous','catastrophic','crisis','emergency','alarming','tragedy','nightmare','horrific',
          'frightening','terrifying','threatening','dangerous','violence','attack','destruction','controversy',
          'conflict','fight','battle'], w))) e,
        len(list_filter(ws, lambda w: list_contains(['never','always','every','all','none','best','worst','only',
          'greatest','perfect','impossible','must','essential','vital','critical','crucial','unprecedented',
          'historic','revolutionary','groundbreaking','radical','dramatic'], w))) x
      from k),
r as (select news_id, source, case when n > 0 then least(1.0, (8 * i + 12 * e + 10 * x)::double / (3 * n)) else 0 end
        intensity from c)
select news_id, source, intensity,
       case when intensity < 0.2 then 'Low' when intensity < 0.5 then 'Medium' when intensity < 0.8 then 'High'
            else 'Very High' end level
from r
"""

RHETORIC_INTENSITY_SQL = RHETORIC_SQL

POLITICAL_FLAGS_SQL = r"""
pf as (select news_id, category,
         coalesce(len(list_filter(['president','congress','senate','election','vote','democrat','republican',
           'politics','policy','government','biden','trump','obama','white house','parliament','prime minister',
           'supreme court','brexit','eu','nato','party','campaign','candidate','ballot','poll','debate',
           'legislation','law','court','judge','justice','ruling','constitution','amendment'],
           lambda k: contains(lower(title), k))) > 0, false) title_political,
         coalesce(len(list_filter(['president','congress','senate','election','vote','democrat','republican',
           'politics','policy','government','biden','trump','obama','white house','parliament','prime minister',
           'supreme court','brexit','eu','nato','party','campaign','candidate','ballot','poll','debate',
           'legislation','law','court','judge','justice','ruling','constitution','amendment'],
           lambda k: contains(lower(abstract), k))) > 0, false) abstract_political,
         coalesce(lower(category) in ('news', 'politics'), false) category_political,
         coalesce(lower(subcategory) in ('politics', 'worldpolitics', 'uspolitics', 'elections', 'government'),
                  false) subcategory_political
       from na),
pc as (select *, title_political or abstract_political or category_political or subcategory_political
       is_political from pf)
"""


def political_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Political flags of title, abstract, category and subcategory per article."""
    return TF.political_flags(_news(spark, data_dir))


POLITICAL_CONTENT_SQL = WITH + POLITICAL_FLAGS_SQL + "select * from pc"


def political_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Political and non-political article shares per category (eight largest)."""
    return TF.political_by_category(_news(spark, data_dir))


POLITICAL_BY_CATEGORY_SQL = WITH + POLITICAL_FLAGS_SQL + r""",
cc as (select category, count(*) n, row_number() over (order by count(*) desc, category) r,
              count(*) over () k from na group by 1),
tc as (select category from cc where k <= 10 or r <= 8),
g as (select category, f is_political from tc, (values (true), (false)) v(f)),
x as (select g.category, g.is_political, count(pc.news_id) articles
      from g left join pc on pc.category = g.category and pc.is_political = g.is_political group by 1, 2)
select category, is_political, articles, 100.0 * articles / sum(articles) over (partition by category) pct from x
"""


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, neutral, positive and compound valence with a label at +-0.05."""
    return TF.lexicon_sentiment(_news(spark, data_dir))


def polarity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity, subjectivity and objectivity with a label at +-0.1."""
    return TF.polarity_sentiment(_news(spark, data_dir))


def entity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of every distinct entity label, joined back to its mentions."""
    return TF.entity_sentiment(_news(spark, data_dir))


def article_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article sentiment label combined from title and abstract labels."""
    return TF.article_sentiment(_news(spark, data_dir))


def sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-normalised sentiment label shares per category."""
    return TF.sentiment_by_category(_news(spark, data_dir))


def text_metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category means of grade, polarity, subjectivity and rhetoric on a 0-1 scale."""
    return TF.text_metrics_by_category(_news(spark, data_dir))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned title and abstract text (contractions, URLs, tags, punctuation, accents)."""
    return TF.clean_text(_news(spark, data_dir))


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stemmed model tokens of titles and abstracts without stop words, at most 64."""
    return TF.tokens(_news(spark, data_dir), "stem", 64)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent cleaned, lemmatised words of titles and of abstracts."""
    return TF.top_words(_news(spark, data_dir), 20)


def tfidf_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five highest TF-IDF terms (unigrams and bigrams) of every article."""
    return TF.tfidf_top_terms(_news(spark, data_dir), 5)


def lsa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article coordinates in 100 latent semantic components of the TF-IDF matrix."""
    return TF.lsa(_news(spark, data_dir), 100)


def text_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-dimensional embeddings of title, abstract and full text (mean pooling)."""
    return TF.text_embed(_news(spark, data_dir), "mean")


def _metric_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_feature_frame(_news(spark, data_dir))


def metric_feature_frame(news: DataFrame) -> DataFrame:
    """Model features of all articles, with a flag for each category and the ten largest subcategories."""
    arts = articles(news, "category", "subcategory")
    categories = sorted(r[0] for r in arts.select("category").distinct().collect() if r[0] is not None)
    subs = [r[0] for r in arts.groupBy("subcategory").count()
            .orderBy(F.col("count").desc(), F.col("subcategory")).limit(10).collect()]
    return TF.metric_features(news, categories, subs)


def metric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-article features of the four content-metric models."""
    return _metric_feature_frame(spark, data_dir)


def weak_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled weak labels of the four content metrics."""
    return TF.weak_labels(_metric_feature_frame(spark, data_dir))


def readability_indices(spark: SparkSession, data_dir: str, easy_words: DataFrame | None = None) -> DataFrame:
    """Gunning fog, SMOG, Coleman-Liau, automated readability and Dale-Chall index of every article.

    ``easy_words`` (word) is the list of easy words of the Dale-Chall index.
    """
    return TF.readability_indices(_news(spark, data_dir), easy_words)


# Without the Dale-Chall index, which depends on the list of easy words.
READABILITY_INDICES_SQL = WITH + r"""
t as (select news_id, coalesce(title, '') || ' ' || coalesce(abstract, '') t from na),
c as (select news_id, regexp_extract_all(t, '[A-Za-z]+') ws,
             greatest(len(regexp_extract_all(t, '[^.!?]*[.!?]+'))
                      + case when regexp_matches(regexp_extract(t, '[^.!?]*$'), '[A-Za-z]') then 1 else 0 end, 1) s from t),
n as (select news_id, nullif(len(ws), 0) w, s, list_sum(list_transform(ws, lambda x: length(x))) l,
             len(list_filter(ws, lambda x: len(regexp_extract_all(x, '[aeiouyAEIOUY]+')) >= 3)) p from c)
select news_id, 0.4 * (w / s + 100 * p / w) gunning_fog, case when w > 0 then 1.043 * sqrt(30 * p / s) + 3.1291 end smog,
       5.88 * l / w - 29.6 * s / w - 15.8 coleman_liau, 4.71 * l / w + 0.5 * w / s - 21.43 ari
from n
"""
