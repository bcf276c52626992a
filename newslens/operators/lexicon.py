"""Sentiment under a lexicon that the caller passes in: a table of words and their valences.

The words of the texts are joined to the lexicon, so it may be of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.lexicons import COMPOUND_ALPHA
from newslens.operators.behaviors import explode_items, labelled
from newslens.operators.entities import mentions
from newslens.operators.news import articles

POSITIVE_FROM, NEGATIVE_FROM = 0.05, -0.05


def text_sentiment(texts: DataFrame, lexicon: DataFrame, text: str) -> DataFrame:
    """(text, sentiment) of each distinct value of column ``text``.

    Valences of the text's words, runs of letters in any case, add up to s, and s / sqrt(s^2 + 15)
    decides: Positive from 0.05 up, Negative from -0.05 down, else Neutral; Unknown for null or
    empty texts.  Of a word that the lexicon lists repeatedly, the mean valence counts.
    """
    distinct = texts.select(text).distinct()
    words = distinct.select(text, F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)).alias("word"))
    valences = lexicon.groupBy(F.lower("word").alias("word")).agg(F.avg(F.col("valence").cast("double")).alias("valence"))
    sums = words.join(valences, "word").groupBy(text).agg(F.sum("valence").alias("s"))
    s = F.coalesce("s", F.lit(0.0))
    compound = s / F.sqrt(s * s + COMPOUND_ALPHA)
    label = (F.when(F.coalesce(text, F.lit("")) == "", "Unknown").when(compound >= POSITIVE_FROM, "Positive")
             .when(compound <= NEGATIVE_FROM, "Negative").otherwise("Neutral"))
    return distinct.join(sums, text, "left").select(text, label.alias("sentiment"))


def ctr_by_sentiment(parsed: DataFrame, news_raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Articles, shown items, clicks and click rate by the sentiment of headlines.

    Items add up per article before they meet the headlines, so popular articles are one row each.
    """
    titles = articles(news_raw, "title").select("news_id", F.coalesce("title", F.lit("")).alias("title"))
    shown = (explode_items(labelled(parsed)).groupBy("news_id")
             .agg(F.count("*").alias("impressions"), F.sum("clicked").alias("clicks")))
    rated = titles.join(text_sentiment(titles, lexicon, "title"), "title").join(shown, "news_id", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return (rated.groupBy("sentiment").agg(F.count("*").alias("articles"), total("impressions"), total("clicks"))
            .withColumn("ctr", F.try_divide(F.col("clicks").cast("double"), F.col("impressions"))))


def entity_sentiment_by_type(news_raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mentions by entity type and sentiment of their label, with shares of the type's mentions;
    mentions without a type or a label are left out."""
    counts = (mentions(news_raw).where("e.Type is not null and e.Label != ''").groupBy(F.col("e.Type").alias("type"), F.col("e.Label").alias("label"))
              .agg(F.count("*").alias("mentions")))
    by_sentiment = (counts.join(text_sentiment(counts, lexicon, "label"), "label").groupBy("type", "sentiment")
                    .agg(F.sum("mentions").alias("mentions")))
    totals = by_sentiment.groupBy("type").agg(F.sum("mentions").alias("of_type"))
    return by_sentiment.join(totals, "type").select("type", "sentiment", "mentions", (100.0 * F.col("mentions") / F.col("of_type")).alias("pct"))
