"""Catalog statistics: categories, subcategories, lengths, listing pages, encoders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.parsing import parse_entities, whitespace_tokens
from newslens.operators.news import articles
from newslens.operators.stats import equal_width_histogram, summary_columns


def _pct2(n, total):
    return F.round(100.0 * n / total, 2)


def news_categories(news_raw: DataFrame) -> DataFrame:
    counts = articles(news_raw, "category").groupBy("category").agg(F.count(F.lit(1)).alias("articles"))
    return counts.withColumn("pct", _pct2(F.col("articles"), F.sum("articles").over(Window.partitionBy())))


def news_subcategories(news_raw: DataFrame, top_n: int = 20) -> DataFrame:
    arts = articles(news_raw, "subcategory")
    counts = arts.groupBy("subcategory").agg(F.count(F.lit(1)).alias("articles"))
    total = arts.agg(F.count(F.lit(1)).alias("total"))
    top = counts.orderBy(F.col("articles").desc(), F.col("subcategory").asc_nulls_last()).limit(top_n)
    order = Window.orderBy(F.col("articles").desc(), F.col("subcategory").asc_nulls_last())
    return top.crossJoin(F.broadcast(total)).select(
        F.row_number().over(order).alias("rank"), "subcategory", "articles",
        _pct2(F.col("articles"), F.col("total")).alias("pct"))


def top_subcategories_per_category(news_raw: DataFrame, top_n: int = 5) -> DataFrame:
    counts = articles(news_raw, "category", "subcategory").groupBy("category", "subcategory").agg(
        F.count(F.lit(1)).alias("articles"))
    order = Window.partitionBy("category").orderBy(F.col("articles").desc(),
                                                   F.col("subcategory").asc_nulls_last())
    per_cat = Window.partitionBy("category")
    return (counts.select("category", F.row_number().over(order).alias("rank"), "subcategory",
                          "articles", (F.col("articles") / F.sum("articles").over(per_cat)).alias("share"))
            .where(F.col("rank") <= top_n))


def _length_stats(df: DataFrame, col: str) -> DataFrame:
    x = df.select(F.length(col).alias("chars"), F.size(whitespace_tokens(col)).alias("words"))
    aggs = (summary_columns(F.col("chars"), "chars|") + summary_columns(F.col("words"), "words|"))
    row = x.agg(*aggs)
    return row.unpivot([], row.columns, "k", "value").select(
        F.split_part("k", F.lit("|"), F.lit(1)).alias("unit"),
        F.split_part("k", F.lit("|"), F.lit(2)).alias("statistic"), "value")


def title_length_stats(news_raw: DataFrame) -> DataFrame:
    return _length_stats(articles(news_raw, "title"), "title")


def abstract_length_stats(news_raw: DataFrame) -> DataFrame:
    arts = articles(news_raw, "abstract")
    present = (F.col("abstract").isNotNull()) & (F.col("abstract") != "")
    stats = _length_stats(arts.where(present), "abstract")
    missing = arts.agg(F.count_if(~present).cast("double").alias("count"),
                       (100.0 * F.count_if(~present) / F.count(F.lit(1))).alias("pct"))
    missing = missing.unpivot([], ["count", "pct"], "statistic", "value").select(
        F.lit("missing").alias("unit"), "statistic", "value")
    return stats.unionByName(missing)


def news_page(news_raw: DataFrame, category: str = "sports", offset: int = 20,
              limit: int = 10) -> DataFrame:
    """One listing page: articles of ``category`` by news_id, rows offset+1..offset+limit."""
    page = (articles(news_raw, "category", "subcategory", "title", "abstract", "url").where(F.col("category") == category)
            .orderBy("news_id").offset(offset).limit(limit))
    order = Window.orderBy("news_id")
    return page.select((F.row_number().over(order) + offset).cast("int").alias("position"),
                       "news_id", "category", "subcategory", "title", "abstract", "url")


def numeric_histogram(news_raw: DataFrame, n_bins: int = 20) -> DataFrame:
    """Equal-width histogram of title length in characters with mean and median."""
    x = articles(news_raw, "title").select(F.length("title").alias("x"))
    hist = equal_width_histogram(x, "x", n_bins)
    marks = x.agg(F.avg("x").alias("mean"), F.median("x").cast("double").alias("median"))
    return hist.crossJoin(F.broadcast(marks))


def encoder_metadata(news_raw: DataFrame) -> DataFrame:
    """Sorted code lists: (kind, value, code) for categories and subcategories."""
    values = news_raw.select(F.inline(F.array(
        F.struct(F.lit("category").alias("kind"), F.col("category").alias("value")),
        F.struct(F.lit("subcategory").alias("kind"), F.col("subcategory").alias("value"))))
    ).where(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("kind").orderBy("value")
    return values.select("kind", "value", (F.row_number().over(order) - 1).cast("int").alias("code"))


def encoder_document(metadata: DataFrame) -> DataFrame:
    """One JSON document holding both sorted code lists."""
    lists = metadata.groupBy("kind").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("code", "value"))),
                    lambda s: s["value"]).alias("values"))
    return lists.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("kind", "values"))))
                     .alias("json"))


def silver_news_features(news_raw: DataFrame) -> DataFrame:
    arts = articles(news_raw)
    codes = encoder_metadata(news_raw)
    cat = codes.where(F.col("kind") == "category").select(
        F.col("value").alias("category"), F.col("code").alias("category_code"))
    sub = codes.where(F.col("kind") == "subcategory").select(
        F.col("value").alias("subcategory"), F.col("code").alias("subcategory_code"))
    freq = arts.groupBy("subcategory").agg(F.count(F.lit(1)).alias("subcategory_frequency"))
    base = arts.select(
        "news_id", "category", "subcategory",
        F.length("title").alias("title_chars"),
        F.coalesce(F.length("abstract"), F.lit(0)).alias("abstract_chars"),
        F.size(whitespace_tokens("title")).alias("title_words"),
        F.size(whitespace_tokens("abstract")).alias("abstract_words"),
        (F.col("abstract").isNotNull() & (F.col("abstract") != "")).alias("has_abstract"),
        F.size(parse_entities("title_entities")).alias("title_entity_count"),
        F.size(parse_entities("abstract_entities")).alias("abstract_entity_count"))
    return (base.join(F.broadcast(cat), "category", "left")
            .join(F.broadcast(sub), "subcategory", "left")
            .join(freq, "subcategory", "left")
            .select("news_id", "category", "subcategory", "title_chars", "abstract_chars",
                    "title_words", "abstract_words", "has_abstract", "title_entity_count",
                    "abstract_entity_count", "category_code", "subcategory_code",
                    "subcategory_frequency"))


def gold_articles(news_raw: DataFrame) -> DataFrame:
    """Serving article rows: catalog columns, entity id lists, title words, has_abstract."""
    arts = articles(news_raw)
    tid = F.transform(parse_entities("title_entities"), lambda e: e["WikidataId"])
    aid = F.transform(parse_entities("abstract_entities"), lambda e: e["WikidataId"])
    return arts.select(
        "news_id", "category", "subcategory", "title", "abstract", "url",
        tid.alias("title_entity_ids"), aid.alias("abstract_entity_ids"),
    ).select(
        "*",
        F.array_sort(F.array_distinct(F.filter(F.concat("title_entity_ids", "abstract_entity_ids"),
                                               lambda x: x.isNotNull()))).alias("entity_ids"),
        F.size(whitespace_tokens("title")).alias("title_words"),
        (F.col("abstract").isNotNull() & (F.col("abstract") != "")).alias("has_abstract"))


def news_text(news_raw: DataFrame) -> DataFrame:
    """Lengths, word and entity counts, full text (title + ' ' + abstract) and lower-case copies."""
    arts = articles(news_raw, "category", "subcategory", "title", "abstract", "title_entities",
                    "abstract_entities")
    full = F.concat_ws(" ", F.col("title"), F.coalesce(F.col("abstract"), F.lit("")))
    te, ae = F.size(parse_entities("title_entities")), F.size(parse_entities("abstract_entities"))
    return arts.select(
        "news_id", F.length("title").alias("title_length"),
        F.coalesce(F.length("abstract"), F.lit(0)).alias("abstract_length"),
        F.size(whitespace_tokens("title")).alias("title_word_count"),
        F.size(whitespace_tokens("abstract")).alias("abstract_word_count"),
        te.alias("title_entity_count"), ae.alias("abstract_entity_count"), (te + ae).alias("entity_count"),
        (F.col("abstract").isNotNull() & (F.col("abstract") != "")).alias("has_abstract"),
        full.alias("full_text"), F.lower(full).alias("full_text_lower"), F.lower("title").alias("title_lower"))


def category_onehot(news_raw: DataFrame, categories: list[str]) -> DataFrame:
    """One 0/1 column per category of the explicit sorted list."""
    arts = articles(news_raw, "category")
    return arts.select("news_id", *[(F.col("category") == c).cast("int").alias(f"category_{c}")
                                    for c in categories])


def category_subcategory(news_raw: DataFrame) -> DataFrame:
    """Article counts per (category, subcategory) and per category (subcategory null)."""
    arts = articles(news_raw, "category", "subcategory")
    return arts.rollup("category", "subcategory").agg(
        F.count(F.lit(1)).alias("articles"), F.grouping_id().alias("level")).where(F.col("level") < 3) \
        .select("category", "subcategory", "articles", F.col("level").cast("int").alias("level"))


def default_candidates(news_raw: DataFrame, n: int = 100) -> DataFrame:
    """The last ``n`` articles by news_id (the default candidate list of a request)."""
    return articles(news_raw, "category", "title").orderBy(F.col("news_id").desc()).limit(n) \
        .select("news_id", "category", "title")


def news_by_id(news_raw: DataFrame, news_id: str) -> DataFrame:
    """Point lookup of one article (the filter reaches the Parquet scan)."""
    return articles(news_raw.where(F.col("news_id") == news_id))
