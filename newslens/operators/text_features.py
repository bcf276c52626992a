"""Per-article text features: statistics, readability, rhetoric, content heuristics,
political flags, sentiment, cleaning, tokens, word counts, TF-IDF, LSA and embeddings.

Text measures are column expressions evaluated once per article; corpus-level
statistics (word counts, document frequencies) are grouped aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.functions import lexicons as LX
from newslens.functions import sentiment as SE
from newslens.functions import text as TX
from newslens.functions.parsing import parse_entities, whitespace_tokens
from newslens.operators.entities import mentions
from newslens.operators.news import articles
from newslens.storage import materialize

SOURCES = ("title", "abstract")


def by_source(arts: DataFrame, *extra: str) -> DataFrame:
    """One row per (news_id, source) with the source text in ``text``."""
    return arts.select("news_id", *extra, F.inline(F.array(
        *[F.struct(F.lit(s).alias("source"), F.col(s).alias("text")) for s in SOURCES])))


def text_stats(news_raw: DataFrame) -> DataFrame:
    arts = articles(news_raw, "title", "abstract").select("news_id", TX.full_text().alias("t"))
    stats = TX.text_stats(F.col("t"))
    return arts.select("news_id", *[c.alias(n) for n, c in stats.items()])


def readability(news_raw: DataFrame) -> DataFrame:
    arts = articles(news_raw, "title", "abstract").select("news_id", TX.full_text().alias("t"))
    r = TX.readability(F.col("t"))
    return arts.select("news_id", *[c.alias(n) for n, c in r.items()]).withColumn(
        "level", TX.reading_level(F.col("grade")))


def known_labels(rows: DataFrame, label: str, *keys: str) -> DataFrame:
    """Articles per label (and ``keys``) without Unknown.

    Unknown goes after counting: a filter on the label would work out every label a second time.
    """
    return (rows.groupBy(*keys, label).agg(F.count_if(F.col(label) != "Unknown").alias("articles"))
            .where("articles > 0"))


def reading_level_distribution(news_raw: DataFrame) -> DataFrame:
    counts = known_labels(readability(news_raw), "level")
    return counts.withColumn("pct", 100.0 * F.col("articles") / F.sum("articles").over(Window.partitionBy()))


def rhetoric_intensity(news_raw: DataFrame) -> DataFrame:
    rows = by_source(articles(news_raw, "title", "abstract"))
    x = TX.rhetoric_intensity(F.col("text"))
    return rows.select("news_id", "source", x.alias("intensity")).withColumn(
        "level", TX.rhetoric_level(F.col("intensity")))


def content_heuristics(news_raw: DataFrame) -> DataFrame:
    arts = articles(news_raw, "title", "abstract").select("news_id", TX.full_text(sep="\n").alias("t"))
    t = F.col("t")
    words = whitespace_tokens(t)
    n = F.size(words)
    uniq = F.coalesce(F.try_divide(F.size(F.array_distinct(words)).cast("double"), n.cast("double")),
                      F.lit(0.0))
    pos = TX.contains_any_count(t, LX.METRIC_POSITIVE_WORDS)
    neg = TX.contains_any_count(t, LX.METRIC_NEGATIVE_WORDS)
    label = F.when(pos > neg, "positive").when(neg > pos, "negative").otherwise("neutral")
    score = F.when(pos == neg, 0.5).otherwise(
        0.5 + F.least(F.greatest(pos, neg) / 20.0, F.lit(0.5)))
    return arts.select(
        "news_id",
        ((TX.code_point_sum(t, 100) % 80) / 100.0 + 0.1).alias("base"),
        F.least(F.lit(1.0), TX.char_count(t, "!?:;") / 10.0).alias("rhetoric_factor"),
        (0.5 * F.least(n / 200.0, F.lit(1.0)) + 0.5 * uniq).alias("text_factor"),
        pos.cast("int").alias("pos"), neg.cast("int").alias("neg"),
        label.alias("sentiment_label"), score.alias("sentiment_score"))


def political_flags(news_raw: DataFrame) -> DataFrame:
    arts = articles(news_raw, "category", "subcategory", "title", "abstract")
    cats = F.array(*[F.lit(c) for c in LX.POLITICAL_CATEGORIES])
    subs = F.array(*[F.lit(c) for c in LX.POLITICAL_SUBCATEGORIES])
    out = arts.select(
        "news_id", "category",
        TX.political_text(F.col("title")).alias("title_political"),
        TX.political_text(F.col("abstract")).alias("abstract_political"),
        F.coalesce(F.array_contains(cats, F.lower("category")), F.lit(False)).alias("category_political"),
        F.coalesce(F.array_contains(subs, F.lower("subcategory")), F.lit(False)).alias("subcategory_political"))
    return out.withColumn("is_political", F.col("title_political") | F.col("abstract_political")
                          | F.col("category_political") | F.col("subcategory_political"))


def top_categories(arts: DataFrame, n: int = 8, only_if_more_than: int = 10) -> DataFrame:
    """The ``n`` categories with most articles when more than ``only_if_more_than`` exist."""
    counts = arts.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col("category"))
    everything = Window.partitionBy()
    ranked = counts.select("category", F.row_number().over(order).alias("r"),
                           F.count(F.lit(1)).over(everything).alias("k"))
    return ranked.where((F.col("k") <= only_if_more_than) | (F.col("r") <= n)).select("category")


def political_by_category(news_raw: DataFrame) -> DataFrame:
    flags = political_flags(news_raw)
    cats = top_categories(flags)
    counts = flags.groupBy("category", "is_political").agg(F.count(F.lit(1)).alias("articles"))
    flag_values = flags.sparkSession.createDataFrame([(True,), (False,)], "is_political boolean")
    grid = cats.crossJoin(F.broadcast(flag_values))
    out = grid.join(counts, ["category", "is_political"], "left").fillna(0, ["articles"])
    per_cat = Window.partitionBy("category")
    return out.select("category", "is_political", F.col("articles").cast("bigint").alias("articles"),
                      (100.0 * F.col("articles") / F.sum("articles").over(per_cat)).alias("pct"))


def lexicon_sentiment(news_raw: DataFrame) -> DataFrame:
    rows = by_source(articles(news_raw, "title", "abstract"))
    s = SE.valence_scores(F.col("text"))
    return rows.select("news_id", "source", *[c.alias(n) for n, c in s.items()])


def polarity_sentiment(news_raw: DataFrame) -> DataFrame:
    rows = by_source(articles(news_raw, "title", "abstract"))
    s = SE.polarity_scores(F.col("text"))
    return rows.select("news_id", "source", *[c.alias(n) for n, c in s.items()])


def entity_sentiment(news_raw: DataFrame) -> DataFrame:
    """Both lexicon methods over distinct labels, joined back to every mention."""
    m = mentions(news_raw).select("news_id", "source", "position", F.col("e.Label").alias("label"),
                                  F.col("e.Type").alias("type")).where(F.col("label").isNotNull())
    labels = m.select("label").distinct()
    v, p = SE.valence_scores(F.col("label")), SE.polarity_scores(F.col("label"))
    scored = labels.select("label", v["compound"].alias("compound"), v["label"].alias("valence_label"),
                           p["polarity"].alias("polarity"), p["subjectivity"].alias("subjectivity"),
                           p["label"].alias("polarity_label"))
    return m.join(scored, "label").select("news_id", "source", "position", "label", "type", "compound",
                                          "valence_label", "polarity", "subjectivity", "polarity_label")


def article_sentiment(news_raw: DataFrame) -> DataFrame:
    arts = articles(news_raw, "category", "title", "abstract")
    t = SE.valence_scores(F.col("title"))
    a = SE.valence_scores(F.col("abstract"))
    return arts.select("news_id", "category", t["label"].alias("title_label"),
                       a["label"].alias("abstract_label")).withColumn(
        "article_label", SE.combine_labels(F.col("title_label"), F.col("abstract_label")))


def sentiment_by_category(news_raw: DataFrame) -> DataFrame:
    lab = article_sentiment(news_raw)
    cats = top_categories(lab)
    counts = lab.join(cats, "category", "left_semi").groupBy("category", "article_label").agg(
        F.count(F.lit(1)).alias("articles"))
    per_cat = Window.partitionBy("category")
    return counts.select("category", F.col("article_label").alias("sentiment"), "articles",
                         (100.0 * F.col("articles") / F.sum("articles").over(per_cat)).alias("pct"))


def text_metrics_by_category(news_raw: DataFrame) -> DataFrame:
    arts = articles(news_raw, "category", "title", "abstract").select("news_id", "category", TX.full_text().alias("t"))
    r, p = TX.readability(F.col("t")), SE.polarity_scores(F.col("t"))
    per = arts.select("category", r["grade"].alias("grade"), p["polarity"].alias("polarity"),
                      p["subjectivity"].alias("subjectivity"),
                      TX.rhetoric_intensity(F.col("t")).alias("rhetoric"))
    means = per.groupBy("category").agg(
        F.least(F.greatest(F.avg("grade") / 20.0, F.lit(0.0)), F.lit(1.0)).alias("reading_grade"),
        ((F.avg("polarity") + 1.0) / 2.0).alias("polarity"),
        F.avg("subjectivity").alias("subjectivity"), F.avg("rhetoric").alias("rhetoric_intensity"))
    return means.unpivot(["category"], ["reading_grade", "polarity", "subjectivity",
                                        "rhetoric_intensity"], "metric", "value")


# --------------------------------------------------------------------------- cleaning

STRING_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def clean_text_column(text):
    """Expand contractions, strip URLs, HTML tags and ASCII punctuation, collapse spaces."""
    t = TX.expand_contractions(text)
    t = F.regexp_replace(t, r"https?://\S+|www\.\S+", "")
    t = F.regexp_replace(t, r"<.*?>", "")
    t = F.regexp_replace(t, "[" + STRING_PUNCTUATION.replace("\\", "\\\\").replace("[", "\\[")
                         .replace("]", "\\]").replace("^", "\\^").replace("-", "\\-") + "]", "")
    return F.trim(F.regexp_replace(t, r"\s+", " "))


@F.pandas_udf(T.StringType())
def fold_to_ascii(s):
    """NFKD decomposition then ASCII only (drops accents and non-Latin characters)."""
    import unicodedata
    return s.map(lambda x: None if x is None else
                 unicodedata.normalize("NFKD", x).encode("ascii", "ignore").decode("ascii"))


def plain_marks(text: Column) -> Column:
    """Typographic apostrophes and dashes as ASCII apostrophes and blanks."""
    return F.regexp_replace(F.regexp_replace(text, "[‘’]", "'"), "[–—]", " ")


def clean_text(news_raw: DataFrame) -> DataFrame:
    rows = by_source(articles(news_raw, "title", "abstract"))
    return rows.select("news_id", "source", F.col("text").alias("original"),
                       clean_text_column(fold_to_ascii(plain_marks(F.col("text")))).alias("clean"))


def stop_words() -> list[str]:
    from pyspark.ml.feature import StopWordsRemover
    words = StopWordsRemover.loadDefaultStopWords("english")
    # Cleaning takes apostrophes away before stop words are looked up.
    return sorted({*words, *(w.replace("'", "") for w in words)})


def tokens(news_raw: DataFrame, mode: str = "stem", max_length: int = 64) -> DataFrame:
    """Model tokens: lower case, letters only, stop words removed, stemmed or lemmatised,
    truncated to ``max_length``."""
    stops = F.array(*[F.lit(w) for w in stop_words()])
    rows = by_source(articles(news_raw, "title", "abstract"))
    toks = F.filter(whitespace_tokens(TX.clean_for_words(fold_to_ascii(F.col("text")))),
                    lambda w: ~F.array_contains(stops, w))
    norm = TX.light_stem if mode == "stem" else TX.lemma
    return rows.select("news_id", "source", F.slice(F.transform(toks, norm), 1, max_length).alias("tokens"))


def top_words(news_raw: DataFrame, n: int = 20) -> DataFrame:
    """Most frequent words per source after cleaning, stop-word removal and lemmas."""
    stops = F.array(*[F.lit(w) for w in stop_words()])
    rows = by_source(articles(news_raw, "title", "abstract"))
    words = rows.select("source", F.explode(F.transform(F.filter(
        whitespace_tokens(TX.clean_for_words(F.col("text"))),
        lambda w: (F.length(w) > 1) & ~F.array_contains(stops, w)), TX.lemma)).alias("word"))
    counts = words.groupBy("source", "word").agg(F.count(F.lit(1)).alias("count"))
    per_src = Window.partitionBy("source")
    order = Window.partitionBy("source").orderBy(F.col("count").desc(), F.col("word"))
    return (counts.select("source", "word", "count",
                          F.round(100.0 * F.col("count") / F.sum("count").over(per_src), 3).alias("pct"),
                          F.row_number().over(order).alias("rank"))
            .where(F.col("rank") <= n))


def bow_terms(news_raw: DataFrame, min_df: int = 5, max_terms: int = 10000, top_n: int = 5) -> DataFrame:
    """Bag of words with the TF-IDF vocabulary settings: the ``top_n`` most frequent
    vocabulary terms (unigrams and bigrams) of every article with their counts."""
    counts = term_counts(news_raw, min_df, max_terms).select("news_id", "term", "tf")
    order = Window.partitionBy("news_id").orderBy(F.col("tf").desc(), F.col("term"))
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
            .select("news_id", "rank", "term", F.col("tf").alias("count")))


def term_counts(news_raw: DataFrame, min_df: int = 5, max_terms: int = 10000) -> DataFrame:
    """(news_id, term, tf, df, n) for vocabulary terms: lower-case word runs of at least
    two characters, English stop words removed, unigrams and bigrams; the vocabulary is
    the ``max_terms`` most frequent terms with document frequency >= ``min_df``."""
    stops = F.array(*[F.lit(w) for w in stop_words()])
    arts = articles(news_raw, "title", "abstract").select("news_id", TX.full_text().alias("t"))
    toks = F.filter(F.regexp_extract_all(F.lower(F.col("t")), F.lit(r"(?U)\b\w\w+\b"), 0),
                    lambda w: ~F.array_contains(stops, w))
    docs = arts.select("news_id", toks.alias("w"))
    bigrams = F.when(F.size("w") > 1, F.transform(
        F.sequence(F.lit(1), F.size("w") - 1),
        lambda i: F.concat_ws(" ", F.try_element_at("w", i), F.try_element_at("w", i + 1)))
    ).otherwise(F.array().cast("array<string>"))
    grams = docs.select("news_id", F.explode(F.concat(F.col("w"), bigrams)).alias("term"))
    tf = grams.groupBy("news_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    n_docs = arts.agg(F.count(F.lit(1)).alias("n"))
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"))
    vocab = (stats.where(F.col("df") >= min_df)
             .orderBy(F.col("cf").desc(), F.col("term")).limit(max_terms))
    return tf.join(F.broadcast(vocab), "term").crossJoin(F.broadcast(n_docs)).select(
        "news_id", "term", "tf", "df", "n")


def tfidf_terms(news_raw: DataFrame, min_df: int = 5, max_terms: int = 10000) -> DataFrame:
    """L2-normalised TF-IDF weights (news_id, term, weight) over unigrams and bigrams;
    idf = ln((1 + n) / (1 + df)) + 1 over the vocabulary of :func:`term_counts`."""
    w = term_counts(news_raw, min_df, max_terms).select(
        "news_id", "term", (F.col("tf") * (F.ln((1.0 + F.col("n")) / (1.0 + F.col("df"))) + 1.0)).alias("w"))
    norm = Window.partitionBy("news_id")
    return w.select("news_id", "term", (F.col("w") / F.sqrt(F.sum(F.col("w") * F.col("w")).over(norm)))
                    .alias("weight"))


def tfidf_top_terms(news_raw: DataFrame, top_n: int = 5) -> DataFrame:
    order = Window.partitionBy("news_id").orderBy(F.col("weight").desc(), F.col("term"))
    return (tfidf_terms(news_raw).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top_n).select("news_id", "rank", "term", "weight"))


def _sparse_rows(batches: Iterator[pa.RecordBatch], size: int = 1024) -> Iterator[tuple]:
    """Up to ``size`` rows with terms and weights at a time: the rows, flat terms and weights, and the length of each row."""
    for rows in (batch.slice(at, size) for batch in batches for at in range(0, batch.num_rows, size)):
        terms, weights = rows.column("terms"), rows.column("weights")
        yield rows, terms.flatten().to_numpy(), weights.flatten().to_numpy(), terms.value_lengths().to_numpy()


def _times(terms: np.ndarray, weights: np.ndarray, lengths: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights[:, None] * matrix[terms], np.cumsum(lengths) - lengths, axis=0)


def gram_product(rows: DataFrame, matrix: np.ndarray, parts: int = 16) -> np.ndarray:
    """A' A ``matrix`` for the sparse matrix A of ``rows`` (terms, weights)."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(matrix)
        for _, terms, weights, lengths in _sparse_rows(batches):
            order = np.argsort(terms, kind="stable")
            found, starts = np.unique(terms[order], return_index=True)
            of_rows = np.repeat(np.arange(len(lengths)), lengths)[order]
            total[found] += np.add.reduceat(weights[order, None] * _times(terms, weights, lengths, matrix)[of_rows], starts, axis=0)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(parts), pa.int32()), "data": [x.tobytes() for x in np.array_split(total.ravel(), parts)]})

    def add(same: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py()) for x in same.column("data"))
        return pa.table({"part": same.column("part").slice(0, 1), "data": [total.tobytes()]})

    schema = "part int, data binary"
    sums = rows.select("terms", "weights").mapInArrow(multiply, schema).groupBy("part").applyInArrow(add, schema).orderBy("part").collect()
    return np.frombuffer(b"".join(r["data"] for r in sums)).reshape(matrix.shape)


def principal_directions(rows: DataFrame, n_terms: int, k: int, tolerance: float = 1e-6, seed: int = 42) -> np.ndarray:
    """The ``k`` leading right singular vectors of the sparse matrix of ``rows`` (terms, weights), as columns.

    Block Lanczos: every pass over the rows adds a block of directions, until no residual exceeds
    ``tolerance`` times the largest eigenvalue.  Matrices here have a row per term, never per article.
    """
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((n_terms, min(n_terms, k + 10))))[0]
    basis, products = np.zeros((n_terms, 0)), np.zeros((n_terms, 0))
    while True:
        product = gram_product(rows, np.ascontiguousarray(block))
        basis, products = np.hstack([basis, block]), np.hstack([products, product])
        inner = basis.T @ products
        values, vectors = np.linalg.eigh((inner + inner.T) / 2)
        best = vectors[:, ::-1][:, :k]
        residual = np.linalg.norm(products @ best - basis @ best * values[::-1][:k], axis=0).max()
        if residual <= tolerance * values[-1] or basis.shape[1] >= n_terms:
            return basis @ best
        for _ in range(2):
            product = product - basis @ (basis.T @ product)
        left, sizes, _ = np.linalg.svd(product, full_matrices=False)
        block = left[:, sizes > 1e-10 * values[-1]][:, :n_terms - basis.shape[1]]
        if not block.shape[1]:
            return basis @ best


def lsa(news_raw: DataFrame, k: int = 100) -> DataFrame:
    """Truncated SVD of the TF-IDF matrix: document coordinates U * S in k components.

    They are the products of the articles' rows with the leading right singular vectors, which have
    one number for each term of the bounded vocabulary.
    """
    weights = materialize(tfidf_terms(news_raw), "tfidf_terms")
    terms = weights.select("term").distinct().orderBy("term").rdd.map(lambda r: r[0]).zipWithIndex().toDF("term string, j int")
    rows = materialize(weights.join(F.broadcast(terms), "term").groupBy("news_id").agg(F.collect_list(F.struct("j", "weight")).alias("c"))
                       .select("news_id", F.col("c.j").alias("terms"), F.col("c.weight").alias("weights")), "tfidf_rows")
    n_terms = weights.select("term").distinct().count()
    k_eff = int(max(1, min(k, n_terms - 1)))
    every_article = news_raw.select("news_id").distinct()
    zeros = F.array_repeat(F.lit(0.0), k_eff)
    if not n_terms:
        return every_article.select("news_id", zeros.alias("components"))
    directions = principal_directions(rows, n_terms, k_eff)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, *cells in _sparse_rows(batches):
            found = _times(*cells, directions)
            ends = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([some.column("news_id"), pa.ListArray.from_arrays(ends, found.ravel())], ["news_id", "components"])

    found = rows.mapInArrow(project, "news_id string, components array<double>")
    return every_article.join(found, "news_id", "left").select("news_id", F.coalesce("components", zeros).alias("components"))


def hashed_token_embedding(tokens_col, dims: int = 64, pooling: str = "mean"):
    """Default text encoder: signed feature hashing of tokens into ``dims`` values,
    pooled over tokens by mean, first token ("cls") or element-wise max, L2-normalised.

    Token vectors are computed once per row and bound to a lambda variable, so pooling
    does not recompute them for every output dimension.
    """
    def vec(t):
        return F.transform(F.sequence(F.lit(0), F.lit(dims - 1)),
                           lambda j: ((F.abs(F.xxhash64(t, j)) % 2001) / 1000.0 - 1.0).cast("double"))

    n = F.size(tokens_col)
    zeros = F.array_repeat(F.lit(0.0), dims)
    dims_seq = F.sequence(F.lit(0), F.lit(dims - 1))
    if pooling == "cls":
        pooled = F.when(n > 0, vec(F.element_at(tokens_col, 1))).otherwise(zeros)
    elif pooling == "max":
        pooled = F.when(n > 0, TX.once(F.transform(tokens_col, vec), lambda vs: F.transform(
            dims_seq, lambda j: F.array_max(F.transform(vs, lambda v: v[j]))))).otherwise(zeros)
    else:
        pooled = F.when(n > 0, TX.once(F.transform(tokens_col, vec), lambda vs: F.transform(
            dims_seq, lambda j: F.aggregate(vs, F.lit(0.0), lambda a, v: a + v[j]) / F.size(vs)))
        ).otherwise(zeros)
    return TX.once(pooled, lambda p: TX.once(
        F.sqrt(F.aggregate(p, F.lit(0.0), lambda a, x: a + x * x)),
        lambda nrm: F.transform(p, lambda x: F.coalesce(F.try_divide(x, nrm), F.lit(0.0)))))


def text_embed(news_raw: DataFrame, pooling: str = "mean", encoder=None, dims: int = 64) -> DataFrame:
    """Embeddings of title, abstract and full text.

    ``encoder`` may be a function (array<string> column, dims, pooling) -> array<double>
    column; the default is :func:`hashed_token_embedding`.
    """
    enc = encoder or hashed_token_embedding
    arts = articles(news_raw, "title", "abstract")

    def toks(c):
        return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(r"(?U)\w+"), 0)
    return arts.select(
        "news_id",
        enc(toks(F.col("title")), dims, pooling).alias("title_embedding"),
        enc(toks(F.col("abstract")), dims, pooling).alias("abstract_embedding"),
        enc(toks(TX.full_text()), dims, pooling).alias("full_text_embedding"))


# ----------------------------------------------------------------- metric features

def metric_features(news_raw: DataFrame, categories: list[str], top_subcategories: list[str]) -> DataFrame:
    """Per-article features of the four content-metric models (fixed column list).

    ``categories`` and ``top_subcategories`` are the explicit value lists of the one-hot
    flags (sorted category list; ten most frequent subcategories).
    """
    arts = articles(news_raw)
    title, abstract = F.coalesce(F.col("title"), F.lit("")), F.coalesce(F.col("abstract"), F.lit(""))
    cols = [F.col("news_id")]
    cols += [(F.col("category") == c).cast("int").alias(f"category_{c}") for c in categories]
    cols += [(F.col("subcategory") == s).cast("int").alias(f"subcategory_{s}") for s in top_subcategories]
    cols += [F.length(title).alias("title_length"), F.size(whitespace_tokens(title)).alias("title_word_count"),
             F.length(abstract).alias("abstract_length"),
             F.size(whitespace_tokens(abstract)).alias("abstract_word_count"),
             F.size(parse_entities("title_entities")).alias("title_entity_count"),
             F.size(parse_entities("abstract_entities")).alias("abstract_entity_count")]
    for term in LX.FEATURE_POLITICAL_TERMS:
        cols.append(F.contains(F.lower(title), F.lit(term)).cast("int").alias(f"title_contains_{term}"))
        cols.append(F.contains(F.lower(abstract), F.lit(term)).cast("int").alias(f"abstract_contains_{term}"))
    cols.append(F.size(F.filter(F.concat(parse_entities("title_entities"), parse_entities("abstract_entities")),
                                lambda e: e["Type"] == "P")).alias("political_entity_count"))
    marker_names = {"!": "exclamation", "?": "question", "...": "ellipsis"}
    for m in LX.FEATURE_RHETORIC_MARKERS:
        name = marker_names.get(m, m)
        cols.append(F.contains(title, F.lit(m)).cast("int").alias(f"title_has_{name}"))
        cols.append(F.contains(abstract, F.lit(m)).cast("int").alias(f"abstract_has_{name}"))
    cols += [TX.char_count(title, "!").alias("title_exclamation_count"),
             TX.char_count(title, "?").alias("title_question_count"),
             TX.char_count(abstract, "!").alias("abstract_exclamation_count"),
             TX.char_count(abstract, "?").alias("abstract_question_count")]

    def uniq_ratio(t):
        w = whitespace_tokens(F.lower(t))
        return F.coalesce(F.try_divide(F.size(F.array_distinct(w)).cast("double"),
                                       F.size(w).cast("double")), F.lit(0.0))
    cols += [uniq_ratio(title).alias("title_unique_word_ratio"),
             uniq_ratio(abstract).alias("abstract_unique_word_ratio"),
             TX.count_matches(title, r"\p{Nd}").alias("title_number_count"),
             TX.count_matches(abstract, r"\p{Nd}").alias("abstract_number_count")]
    for src, t in (("title", title), ("abstract", abstract)):
        p = TX.contains_any_count(t, LX.FEATURE_POSITIVE_WORDS)
        n = TX.contains_any_count(t, LX.FEATURE_NEGATIVE_WORDS)
        cols += [p.alias(f"{src}_positive_count"), n.alias(f"{src}_negative_count"),
                 ((p - n) / (p + n + 1.0)).alias(f"{src}_sentiment_ratio")]
    return arts.select(*cols)


def weak_labels(features: DataFrame, politics_category: str = "politics") -> DataFrame:
    """Deterministic weak labels of the four metrics, min-max scaled over all articles."""
    pol_flag = f"category_{politics_category}"
    political = (0.5 * F.col(pol_flag)) if pol_flag in features.columns else F.lit(0.0)
    raw = features.select(
        "news_id",
        political.cast("double").alias("political_influence"),
        (0.3 * F.least(F.lit(1.0), (F.col("title_exclamation_count") + F.col("title_question_count"))
                       .cast("double"))).alias("rhetoric_intensity"),
        (0.3 * F.col("abstract_unique_word_ratio")
         + 0.2 * F.least(F.lit(1.0), F.col("abstract_length") / 500.0)).alias("information_depth"),
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.5 + 0.25 * F.col("title_sentiment_ratio")
                                       + 0.25 * F.col("abstract_sentiment_ratio"))).alias("sentiment"))
    names = ["political_influence", "rhetoric_intensity", "information_depth", "sentiment"]
    bounds = raw.agg(*[e for c in names for e in (F.min(c).alias(f"{c}_lo"), F.max(c).alias(f"{c}_hi"))])
    out = raw.crossJoin(F.broadcast(bounds))
    return out.select("news_id", *[
        F.when(F.col(f"{c}_hi") == F.col(f"{c}_lo"), 0.0)
        .otherwise((F.col(c) - F.col(f"{c}_lo")) / (F.col(f"{c}_hi") - F.col(f"{c}_lo"))).alias(c)
        for c in names])


def text_feature_block(news_raw: DataFrame) -> DataFrame:
    """Readability, sentiment and statistics of every article in one projection."""
    arts = articles(news_raw, "title", "abstract").select("news_id", TX.full_text().alias("t"))
    t = F.col("t")
    cols = {**{f"stat_{k}": v for k, v in TX.text_stats(t).items()},
            **{f"read_{k}": v for k, v in TX.readability(t).items()}}
    v, p = SE.valence_scores(t), SE.polarity_scores(t)
    cols.update({"sent_compound": v["compound"], "sent_label": v["label"], "polarity": p["polarity"],
                 "subjectivity": p["subjectivity"], "rhetoric_intensity": TX.rhetoric_intensity(t)})
    out = arts.select("news_id", *[c.alias(n) for n, c in cols.items()])
    return out.withColumn("reading_level", TX.reading_level(F.col("read_grade")))


def label_distribution(news_raw: DataFrame) -> DataFrame:
    """Shares of article sentiment labels and reading levels, Unknown excluded."""
    sent = article_sentiment(news_raw).select(F.lit("sentiment").alias("kind"),
                                              F.col("article_label").alias("label"))
    lvl = readability(news_raw).select(F.lit("reading_level").alias("kind"), F.col("level").alias("label"))
    counts = known_labels(sent.unionByName(lvl), "label", "kind")
    return counts.withColumn("pct", 100.0 * F.col("articles") / F.sum("articles").over(Window.partitionBy("kind")))


#: A word counts as easy if this share of articles uses it, unless the caller has a list.
EASY_WORD_SHARE = 0.01


def readability_indices(news_raw: DataFrame, easy_words: DataFrame | None = None) -> DataFrame:
    """Five readability indices of every article.

    ``easy_words`` (word) is the list that the Dale-Chall index needs; without one, the words that
    the catalog itself uses most widely are easy.
    """
    texts = articles(news_raw, "title", "abstract").select("news_id", TX.full_text().alias("t"))
    words = (texts.select("news_id", F.explode(F.regexp_extract_all(F.lower("t"), F.lit("[a-z]+"), 0)).alias("word"))
             .groupBy("news_id", "word").agg(F.count("*").alias("n")))
    if easy_words is None:
        least = texts.agg((F.count("*") * EASY_WORD_SHARE).alias("least"))
        easy_words = words.groupBy("word").agg(F.count("*").alias("used")).join(F.broadcast(least), F.col("used") >= F.col("least"))
    easy = easy_words.select(F.lower("word").alias("word")).distinct()
    hard = words.join(easy, "word", "left_anti").groupBy("news_id").agg(F.sum("n").alias("hard"))
    indices = TX.readability_indices(F.col("t"), F.coalesce("hard", F.lit(0)))
    return texts.join(hard, "news_id", "left").select("news_id", *(value.alias(name) for name, value in indices.items()))
