"""Text jobs against DuckDB SQL, Python re-implementations and invariants."""

import numpy as np
import pytest

from newslens.operators import text_features
from newslens.plans import text_reports as R

from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (R.text_stats, R.TEXT_STATS_SQL),
    (R.readability, R.READABILITY_SQL),
    (R.reading_level_distribution, R.READING_LEVEL_DISTRIBUTION_SQL),
    (R.rhetoric_intensity, R.RHETORIC_INTENSITY_SQL),
    (R.content_heuristics, R.CONTENT_HEURISTICS_SQL),
    (R.political_content, R.POLITICAL_CONTENT_SQL),
    (R.political_by_category, R.POLITICAL_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same(job(spark, data_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


OPEN = [R.lexicon_sentiment, R.polarity_sentiment, R.entity_sentiment, R.article_sentiment,
        R.sentiment_by_category, R.text_metrics_by_category, R.clean_text, R.tokens, R.top_words,
        R.tfidf_top_terms, R.text_embed, R.metric_features, R.weak_labels]


@pytest.mark.parametrize("job", OPEN, ids=[j.__name__ for j in OPEN])
def test_open_jobs_run(spark, odd_dir, job):
    assert job(spark, odd_dir).count() > 0


def test_sentiment_ranges(spark, data_dir):
    for r in R.lexicon_sentiment(spark, data_dir).collect():
        assert -1 < r.compound < 1 and abs(r.neg + r.neu + r.pos - 1) < 1e-9 or r.label == "Unknown"
    for r in R.polarity_sentiment(spark, data_dir).collect():
        assert -1 <= r.polarity <= 1 and 0 <= r.subjectivity <= 1


def test_weak_labels_are_scaled(spark, data_dir):
    rows = R.weak_labels(spark, data_dir).collect()
    for name in ("political_influence", "rhetoric_intensity", "information_depth", "sentiment"):
        vals = [getattr(r, name) for r in rows]
        assert min(vals) == 0.0 and max(vals) in (0.0, 1.0)


def test_clean_text_is_ascii(spark, data_dir):
    for r in R.clean_text(spark, data_dir).collect():
        assert r.clean is None or r.clean.isascii()


def test_lsa_shape(spark, data_dir):
    rows = R.lsa(spark, data_dir).collect()
    assert rows and all(len(r.components) == len(rows[0].components) for r in rows)


def test_tfidf_rows_are_unit_length(spark, data_dir):
    from newslens.operators.text_features import tfidf_terms
    from newslens.sources import tables
    norms = tfidf_terms(tables.news(spark, data_dir)).groupBy("news_id").agg({"weight": "collect_list"})
    for r in norms.collect():
        assert abs(sum(w * w for w in r[1]) - 1) < 1e-9


# Made-up article; its length shows that the work per word doesn't grow with the text.
LONG_TEXT = "not good very bad day " * 10_000
TEXT_VALUES = {"news_id": "N1", "category": "news", "title": LONG_TEXT, "split": "train"}


@pytest.fixture(scope="module")
def long_article(spark, tmp_path_factory):
    from newslens.sources.tables import NEWS_SCHEMA, table_path
    folder = str(tmp_path_factory.mktemp("long-article"))
    rows = [tuple(TEXT_VALUES.get(f.name) for f in NEWS_SCHEMA)]
    spark.createDataFrame(rows, NEWS_SCHEMA).write.parquet(table_path(folder, "news"))
    return folder


def test_long_texts_polarity(spark, long_article):
    title = R.polarity_sentiment(spark, long_article).where("source = 'title'").first()
    assert (title.polarity, title.subjectivity) == (pytest.approx((-0.35 - 0.7) / 2), pytest.approx((0.6 + 0.67) / 2))
    assert title.label == "Negative"


def test_long_texts_labels(spark, long_article):
    from newslens.plans.extra_reports import label_distribution
    found = {(r.kind, r.label, r.articles) for r in label_distribution(spark, long_article).collect()}
    assert found == {("sentiment", "Negative", 1), ("reading_level", "College Level", 1)}


def test_long_texts_metrics_by_category(spark, long_article):
    values = {r.metric: r.value for r in R.text_metrics_by_category(spark, long_article).collect()}
    assert values["polarity"] == pytest.approx((1 - 0.525) / 2) and values["rhetoric_intensity"] == pytest.approx(8 / 15)


def test_long_texts_feature_block(spark, long_article):
    from newslens.plans.extra_reports import text_features
    row = text_features(spark, long_article).first()
    assert (row.stat_words, row.sent_label, row.rhetoric_intensity) == (50_000, "Negative", pytest.approx(8 / 15))


def test_long_texts_article_label(spark, long_article):
    row = R.article_sentiment(spark, long_article).first()
    assert (row.title_label, row.abstract_label, row.article_label) == ("Negative", "Unknown", "Negative")


def test_long_texts_sentiment_by_category(spark, long_article):
    assert [tuple(r) for r in R.sentiment_by_category(spark, long_article).collect()] == [("news", "Negative", 1, 100.0)]


def test_long_texts_valence(spark, long_article):
    title = R.lexicon_sentiment(spark, long_article).where("source = 'title'").first()
    # "not good" turns 1.9 into -1.33, "very bad" -2.5 into -3.25; three words of five are neutral.
    assert (title.neg, title.pos) == (pytest.approx(4.58 / 7.58), 0.0)


def test_leading_directions_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(5)
    matrix = np.where(rng.random((400, 150)) < 0.1, rng.random((400, 150)), 0) * np.linspace(2, 0.1, 150)
    matrix[:, 0] += 0.1
    rows = spark.createDataFrame([(np.flatnonzero(r).tolist(), r[r != 0].tolist()) for r in matrix], "terms array<int>, weights array<double>")
    found = text_features.principal_directions(rows, 150, 8)
    _, sizes, right = np.linalg.svd(matrix, full_matrices=False)
    assert np.linalg.norm(matrix @ found, axis=0) == pytest.approx(sizes[:8], rel=1e-6)
    assert np.abs(np.sum(found * right[:8].T, axis=0)) == pytest.approx(np.ones(8), abs=1e-4)
