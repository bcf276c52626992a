"""Catalog and entity reports against independent DuckDB SQL over the raw tables."""

import pytest

from newslens.plans import news_reports as R

from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (R.news_categories, R.NEWS_CATEGORIES_SQL),
    (R.news_subcategories, R.NEWS_SUBCATEGORIES_SQL),
    (R.top_subcategories_per_category, R.TOP_SUBCATEGORIES_PER_CATEGORY_SQL),
    (R.title_length_stats, R.TITLE_LENGTH_STATS_SQL),
    (R.abstract_length_stats, R.ABSTRACT_LENGTH_STATS_SQL),
    (R.news_page, R.NEWS_PAGE_SQL),
    (R.numeric_histogram, R.NUMERIC_HISTOGRAM_SQL),
    (R.encoder_metadata, R.ENCODER_METADATA_SQL),
    (R.silver_news_features_frame, R.SILVER_NEWS_FEATURES_SQL),
    (R.entities_long, R.ENTITIES_LONG_SQL),
    (R.entity_presence, R.ENTITY_PRESENCE_SQL),
    (R.entity_confidence, R.ENTITY_CONFIDENCE_SQL),
    (R.entity_types, R.ENTITY_TYPES_SQL),
    (R.entity_cooccurrence, R.ENTITY_COOCCURRENCE_SQL),
    (R.entity_network, R.ENTITY_NETWORK_SQL),
    (R.entity_occurrences, R.ENTITY_OCCURRENCES_SQL),
    (R.title_abstract_common, R.TITLE_ABSTRACT_COMMON_SQL),
    (R.political_entities, R.POLITICAL_ENTITIES_SQL),
    (R.dataset_overview, R.DATASET_OVERVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same(job(spark, data_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_encoder_document(spark, data_dir):
    import json

    from newslens.operators import news_stats as NS
    from newslens.sources import tables
    codes = NS.encoder_metadata(tables.news(spark, data_dir))
    doc = json.loads(NS.encoder_document(codes).first()[0])
    assert doc["category"] == sorted(doc["category"]) and doc["subcategory"] == sorted(doc["subcategory"])
    assert len(doc["category"]) == codes.where("kind = 'category'").count()
