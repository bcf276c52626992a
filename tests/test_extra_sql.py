"""Further jobs against DuckDB SQL."""

import pytest

from newslens.plans import extra_reports as X
from newslens.plans import sql_tools as Q

from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (X.time_features, X.TIME_FEATURES_SQL),
    (X.behavior_metrics, X.BEHAVIOR_METRICS_SQL),
    (X.category_subcategory, X.CATEGORY_SUBCATEGORY_SQL),
    (X.default_candidates, X.DEFAULT_CANDIDATES_SQL),
    (X.entity_distribution, X.ENTITY_DISTRIBUTION_SQL),
    (X.user_stats, X.USER_STATS_SQL),
    (Q.sql_view, Q.SQL_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same(job(spark, data_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


OPEN = [X.clicks_and_impressions, X.training_pairs, X.news_text, X.category_onehot, X.news_wikidata_ids,
        X.user_clicks, X.label_distribution]


@pytest.mark.parametrize("job", OPEN, ids=[j.__name__ for j in OPEN])
def test_open_jobs_run(spark, odd_dir, job):
    assert job(spark, odd_dir).count() > 0


def test_batches(spark, data_dir):
    from newslens.sources import tables
    df = tables.news(spark, data_dir).select("news_id", "title")
    out = Q.apply_in_batches(df, lambda p: p.assign(n=p["title"].str.len())[["news_id", "n"]],
                             "news_id string, n long")
    assert out.count() == df.count()
