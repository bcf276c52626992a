"""Written tables (bronze, silver, gold), quality checks, feature store and registry."""

import pytest

from newslens.plans import gold, quality_reports as Q, silver, store_reports as S

from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (silver.silver_interactions, silver.SILVER_INTERACTIONS_SQL),
    (silver.silver_interaction_features, silver.SILVER_INTERACTION_FEATURES_SQL),
    (gold.news_catalog_merge, gold.NEWS_CATALOG_MERGE_SQL),
    (gold.gold_articles, gold.GOLD_ARTICLES_SQL),
    (Q.dq_validate, Q.DQ_VALIDATE_SQL),
    (Q.raw_structure_checks, Q.RAW_STRUCTURE_CHECKS_SQL),
    (Q.drift_numeric, Q.DRIFT_NUMERIC_SQL),
    (S.feature_latest, S.FEATURE_LATEST_SQL),
    (S.feature_map, S.FEATURE_MAP_SQL),
    (S.model_registry_state, S.MODEL_REGISTRY_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same(job(spark, data_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_layer_manifest(spark, data_dir, duck):
    df = Q.layer_manifest(spark, data_dir)
    assert_same(df.drop("created_at"), duck, Q.LAYER_MANIFEST_SQL)


def test_catalog_merge_is_idempotent(spark, data_dir, tmp_path):
    target = str(tmp_path / "catalog")
    first = gold.news_catalog_merge(spark, data_dir, target)
    rows1 = sorted(map(tuple, first.collect()))
    second = gold.news_catalog_merge(spark, data_dir, target)
    assert sorted(map(tuple, second.collect())) == rows1
    assert second.select("news_id").distinct().count() == second.count()


def test_gold_users_upsert_keeps_one_row(spark, data_dir, tmp_path):
    target = str(tmp_path / "users")
    a = gold.gold_users(spark, data_dir, target)
    b = gold.gold_users(spark, data_dir, target)
    assert b.count() == a.count() == b.select("user_id").distinct().count()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_feature_store_write_appends(spark, data_dir, duck):
    df = S.feature_store_write(spark, data_dir)
    n_log = duck.execute("select count(*) from feature_log").fetchall()[0][0]
    n_users = duck.execute("select count(distinct user_id) from behaviors").fetchall()[0][0]
    assert df.count() == n_log + 2 * n_users
    assert df.select("record_id").distinct().count() == df.count()
