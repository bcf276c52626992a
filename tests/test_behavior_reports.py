"""Impression-log reports against independent DuckDB SQL over the raw tables."""

import pytest
from newslens.operators.behaviors import histories, parse_behaviors
from newslens.plans import behavior_reports as R
from newslens.sources import tables

from tests.compare import assert_same

CASES = [
    (R.category_preference, R.CATEGORY_PREFERENCE_SQL),
    (R.engagement_summary, R.ENGAGEMENT_SUMMARY_SQL),
    (R.temporal_patterns, R.TEMPORAL_PATTERNS_SQL),
    (R.user_activity, R.USER_ACTIVITY_SQL),
    (R.ctr_summary, R.CTR_SUMMARY_SQL),
    (R.ctr_histogram, R.CTR_HISTOGRAM_SQL),
    (R.history_stats, R.HISTORY_STATS_SQL),
    (R.history_top_items, R.HISTORY_TOP_ITEMS_SQL),
    (R.click_by_position, R.CLICK_BY_POSITION_SQL),
    (R.top_clicked_news, R.TOP_CLICKED_NEWS_SQL),
    (R.behavior_summary, R.BEHAVIOR_SUMMARY_SQL),
    (R.user_click_rates, R.USER_CLICK_RATES_SQL),
    (R.user_segments_rules, R.USER_SEGMENTS_RULES_SQL),
    (R.feature_scaling, R.FEATURE_SCALING_SQL),
    (R.temporal_split, R.TEMPORAL_SPLIT_SQL),
    (R.category_popularity, R.CATEGORY_POPULARITY_SQL),
    (R.user_category_prefs, R.USER_CATEGORY_PREFS_SQL),
    (R.user_diversity, R.USER_DIVERSITY_SQL),
    (R.user_category_heatmap, R.USER_CATEGORY_HEATMAP_SQL),
    (R.user_interests, R.USER_INTERESTS_SQL),
    (R.user_item_interactions, R.USER_ITEM_INTERACTIONS_SQL),
    (R.drift_categorical, R.DRIFT_CATEGORICAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same(job(spark, data_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    from tests.conftest import duck_for
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_category_preference_shares_sum_to_100(spark, data_dir):
    rows = R.category_preference(spark, data_dir).collect()
    assert abs(sum(r.history_pct for r in rows) - 100) < 1e-6
    assert abs(sum(r.click_pct for r in rows) - 100) < 1e-6


def test_sample_is_stable_and_distinct(spark, data_dir):
    a = R.sample_n(spark, data_dir)
    ids = [r.impression_id for r in a.collect()]
    assert len(ids) == len(set(ids)) == 1000
    b = R.sample_n(spark, data_dir).repartition(7)
    assert sorted(ids) == sorted(r.impression_id for r in b.collect())


def test_daily_active_users_within_five_percent(spark, data_dir, duck):
    got = {r.day: r.users for r in R.daily_active_users_approx(spark, data_dir).collect()}
    exact = {r.date: r.distinct_users for r in R.user_activity(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_ctr_quantiles_rank_error(spark, data_dir):
    import math
    from newslens.plans.common import parsed_behaviors
    rows = parsed_behaviors(spark, data_dir).where("split in ('train','dev')") \
        .select("split", "click_ratio", "impressions_count").collect()
    out = R.ctr_quantiles_approx(spark, data_dir).collect()
    assert len(out) == 6
    for r in out:
        vals = sorted(x.click_ratio for x in rows if x.split == r.split)
        n = len(vals)
        k = math.ceil(r.quantile * n)
        lo = sum(1 for v in vals if v < r.click_ratio_q) + 1
        hi = sum(1 for v in vals if v <= r.click_ratio_q)
        assert lo - 0.01 * n <= k <= hi + 0.01 * n


def test_temporal_split_parses_the_log_once(spark, data_dir):
    assert all("/impression_times/" in f for f in R.temporal_split(spark, data_dir).inputFiles())


def test_heatmap_counts_the_log_once(spark, data_dir):
    assert all("/user_category_counts/" in f for f in R.user_category_heatmap(spark, data_dir).inputFiles())


def test_history_strings_are_split_once_for_each_user(spark, data_dir):
    log = parse_behaviors(tables.behaviors(spark, data_dir))
    rows = histories(log, each_id=True)
    assert "Filter (size(" not in rows._jdf.queryExecution().optimizedPlan().toString()
    one_by_one = histories(log).selectExpr("user_id", "explode(history) news_id")
    assert rows.exceptAll(one_by_one).isEmpty() and one_by_one.exceptAll(rows).isEmpty()
