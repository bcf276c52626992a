"""Per-user features against DuckDB SQL and the hand-computed six-row fixture."""

import datetime as dt

import pytest

from newslens.operators import behaviors as B
from newslens.plans import user_reports as R
from newslens.sources.tables import BEHAVIORS_SCHEMA

from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (R.user_basic_engagement, R.USER_BASIC_ENGAGEMENT_SQL),
    (R.user_temporal, R.USER_TEMPORAL_SQL),
    (R.user_content_prefs, R.USER_CONTENT_PREFS_SQL),
    (R.user_ctr_windows, R.USER_CTR_WINDOWS_SQL),
    (R.user_profiles, R.USER_PROFILES_SQL),
    (R.gold_users_frame, R.GOLD_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same(job(spark, data_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_activity_ratios_sum_to_one(spark, data_dir):
    rows = R.user_activity_ratios(spark, data_dir).collect()
    assert rows
    for r in rows:
        assert abs(sum(getattr(r, f"day_{i}_ratio") for i in range(7)) - 1) < 1e-9
        assert abs(r.morning_ratio + r.afternoon_ratio + r.evening_ratio + r.night_ratio - 1) < 1e-9
        assert r.is_recent in (0, 1)


def test_repeated_lines_of_a_large_log_count_once(spark):
    rows = [(1, "U1", "a"), (1, "U1", "a"), (None, "U2", "b"), (None, "U2", "b"), (2, "U1", None), (3, "U2", "c")]
    raw = spark.createDataFrame([(i, u, None, h, "N1-1", "train") for i, u, h in rows], BEHAVIORS_SCHEMA)
    found = B.distinct_rows(raw, large=3)
    assert found.columns == raw.columns
    assert sorted((r.impression_id or 0, r.user_id, r.history or "") for r in found.collect()) == [
        (0, "U2", "b"), (1, "U1", "a"), (2, "U1", ""), (3, "U2", "c")]


def test_content_preferences_read_the_log_once(spark, data_dir):
    assert all("/user_category_reads/" in f for f in R.user_content_prefs(spark, data_dir).inputFiles())
