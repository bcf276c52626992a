"""Evaluation jobs against DuckDB SQL."""

import pytest

from newslens.operators.behaviors import parse_behaviors
from newslens.operators.evaluation import average_ranks, scored_items
from newslens.plans import eval_reports as R
from newslens.sources.tables import BEHAVIORS_SCHEMA

from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (R.eval_regression, R.EVAL_REGRESSION_SQL),
    (R.eval_binary, R.EVAL_BINARY_SQL),
    (R.eval_ranking, R.EVAL_RANKING_SQL),
    (R.eval_spearman, R.EVAL_SPEARMAN_SQL),
    (R.error_histogram, R.ERROR_HISTOGRAM_SQL),
    (R.feature_label_corr, R.FEATURE_LABEL_CORR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    assert_same(job(spark, data_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_average_ranks_with_ties(spark):
    vals = [5, 1, 3, 3, 3, 9, 1, 7, 7, 2] * 13
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = {r.x: r.avg_rank for r in average_ranks(df, "x", 4).collect()}
    srt = sorted(vals)
    for v in set(vals):
        first = srt.index(v) + 1
        last = len(srt) - srt[::-1].index(v)
        assert got[float(v)] == (first + last) / 2


def test_items_get_shares_without_carrying_texts(spark):
    lines = [(1, "U1", None, "N1 N2  N1", "N1-1 N3-0", "train"), (2, "U2", None, "N1 N2  N1", "N2-0", "train"),
             (3, "U3", None, None, "N1-0", "train")]
    articles = spark.createDataFrame([("N1", "sports"), ("N2", "news"), ("N3", "sports")], "news_id string, category string")
    items = scored_items(parse_behaviors(spark.createDataFrame(lines, BEHAVIORS_SCHEMA)), articles)
    assert "history_str" not in items.columns
    assert {(r.impression_id, r.position): r.score for r in items.collect()} == {(1, 0): 2 / 3, (1, 1): 2 / 3, (2, 0): 1 / 3, (3, 0): 0}
