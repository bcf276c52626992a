"""Model jobs: invariants of their outputs (values are not fixed)."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from newslens.operators import metric_models as MM
from newslens.storage import fresh_table_path


@pytest.fixture(scope="module")
def made_up_models(spark):
    """Models of labels that depend on x and on z; y is noise and w never varies."""
    rng = np.random.default_rng(1)
    rows = [(f"N{i}", float(x), float(y), 3.0, float(z)) for i, (x, y, z) in enumerate(rng.random((400, 3)))]
    features = spark.createDataFrame(rows, "news_id string, x double, y double, w double, z double")
    labels = features.select("news_id", F.col("x").alias("political_influence"), F.round("x").alias("rhetoric_intensity"),
                             ((F.col("x") + F.col("z")) / 2).alias("information_depth"), F.lit(0.5).alias("sentiment"))
    root = fresh_table_path(spark, "models")
    return features, root, MM.fit_metric_models(features, labels, root)


def test_stored_models_score_articles_alone(spark, made_up_models):
    features, root, errors = made_up_models
    assert errors.where("selected and metric != 'sentiment' and (test_mae > 0.08 or test_r2 < 0.8)").count() == 0
    scores = lambda df: {r.news_id: tuple(r)[1:] for r in MM.score_metrics(df, MM.stored_models(spark, root)).collect()}
    everyone = scores(features)
    # Columns in another order, one that is missing and one that no model knows.
    some = features.where("news_id < 'N2'").select("z", F.lit(9).alias("other"), "y", "x", "news_id")
    without_w = features.where("news_id < 'N2'").withColumn("w", F.lit(None).cast("double"))
    assert scores(some) == scores(without_w)
    assert scores(features.where("news_id < 'N2'")) == {k: v for k, v in everyone.items() if k < "N2"}


def test_importance_of_known_features(spark, made_up_models):
    features, root, _ = made_up_models
    found = {}
    for r in MM.feature_importance(features, MM.stored_models(spark, root)).orderBy("metric", "rank").collect():
        found.setdefault(r.metric, []).append((r.feature, r.importance))
    assert all(len(rows) == 4 and dict(rows)["w"] == 0 for rows in found.values())
    assert found["political_influence"][0][0] == "x" and found["political_influence"][0][1] > 0.7
    assert {f for f, _ in found["information_depth"][:2]} == {"x", "z"}
    assert sum(v for _, v in found["information_depth"]) == pytest.approx(1)
