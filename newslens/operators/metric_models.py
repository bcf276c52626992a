"""Models of the four content metrics: fitted and chosen once, stored, and applied without fitting.

Every candidate is a weighted sum of base regressors: one of them, all alike (voting), or with
weights learned from predictions for rows that a regressor hadn't seen (stacking).  So any of them
is stored, applied and explained in the same way, and all predictions come from one pass.
"""

from __future__ import annotations

import json
import posixpath
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators.learning import hash_bucket
from newslens.storage import materialize

METRICS = ("political_influence", "rhetoric_intensity", "information_depth", "sentiment")
MAE_TARGET = 0.15
#: Hash buckets (of 100) up to which rows train a model, stop its boosting, choose among models; the rest test.
TRAIN, STOP, VALIDATE = 60, 70, 85
BOOSTING, FOREST, BAGGING, RIDGE = BASES = ("boosting", "random_forest", "bagging", "ridge")


class MetricModel(NamedTuple):
    """A stored model: ``weights`` of its base regressors, which take ``features`` in that order,
    each divided by its ``scales`` entry."""

    metric: str
    features: list[str]
    scales: list[float]
    weights: dict[str, float]
    intercept: float
    regressors: PipelineModel


def feature_vector(df: DataFrame, features: list[str], scales: list[float]) -> Column:
    """The listed features of ``df`` in order; those that it lacks are 0, others are left out."""
    value = lambda name: F.coalesce(F.col(f"`{name}`").cast("double"), F.lit(0.0)) if name in df.columns else F.lit(0.0)
    return array_to_vector(F.array(*(value(n) / s for n, s in zip(features, scales))))


def blend(weights: dict[str, float], intercept: float) -> Column:
    """The weighted sum of base predictions, within [0, 1]."""
    total = sum((F.col(name) * weight for name, weight in weights.items()), F.lit(intercept))
    return F.least(F.greatest(total, F.lit(0.0)), F.lit(1.0))


def fitted(rows: DataFrame, metric: str, seed: int) -> PipelineModel:
    """All base regressors, each with a prediction column of its name."""
    common = {"labelCol": metric, "featuresCol": "features"}
    boosting = GBTRegressor(maxIter=20, stepSize=0.15, maxDepth=4, seed=seed, predictionCol=BOOSTING, **common)
    learn = rows.where("not stops")
    if rows.groupBy("stops").count().count() > 1:
        boosting.setValidationIndicatorCol("stops")
    else:  # too few rows to set some aside
        learn = rows
    trees = {"numTrees": 20, "maxDepth": 6, "seed": seed}
    others = (RandomForestRegressor(predictionCol=FOREST, **trees, **common),
              RandomForestRegressor(predictionCol=BAGGING, featureSubsetStrategy="all", **trees, **common),
              LinearRegression(predictionCol=RIDGE, regParam=0.1, elasticNetParam=0.0, **common))
    return PipelineModel([boosting.fit(rows), *(estimator.fit(learn) for estimator in others)])


def stacking_weights(rows: DataFrame, metric: str, seed: int) -> tuple[dict[str, float], float]:
    """Weights of the base regressors, from each half's predictions by models of the other half."""
    halves = [fitted(rows.where(F.col("half") != half), metric, seed).transform(rows.where(F.col("half") == half)) for half in (0, 1)]
    unseen = halves[0].unionByName(halves[1]).select(metric, array_to_vector(F.array(*BASES)).alias("predictions"))
    model = LinearRegression(labelCol=metric, featuresCol="predictions", regParam=0.01).fit(unseen)
    return dict(zip(BASES, map(float, model.coefficients))), float(model.intercept)


def errors(predicted: DataFrame, metric: str, candidates: dict[str, tuple[dict[str, float], float]]) -> dict[str, dict[str, float]]:
    """Mean absolute and squared errors of all candidates on validation and test rows, in one pass."""
    of = lambda name: F.col(metric) - blend(*candidates[name])
    rows = predicted.groupBy((F.col("bucket") < VALIDATE).alias("validates")).agg(
        F.var_pop(metric).alias("variance"), *(F.avg(F.abs(of(n))).alias(f"mae_{n}") for n in candidates),
        *(F.avg(of(n) ** 2).alias(f"mse_{n}") for n in candidates)).collect()
    found = {"val" if r["validates"] else "test": r for r in rows}
    none = dict.fromkeys([f"{e}_{n}" for e in ("mae", "mse") for n in candidates] + ["variance"])
    val, test = found.get("val", none), found.get("test", none)
    return {n: {"val_mae": val[f"mae_{n}"], "test_mae": test[f"mae_{n}"], "test_rmse": None if test[f"mse_{n}"] is None else test[f"mse_{n}"] ** 0.5,
                "test_r2": 1 - test[f"mse_{n}"] / test["variance"] if test["variance"] else None} for n in candidates}


def fit_metric_models(features: DataFrame, labels: DataFrame, root: str, seed: int = 42) -> DataFrame:
    """Fits all candidates on ``labels`` (news_id and the metrics), stores the one with the smallest
    mean absolute validation error per metric under ``root``, and returns all errors."""
    names = [c for c in features.columns if c != "news_id"]
    largest = features.agg(*(F.max(F.abs(F.col(f"`{c}`").cast("double"))).alias(f"m{i}") for i, c in enumerate(names))).first()
    scales = [m or 1.0 for m in largest]
    bucket = hash_bucket("news_id", seed)
    data = materialize(features.join(labels, "news_id").select(
        *METRICS, feature_vector(features, names, scales).alias("features"), bucket.alias("bucket"), (bucket % 2).alias("half"),
        bucket.between(TRAIN, STOP - 1).alias("stops")), "metric_training")
    train, rest = data.where(F.col("bucket") < STOP), data.where(F.col("bucket") >= STOP)
    rows = []
    for metric in METRICS:
        regressors = fitted(train, metric, seed)
        candidates = {name: ({name: 1.0}, 0.0) for name in BASES}
        candidates["voting"] = (dict.fromkeys(BASES, 1 / len(BASES)), 0.0)
        candidates["stacking"] = stacking_weights(train, metric, seed)
        found = errors(regressors.transform(rest), metric, candidates)
        best = min(found, key=lambda n: float("inf") if found[n]["val_mae"] is None else found[n]["val_mae"])
        store_model(features.sparkSession, root, MetricModel(metric, names, scales, *candidates[best], regressors))
        rows += [(metric, n, *e.values(), n == best) for n, e in found.items()]
    table = features.sparkSession.createDataFrame(
        rows, "metric string, model string, val_mae double, test_mae double, test_rmse double, test_r2 double, selected boolean")
    return table.withColumn("meets_mae_target", F.col("test_mae") < MAE_TARGET)


def store_model(spark: SparkSession, root: str, model: MetricModel) -> None:
    folder = posixpath.join(root, model.metric)
    used = PipelineModel([r for r in model.regressors.stages if r.getPredictionCol() in model.weights])
    used.write().overwrite().save(posixpath.join(folder, "regressors"))
    description = json.dumps({k: v for k, v in model._asdict().items() if k != "regressors"})
    spark.createDataFrame([(description,)], "value string").coalesce(1).write.mode("overwrite").text(posixpath.join(folder, "description"))


def stored_models(spark: SparkSession, root: str) -> list[MetricModel]:
    """The models that ``fit_metric_models`` stored under ``root``."""
    out = []
    for metric in METRICS:
        folder = posixpath.join(root, metric)
        description = json.loads(spark.read.text(posixpath.join(folder, "description")).first()[0])
        out.append(MetricModel(**description, regressors=PipelineModel.load(posixpath.join(folder, "regressors"))))
    return out


def score_metrics(features: DataFrame, models: list[MetricModel]) -> DataFrame:
    """(news_id, the four metrics): every row is scored by itself, and nothing is fitted."""
    out = features
    for model in models:
        vector = out.withColumn("features", feature_vector(features, model.features, model.scales))
        out = model.regressors.transform(vector).withColumn(f"score of {model.metric}", blend(model.weights, model.intercept)).drop("features", *BASES)
    return out.select("news_id", *(F.col(f"score of {m.metric}").alias(m.metric) for m in models))


def importances(model: MetricModel, deviations: dict[str, float]) -> dict[str, float]:
    """How much each feature counts in ``model``; they add up to 1, or are all 0.

    Trees tell by how much a feature's splits reduce the error, linear models by its weight times
    its deviation; regressors count by their weight.  A feature that never varies has none.
    """
    total = dict.fromkeys(model.features, 0.0)
    for regressor in model.regressors.stages:
        if hasattr(regressor, "featureImportances"):
            own = dict(zip(model.features, regressor.featureImportances.toArray().tolist()))
        else:
            own = {f: abs(c) / s * deviations[f] for f, c, s in zip(model.features, regressor.coefficients.toArray().tolist(), model.scales)}
        share = abs(model.weights[regressor.getPredictionCol()]) / (sum(own.values()) or 1.0)
        total = {f: v + share * own[f] * (deviations[f] > 0) for f, v in total.items()}
    whole = sum(total.values()) or 1.0
    return {f: v / whole for f, v in total.items()}


def feature_importance(features: DataFrame, models: list[MetricModel], top: int = 20) -> DataFrame:
    """The ``top`` features of each model by importance in the articles of ``features``."""
    names = models[0].features
    spread = features.agg(*(F.stddev_pop(F.col(f"`{c}`").cast("double")).alias(f"d{i}") for i, c in enumerate(names))).first()
    deviations = {name: d or 0.0 for name, d in zip(names, spread)}
    rows = []
    for model in models:
        ranked = sorted(importances(model, deviations).items(), key=lambda pair: (-pair[1], pair[0]))
        rows += [(model.metric, rank, feature, value) for rank, (feature, value) in enumerate(ranked[:top], 1)]
    return features.sparkSession.createDataFrame(rows, "metric string, rank int, feature string, importance double")
