"""Classifies documents by quality, combining their text with what their site is like.

A logistic classifier reads a document's make-up (symbols, capitals, repetition, lengths).
Sites and their sections add prior knowledge by hierarchical empirical Bayes: a site's rate
of good documents is shrunk toward the global rate, a section's toward its site's.  How
strongly follows from the data: the less groups differ beyond chance, the more documents one
needs to stand for itself.  A document's own evidence is left out of its groups' rates, so
that it doesn't count twice.

Rates come from the classifier's evidence on all documents through grouped sums; labels
are needed for training only.

Defined results: null and empty texts are classified by their lengths of 0; null sites and
sections are groups of their own; a document alone in its group gets the rate of the level
above; repeated rows count each; without labels of both kinds, every text scores one half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.hashing import BLANK, chunks, word_bounds, word_hashes
from newslens.operators.joins import bounded_broadcast
from newslens.storage import materialize

#: Labelled documents per class that are read for training.
MAX_LABELLED = 4000
MAX_GROUPS = 500_000
CLASSES = np.stack([
    np.isin(np.arange(256), list(b"!%$#&*~^=<>@\\")), np.isin(np.arange(256), list(b"|")), np.isin(np.arange(256), list(b".,;:?'\"-")),
    (np.arange(256) >= 65) & (np.arange(256) <= 90), (np.arange(256) >= 48) & (np.arange(256) <= 57), np.arange(256) == 10, BLANK])

N_FEATURES = len(CLASSES) + 5


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of character classes, repetition and lengths, a row per text."""
    size = np.maximum(1, np.diff(offsets))[:, None]
    sums = lambda flags, at: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at])
    shares = np.stack([sums(c[data], offsets) for c in CLASSES], 1) / size
    starts, ends, first = word_bounds(data, offsets)
    hashes, n = word_hashes(data, starts, ends), np.maximum(1, np.diff(first))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    order = np.lexsort((hashes, text))
    repeated = np.concatenate([[False], (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])])[: len(order)]
    follows = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])])[: len(order)]
    counts = [np.bincount(text, weights=flags, minlength=len(n)) / n for flags in (repeated, follows)]
    return np.column_stack([np.sqrt(shares), *counts, np.log1p(np.diff(offsets)), np.log1p(np.diff(first)), np.log(size[:, 0] / n)])


def fit_logistic(x: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(mean, scale, weights with the bias last); both classes count alike."""
    if not 0 < good.sum() < len(good):
        return np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros(x.shape[1] + 1)
    mean, scale = x.mean(0), x.std(0) + 1e-6
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    balance = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    w = np.zeros(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (balance * p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(w)), z.T @ (balance * (good - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return mean, scale, w


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its text replaced by the classifier's features."""
    schema = docs.drop(text, "features").select("*", F.array(F.lit(0.0)).alias("features")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, text):
                kept = [n for n in part.schema.names if n not in (text, "features")]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in kept), pa.array(list(features(data, offsets)))], [*kept, "features"])

    return docs.mapInArrow(run, schema)


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def strength(groups: DataFrame, rate: Column) -> float:
    """How many documents the prior rate is worth, by the spread of group rates beyond chance.

    ``groups`` has n and good (the sum of its documents' probabilities).
    """
    n, p = F.col("n"), F.least(F.greatest(rate, F.lit(1e-3)), F.lit(1 - 1e-3))
    row = (groups.where("n > 1").withColumns({"p": p, "off": (F.col("good") / n - p) ** 2, "chance": p * (1 - p) / n})
           .agg(F.sum(n * (F.col("off") - F.col("chance"))).alias("beyond"), F.sum(n).alias("n"), F.sum(n * F.col("p") * (1 - F.col("p"))).alias("own")).first())
    if not row["n"]:
        return 1.0
    beyond = max(row["beyond"] / row["n"], 1e-5)
    return float(max(1.0, row["own"] / row["n"] / beyond - 1))


def classify_quality(docs: DataFrame, labels: DataFrame, site: str, section: str, text: str = "text") -> DataFrame:
    """Each document's id, site, section, its text's probability of being good, its site's and
    section's rates and the combined score.

    ``labels`` (doc_id, quality 0 or 1) are the rows to learn from.
    """
    named = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    rows = materialize(with_features(docs.select(
        F.col("doc_id"), F.col(site).alias("site"), F.col(section).alias("section"), named(site).alias("site_key"), named(section).alias("section_key"),
        F.col(text).alias("text"))), "quality-features")
    chosen = [labels.where(F.col("quality") == kind).select("doc_id", "quality").orderBy(F.xxhash64("doc_id")).limit(MAX_LABELLED) for kind in (0, 1)]
    sample = rows.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("features", "quality").collect()
    mean, scale, w = fit_logistic(np.array([r["features"] for r in sample]).reshape(len(sample), N_FEATURES), np.array([r["quality"] == 1 for r in sample], bool))
    slopes, bias = w[:-1] / scale, float(w[-1] - (w[:-1] * mean / scale).sum())
    evidence = sum((F.col("features")[i] * float(s) for i, s in enumerate(slopes)), F.lit(bias))
    scored = rows.withColumn("own", 1 / (1 + F.exp(-F.greatest(F.lit(-12.0), F.least(F.lit(12.0), evidence))))).drop("features")

    total = [F.sum("own").alias("good"), F.count("*").alias("n")]
    sections = materialize(scored.groupBy("site_key", "section_key").agg(*total), "quality-sections")
    sites = sections.groupBy("site_key").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    overall = sections.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = min(max(overall if overall is not None else 0.5, 1e-3), 1 - 1e-3)
    for_site = strength(sites, F.lit(overall))
    site_rates = sites.select("site_key", F.col("good").alias("site_good"), F.col("n").alias("site_n"))
    for_section = strength(sections.join(site_rates, "site_key"), (F.col("site_good") + for_site * overall) / (F.col("site_n") + for_site))
    groups = sections.withColumnsRenamed({"good": "section_good", "n": "section_n"}).join(site_rates, "site_key")

    without = lambda good, n, prior, weight: (F.greatest(F.col(good) - F.col("own"), F.lit(0.0)) + weight * prior) / (F.col(n) - 1 + weight)
    return (
        scored.join(bounded_broadcast(groups, MAX_GROUPS), ["site_key", "section_key"])
        .withColumn("site_rate", without("site_good", "site_n", F.lit(overall), for_site))
        .withColumn("section_rate", without("section_good", "section_n", F.col("site_rate"), for_section))
        .withColumn("score", 1 / (1 + F.exp(-(logit(F.col("own")) + logit(F.col("section_rate"))))))
        .select("doc_id", "site", "section", F.col("own").alias("text_score"), "site_rate", "section_rate", "score"))
