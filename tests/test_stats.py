"""Exact order statistics by bucket narrowing against sorted values."""

import random

from newslens.operators.stats import exact_median, order_statistics


def test_order_statistics_small_threshold(spark):
    rnd = random.Random(7)
    vals = [rnd.choice([0.0, 1.0, 2.5]) if i % 3 else rnd.random() for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    srt = sorted(vals)
    ks = [1, 17, 2500, 2501, 4999, 5000]
    got = order_statistics(df, "x", ks, n_buckets=16, small=50)
    assert got == {k: srt[k - 1] for k in ks}


def test_exact_median(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 9, 3]], "x double")
    assert exact_median(df, "x") == 4.0
