"""Sinks, split tagging, request-text split, enrichment, scaling, nested checks, BoW."""

import os

from pyspark.sql import Row
from pyspark.sql import functions as F

from newslens import storage
from newslens.functions.parsing import text_header_split
from newslens.operators.entities import enrich_entities
from newslens.operators.stats import scale_columns
from newslens.plans import extra_reports as X
from newslens.sources.tables import union_splits


def test_save_by_format_and_rewrite(spark, tmp_path):
    df = spark.createDataFrame([Row(a=1, b="x"), Row(a=2, b="y")])
    assert storage.save_by_format(df, str(tmp_path / "t.jsonl")) == "json"
    assert storage.save_by_format(df, str(tmp_path / "t.out")) == "csv"
    storage.save_by_format(df, str(tmp_path / "t.parquet"))
    out = storage.rewrite_partitioned(spark, str(tmp_path / "t.parquet"), str(tmp_path / "r"), "a > 1", ["b"])
    assert [(r.a, r.b) for r in out.collect()] == [(2, "y")]
    assert os.path.isdir(tmp_path / "r" / "b=y")


def test_union_splits(spark):
    a = spark.createDataFrame([Row(x=1)])
    b = spark.createDataFrame([Row(x=2, y="z")])
    rows = sorted(map(tuple, union_splits({"train": a, "dev": b}).select("x", "y", "split").collect()))
    assert rows == [(1, None, "train"), (2, "z", "dev")]


def test_text_header_split(spark):
    # Made-up request texts.
    df = spark.createDataFrame([Row(t="Category: sports\nBig win\nThe team won."), Row(t="Only a title")])
    out = [r.s for r in df.select(text_header_split("t").alias("s")).collect()]
    assert (out[0].category, out[0].title, out[0].abstract) == ("sports", "Big win", "The team won.")
    assert (out[1].category, out[1].title, out[1].abstract) == (None, "Only a title", None)


def test_enrich_entities(spark):
    rows = spark.createDataFrame([Row(wikidata_id="Q1"), Row(wikidata_id="Q2")])
    # Made-up knowledge attributes.
    kb = spark.createDataFrame([Row(wikidata_id="Q1", description="a place")])
    out = {r.wikidata_id: r.description for r in enrich_entities(rows, kb).collect()}
    assert out == {"Q1": "a place", "Q2": None}


def test_scale_columns(spark):
    df = spark.createDataFrame([Row(v=1.0), Row(v=3.0)])
    z = sorted(r.v_scaled for r in scale_columns(df, ["v"], "standard").collect())
    m = sorted(r.v_scaled for r in scale_columns(df, ["v"], "minmax").collect())
    assert z == [-1.0, 1.0] and m == [0.0, 1.0]


def test_dq_enum_and_bow(spark, odd_dir):
    rows = X.dq_enum(spark, odd_dir).collect()
    assert {(r.column_name, r.rule) for r in rows} >= {("impressions.clicked", "enum"), ("entities.Type", "enum")}
    assert all(0 <= r.bad_count <= r.checked for r in rows)
    bow = X.bow_terms(spark, odd_dir)
    assert bow.where(F.col("count") < 1).count() == 0
