"""Inputs shared by the jobs: parsed impression log and the article dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import behaviors as B
from newslens.operators import news as N
from newslens.sources import tables


def parsed_behaviors(spark: SparkSession, data_dir: str, stored: bool = False) -> DataFrame:
    """The parsed, de-duplicated impression log.

    With ``stored`` it is written once and read back, for jobs that use it several
    times: every later use scans compact Parquet instead of repeating the
    de-duplication shuffle and the parsing.
    """
    parsed = B.parse_behaviors(tables.behaviors(spark, data_dir))
    if stored:
        from newslens import storage
        return storage.materialize(parsed, "parsed_behaviors")
    return parsed


def articles(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return N.articles(tables.news(spark, data_dir), *columns)


def category_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.categories_dim(tables.news(spark, data_dir))
