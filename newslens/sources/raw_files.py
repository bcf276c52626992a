"""Readers of the raw text files: catalog and impression-log TSV files and embedding
``.vec`` files.

Catalog files have eight tab-separated columns and no header; quoting is off because
titles contain quote characters.  Impression logs have five columns.  Lines that do not
fit the schema are dropped by the readers and can be listed separately (permissive
mode with ``_corrupt_record``) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.functions.parsing import parse_entities

NEWS_TSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ("news_id", "category", "subcategory", "title", "abstract", "url", "title_entities",
      "abstract_entities")] + [T.StructField("_corrupt_record", T.StringType())])

BEHAVIORS_TSV_SCHEMA = T.StructType([
    T.StructField("impression_id", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("time", T.StringType()), T.StructField("history", T.StringType()),
    T.StructField("impressions", T.StringType()), T.StructField("_corrupt_record", T.StringType())])


def _tsv(spark: SparkSession, schema: T.StructType, path: str, keep_bad: bool = False) -> DataFrame:
    """Read TSV files; malformed lines are left to :func:`read_tsv_rejects`, or kept in
    ``_corrupt_record``."""
    reader = (spark.read.option("sep", "\t").option("quote", "").option("header", "false")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              # With pruned columns, a count would take malformed lines for rows.
              .option("columnPruning", "false"))
    if keep_bad:
        return (reader.schema(schema).option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", "_corrupt_record").csv(path))
    plain = T.StructType([f for f in schema.fields if f.name != "_corrupt_record"])
    return reader.schema(plain).option("mode", "DROPMALFORMED").csv(path)


def read_news_tsv(spark: SparkSession, path: str, split: str | None = None,
                  parse_json: bool = True) -> DataFrame:
    """Catalog TSV files -> news rows (entity JSON parsed when ``parse_json``)."""
    df = _tsv(spark, NEWS_TSV_SCHEMA, path)
    if split is not None:
        df = df.withColumn("split", F.lit(split))
    if parse_json:
        df = (df.withColumn("title_entities_parsed", parse_entities("title_entities"))
              .withColumn("abstract_entities_parsed", parse_entities("abstract_entities")))
    return df


def read_tsv_rejects(spark: SparkSession, path: str, n_columns: int) -> DataFrame:
    """Lines that do not have exactly ``n_columns`` tab-separated fields, which the readers leave
    out; with the rows read, they make up all non-empty lines."""
    lines = spark.read.text(path).select(F.col("value").alias("line")).where("line != ''")
    return lines.where(F.size(F.split("line", "\t", -1)) != n_columns)


def read_news_tsv_rejects(spark: SparkSession, path: str, n_columns: int = 8) -> DataFrame:
    """Malformed catalog lines."""
    return read_tsv_rejects(spark, path, n_columns)


def read_behaviors_tsv_rejects(spark: SparkSession, path: str, n_columns: int = 5) -> DataFrame:
    """Malformed impression-log lines."""
    return read_tsv_rejects(spark, path, n_columns)


def read_behaviors_tsv(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Impression-log TSV files -> behaviors rows tagged with ``split``."""
    return _tsv(spark, BEHAVIORS_TSV_SCHEMA, path).withColumn("split", F.lit(split))


def read_vec(spark: SparkSession, path: str, layout: str = "tab") -> DataFrame:
    """Embedding text file -> (id, embedding array<float>).

    layout "tab": id and numbers separated by TABs (trailing TAB allowed); "space": any
    white space; "header": white space with a first ``count dim`` line, which is skipped.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    sep = r"\t" if layout == "tab" else r"\s+"
    fields = F.split(F.regexp_replace(F.trim(F.col("line")) if layout != "tab" else F.col("line"),
                                      sep + "$", ""), sep)
    parsed = lines.select(fields.alias("f")).where(F.size("f") > 1)
    if layout == "header":
        parsed = parsed.where(F.size("f") > 2)
    return parsed.select(F.col("f")[0].alias("id"),
                         F.transform(F.slice("f", 2, 1 << 20), lambda x: x.try_cast("float")).alias("embedding"))
