"""Corpus jobs: one function (spark, data_dir) -> DataFrame per published result."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm import (
    contamination, curriculum, nearest, quality, shards, similar_texts, text_scores, token_counts, token_files,
    toxicity, web_archive)
from newslens.llm.words import word_count
from newslens.storage import fresh_table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{table}.parquet"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and that shard's bytes."""
    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    return shards.assign_shards(docs, F.col("bytes"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_passages(docs, read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes and when the first copy is due."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = curriculum.mix_sources(docs, F.col("words"))
    first = F.when(F.size("mix.times") > 0, F.element_at("mix.times", 1))
    return (mixed.select("doc.doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", first.alias("first_due"), "mix.order")
            .orderBy(F.coalesce("first_due", F.lit(2.0)), "order").drop("order"))


def tokenizer_definition(tokenizer_dir: str | None) -> str:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_files_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes the token files of all documents and returns what they hold per document.

    ``tokenizer_dir`` holds the tokenizer files; the environment variable TOKENIZER_DIR by default.
    """
    definition = tokenizer_definition(tokenizer_dir)
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return token_files.read_token_files(
        token_files.write_token_files(docs, token_files.token_folder(docs), definition, end_id))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """The number of tokens in every document and whether it exceeds ``limit``."""
    counts = token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_definition(tokenizer_dir).encode())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and returns what the archives hold per page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    archives = web_archive.write_archives(pages, fresh_table_path(spark, "web-archives"))
    return web_archive.read_archives(archives).drop("payload")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    component = lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double")).cast("double"))
    vectors = read(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", component).alias("vector"))
    return nearest.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def id_fold(doc_id: str = "doc_id") -> Column:
    """One of five folds by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of fold 0 are held out."""
    docs, labels = read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "labels")
    model = toxicity.train(*toxicity.labelled_sample(docs, labels.where(id_fold() != 0)))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (id_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, its source as site and its language as section; labels of
    fold 0 are held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    found = quality.classify_quality(docs, labels.where(id_fold() != 0), "source", "lang")
    return found.select("*", (id_fold() == 0).alias("held_out"), (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_texts.group_similar_texts(read(spark, data_dir, "documents").select("doc_id", "text"))


def language_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, end_id: int = 50256) -> DataFrame:
    """Log probability of every document under an attention model and under word frequencies;
    fold 1 is held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return text_scores.score_texts(docs, id_fold() == 1, tokenizer_definition(tokenizer_dir), end_id)
