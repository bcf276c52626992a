"""Scores texts with a causal self-attention model and with word frequencies.

Texts are encoded once and stored with their ids.  Ids and pairs of ids are counted over all
training texts, and the attention layer learns from every block of them: in each round, tasks
start from the same weights and follow the gradient over texts of their own; the weights they
reach are averaged.  Rounds take ever larger shares of the texts, as tasks that start from
settled weights stay close to each other.

Defined results: null and empty texts consist of the end token; long texts are scored whole;
rows that repeat an id are scored each; a null id is a training row; without training texts,
the model falls back to even frequencies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm import attention, word_rates
from newslens.llm.hashing import LOWER, chunks
from newslens.llm.subwords import SubwordEncoder
from newslens.storage import materialize

#: Rounds of learning; each takes twice as many texts as the one before it.
ROUNDS = 6
#: Steps that a task takes at least in all rounds; smaller corpora have fewer tasks, and the
#: smallest are gone over several times.
STEPS = 400
#: Tasks that add up what the others learned.
ADDING_TASKS = 8
IDS = 1 << 16


def encode_texts(docs: DataFrame, tokenizer: str, end_id: int, words: np.ndarray, counts: np.ndarray, n_end: int) -> DataFrame:
    """Each row's subword ids and the part of its word score that frequent words give."""
    shared = docs.sparkSession.sparkContext.broadcast((words, counts, n_end))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder(tokenizer)
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                lower = LOWER[data].tobytes()
                ids, lengths = encoder.encode([lower[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])])
                ends = np.cumsum(lengths + 1)
                ids = np.insert(ids, np.cumsum(lengths), end_id).astype("<u2")
                n_tokens, known, logs, rare = word_rates.known_part(data, offsets, *shared.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array([ids[a:b].tobytes() for a, b in zip(ends - lengths - 1, ends)]),
                     pa.array(n_tokens), pa.array(known), pa.array(logs), pa.array(rare, pa.list_(pa.int64()))],
                    ["doc_id", "held_out", "ids", "n_tokens", "n_known", "logs", "rare"])

    rows = docs.mapInArrow(run, "doc_id long, held_out boolean, ids binary, n_tokens long, n_known long, logs double, rare array<long>")
    return materialize(rows.withColumn("row", F.monotonically_increasing_id()), "encoded-texts")


def count_pairs(encoded: DataFrame) -> DataFrame:
    """(pair, n): how often id ``pair % IDS`` follows ``pair // IDS``; the start counts as id IDS - 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = [np.frombuffer(b, "<u2").astype(np.int64) for b in batch.column(0).to_pylist()]
            if column:
                pairs, n = np.unique(np.concatenate([np.append(IDS - 1, c[:-1]) * IDS + c for c in column]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return encoded.select("ids").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def count_places(pairs: DataFrame, place: np.ndarray) -> DataFrame:
    """``pairs`` by the places of their ids instead of the ids, so at most KEPT * KEPT rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(place[both // IDS] * attention.KEPT + place[both % IDS]), batch.column(1)], ["pair", "n"])

    return pairs.select("pair", "n").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def shared_model(spark: SparkSession, model: attention.LanguageModel) -> Broadcast[dict[str, object]]:
    """The model's arrays for all tasks: plain ones, as executors have no copy of this package."""
    return spark.sparkContext.broadcast(dict(vars(model)))


def learn_round(texts: DataFrame, tables: Broadcast[dict[str, object]], state: np.ndarray, rate: float, repeats: int) -> np.ndarray:
    """The mean of the states that tasks reach from ``state``, weighted by their blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n, model = state.copy(), 0, attention.LanguageModel(**tables.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                ids = [np.frombuffer(b, "<u2") for b in batch.column(0).slice(start, 500).to_pylist()]
                n += attention.learn(model, own, np.concatenate(ids).astype(np.int64), np.array([len(i) for i in ids]), rate, repeats)
        if n:
            yield pa.RecordBatch.from_pydict({"total": [(own.astype(float) * n).tobytes()], "n": [n]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(state)), 0
        for row in (r for batch in batches for r in batch.to_pylist()):
            total, n = total + np.frombuffer(row["total"]), n + row["n"]
        if n:
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()], "n": [n]})

    kind = "total binary, n long"
    found = texts.select("ids").mapInArrow(run, kind).repartition(ADDING_TASKS).mapInArrow(add, kind).collect()
    return (sum(np.frombuffer(r["total"]) for r in found) / sum(r["n"] for r in found)).astype(np.float32) if found else state


def train_layer(encoded: DataFrame, model: attention.LanguageModel, n_blocks: float) -> attention.LanguageModel:
    """``model`` after its layer has learned from all texts, about ``n_blocks`` blocks."""
    if not n_blocks:
        return model
    shared, state = shared_model(encoded.sparkSession, model), attention.first_state(model)
    steps = n_blocks / attention.BATCH
    texts = encoded.coalesce(max(1, int(steps / STEPS)))
    share = F.pmod(F.xxhash64("row"), F.lit(2**ROUNDS - 1))
    for turn in range(ROUNDS):
        rate = attention.RATE * min(1, 2 * (1 - turn / ROUNDS))
        own = texts.where(share.between(2**turn - 1, 2 ** (turn + 1) - 2))
        state = learn_round(own, shared, state, rate, min(STEPS, math.ceil(STEPS / steps)))
    return attention.with_state(model, state)


def train_model(encoded: DataFrame) -> attention.LanguageModel:
    """Fits the model on the rows of ``encoded``; ids and their pairs are bounded by the vocabulary."""
    kept = attention.KEPT
    pairs = materialize(count_pairs(encoded), "id-pairs")
    after = F.col("pair") % IDS
    single = np.zeros(IDS)
    for row in pairs.groupBy(after.alias("id")).agg(F.sum("n").alias("n")).collect():
        single[row["id"]] = row["n"]
    place = np.full(IDS, kept - 1)
    top = np.argsort(-single, kind="stable")[: kept - 1]
    place[top] = np.arange(kept - 1)
    table = count_places(pairs, place).toArrow()
    counts = np.bincount(table.column("pair").to_numpy(), table.column("n").to_numpy(), minlength=kept * kept).reshape(kept, kept)
    return train_layer(encoded, attention.fit_tables(single, counts, place), single.sum() / attention.BLOCK)


def score_texts(docs: DataFrame, held_out: Column, tokenizer: str, end_id: int) -> DataFrame:
    """Scores of all rows of ``docs`` (doc_id, text) by models of those that aren't held out."""
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = word_rates.count_words(docs.where("not held_out"))
    encoded = encode_texts(docs, tokenizer, end_id, *word_rates.frequent_words(counts))
    tables = shared_model(docs.sparkSession, train_model(encoded.where("not held_out")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = attention.LanguageModel(**tables.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [np.frombuffer(b, "<u2") for b in part.column("ids").to_pylist()]
                scores = model.score(np.concatenate(ids).astype(np.int64), np.array([len(i) for i in ids]))
                names = [n for n in part.schema.names if n != "ids"]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(scores)], [*names, "score"])

    base = word_rates.add_rare_words(encoded.drop("ids", "doc_id", "held_out"), counts)
    scored = encoded.select("row", "doc_id", "held_out", "ids").mapInArrow(run, "row long, doc_id long, held_out boolean, score double")
    return scored.join(base, "row").select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
