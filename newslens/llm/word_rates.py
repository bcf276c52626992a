"""A unigram word model of a corpus, the yardstick for language models.

Words are counted by 64-bit hashes.  A bounded table of the most frequent words is looked up
within tasks; the rest, which no key dominates, is joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.hashing import chunks, word_bounds, word_hashes
from newslens.storage import materialize

#: Words whose counts every task holds.
FREQUENT = 200_000
COUNT_WORDS = 2_000_000
#: The token after the last word of a text; no word hashes to it but by chance.
END = 0


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word and the end of a text occur in ``docs`` (text)."""

    def counted(hashes: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(hashes), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                starts, ends, _ = word_bounds(data, offsets)
                found += [word_hashes(data, starts, ends).view(np.int64), np.full(part.num_rows, END)]
                size += len(starts)
                if size > COUNT_WORDS:
                    yield counted(found)
                    found, size = [], 0
        if found:
            yield counted(found)

    return materialize(docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def frequent_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes (ascending) and counts of the most frequent words, and the count of the end token."""
    rows = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    words, n = rows.column("word").to_numpy(), rows.column("n").to_numpy()
    order = np.argsort(words)
    end = counts.where(F.col("word") == END).first()
    return words[order], n[order], end["n"] if end else 0


def known_part(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, n: np.ndarray, n_end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Per text: tokens, those among the frequent ones and the end token if known, the sum of
    log10(count + 0.5) over these, and the hashes of all others."""
    starts, ends, first = word_bounds(data, offsets)
    hashes = word_hashes(data, starts, ends).view(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    at = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
    hit = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
    logs = np.bincount(text[hit], np.log10(n[at[hit]] + 0.5), minlength=len(offsets) - 1) + np.log10(n_end + 0.5)
    known = np.bincount(text[hit], minlength=len(offsets) - 1) + int(n_end > 0)
    rest = np.split(hashes[~hit], np.searchsorted(text[~hit], np.arange(1, len(offsets) - 1))) if len(offsets) > 1 else []
    return np.diff(first) + 1, known, logs, rest


def add_rare_words(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``rows`` (row, n_tokens, n_known, logs, rare) with base_score and train_tokens, n_known complete."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    rare = (rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs")))
    norm = float(np.log10(total["n"] + 0.5 * (total["v"] + 1)))
    return (rows.drop("rare").join(rare, "row", "left")
            .withColumns({"n_known": F.col("n_known") + F.coalesce("more", F.lit(0)), "train_tokens": F.lit(total["n"]).cast("long"),
                          "base_score": F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * norm})
            .drop("more", "more_logs", "logs"))
