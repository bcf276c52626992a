"""Finds benchmark passages in documents with a distributed positional inverted index.

The index stores postings (term, text, position) of the training corpus for the terms that
searches start from: the two rarest terms of every benchmark window, by their counts in the
corpus.  Subtracting a term's offset in the benchmark item from its positions turns postings
into alignments of item and text; a window is a candidate where the offset-adjusted lists of
all its terms meet.  Candidates are then compared word by word.  With ``slack``, lists meet
when their alignments differ by a few words: a proximity match, which tolerates inserted,
dropped and replaced words between the rare terms.

Texts are keyed by a hash, so copies share postings, and the comparison with a row's own
words decides.

Defined results: null texts and texts without words have no hits; items without words are
left out; an item shorter than a window is one window; items with equal words count each
under its own id; null item ids mark words but aren't counted or listed; repeated rows each
get a result; an empty benchmark hits nothing; the input's columns are kept, apart from those
named like the added ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.words import word_list
from newslens.operators.joins import bounded_broadcast
from newslens.storage import materialize

WINDOW = 13
#: Posting lists that must meet for a window to become a candidate.
LISTS = 2
SLACK = 3
#: Largest tables shipped to all executors: benchmark terms and texts with candidates.
MAX_TERMS = 500_000
MAX_TEXTS = 50_000


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def benchmark_items(docs: DataFrame, benchmark: DataFrame, text: str, window: int) -> DataFrame:
    """Distinct word sequences of the benchmark with their ids and, per window, the offsets of
    its rarest terms: (item, ids, words, windows)."""
    items = (benchmark.select(F.col("item_id").cast("string").alias("id"), word_list(F.col("text")).alias("words"))
             .where(F.size("words") > 0).groupBy("words").agg(F.collect_set("id").alias("ids"))
             .withColumn("item", F.xxhash64("words")))
    items = materialize(items, "benchmark-items")
    terms = items.select(F.explode("words").alias("term")).distinct()
    counts = (docs.select(F.explode(word_list(F.col(text))).alias("term"))
              .join(bounded_broadcast(terms, MAX_TERMS), "term").groupBy("term").count())
    ranked = (items.select("item", F.posexplode("words").alias("offset", "term"))
              .join(counts, "term", "left")
              .groupBy("item").agg(F.array_sort(F.collect_list(F.struct(
                  "offset", F.coalesce("count", F.lit(0)).alias("count")))).alias("ranked")))
    rarest = lambda first: F.transform(
        F.slice(F.array_sort(F.transform(F.slice("ranked", first, window), lambda t: F.struct(t["count"], t["offset"]))), 1, LISTS),
        lambda t: t["offset"])
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("ranked") - window + 1))
    return materialize(items.join(ranked, "item").select("item", "ids", "words", F.transform(starts, rarest).alias("windows")),
                       "benchmark-windows")


def posting_lists(docs: DataFrame, terms: DataFrame, text: str) -> DataFrame:
    """The stored index: a row (term, text_key, position) for each occurrence of ``terms``."""
    return materialize(
        docs.select(text_key(F.col(text)).alias("text_key"), F.posexplode(word_list(F.col(text))).alias("position", "term"))
        .join(bounded_broadcast(terms, MAX_TERMS), "term").select("term", "text_key", "position"), "postings")


def meeting_lists(postings: DataFrame, starts: DataFrame, items: DataFrame, slack: int = 0) -> DataFrame:
    """(text_key, item, at) where the lists of all terms of a window of the item meet.

    ``at`` is the text position of the item's first word, or with ``slack`` a range of
    ``2 * slack`` positions, each range overlapping the next by half.
    """
    at = F.col("position") - F.col("offset")
    if slack:
        at = F.explode(F.array(F.floor(at / slack), F.floor(at / slack) + 1))
    return (
        postings.join(bounded_broadcast(starts, MAX_TERMS), "term")
        .select("text_key", "item", "offset", at.alias("at"))
        .groupBy("text_key", "item", "at").agg(F.collect_set("offset").alias("offsets"))
        .join(bounded_broadcast(items.select("item", "windows"), MAX_TERMS // WINDOW), "item")
        .where(F.exists("windows", lambda w: F.size(F.array_except(w, F.col("offsets"))) == 0))
        .select("text_key", "item", "at"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                            slack: int = SLACK) -> DataFrame:
    """``docs`` with what each text shares with the benchmark.

    Adds n_words, n_hit (words inside an occurrence of a window), item_ids (sorted ids of
    items with an occurring window) and near_item_ids (items with a proximity match).
    """
    items = benchmark_items(docs, benchmark, text, window)
    starts = (items.select("item", "words", F.explode(F.array_distinct(F.flatten("windows"))).alias("offset"))
              .select("item", "offset", F.expr("words[offset]").alias("term")))
    postings = posting_lists(docs, starts.select("term").distinct(), text)
    exact = (meeting_lists(postings, starts, items)
             .join(bounded_broadcast(items.select("item", "ids", "words"), MAX_TERMS // WINDOW), "item")
             .groupBy("text_key").agg(F.collect_list(F.struct("ids", F.col("words").alias("item_words"), "at")).alias("candidates")))
    near = (meeting_lists(postings, starts, items, slack).join(items.select("item", "ids"), "item")
            .groupBy("text_key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("near_item_ids")))
    found = materialize(near.join(exact, "text_key", "full"), "benchmark-candidates")

    def occurring(candidate: Column) -> Column:
        """Text positions at which windows of the candidate's item start."""
        item = candidate["item_words"]
        length = F.least(F.lit(window), F.size(item))
        same = lambda j: (candidate["at"] + j >= 0) & (
            F.slice("words", F.greatest(candidate["at"] + j + 1, F.lit(1)), length) == F.slice(item, j + 1, length))
        return F.transform(F.filter(F.sequence(F.lit(0), F.size(item) - length), same),
                           lambda j: F.sequence(candidate["at"] + j, candidate["at"] + j + length - 1))

    added = ["n_words", "n_hit", "item_ids", "near_item_ids"]
    none = F.array().cast("array<string>")
    return (
        docs.drop(*added).select(F.struct("*").alias("doc"), text_key(F.col(text)).alias("text_key"), word_list(F.col(text)).alias("words"))
        .join(bounded_broadcast(found, MAX_TEXTS), "text_key", "left")
        .withColumn("hits", F.filter(F.transform("candidates", lambda c: F.struct(
            c["ids"].alias("ids"), F.flatten(occurring(c)).alias("positions"))), lambda h: F.size(h["positions"]) > 0))
        .select("doc.*", F.size("words").cast("long").alias("n_words"),
                F.coalesce(F.size(F.array_distinct(F.flatten("hits.positions"))), F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce(F.array_sort(F.array_distinct(F.flatten("hits.ids"))), none).alias("item_ids"),
                F.coalesce("near_item_ids", none).alias("near_item_ids")))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words lie inside benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
