"""Whole results of corpus operators against plain Python on small made-up rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from newslens.llm import contamination, shards, token_files, toxicity

RANDOM = random.Random(11)
FEW_WORDS = ["ab", "cd", "ef", "gh", "Ij", "kl", "é1", "mn"]


def passage(n):
    return RANDOM.choice([" ", ", ", "\n"]).join(RANDOM.choices(FEW_WORDS, k=n))


def words_of(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def shared_with(words, items):
    """(hit positions, ids) of the windows of ``items`` that occur in ``words``."""
    hit, ids = set(), set()
    for item_id, text in items:
        item = words_of(text)
        size = min(13, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit.update(range(at, at + size))
                ids.add(str(item_id))
    return hit, ids


def test_benchmark_passages_equal_a_plain_search(spark):
    items = [(i, passage(RANDOM.choice([1, 2, 5, 12, 13, 14, 30]))) for i in range(25)] + [(30, None), (31, " ..."), (2, "ab cd ab")]
    texts = [None, "", *(passage(RANDOM.randint(1, 40)) for _ in range(20))]
    texts += [f"{passage(9)} {RANDOM.choice(items[:25])[1]} {passage(9)}" for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = contamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        hit, ids = shared_with(words_of(texts[r.doc_id]), items)
        assert (r.n_words, r.n_hit, r.item_ids) == (len(words_of(texts[r.doc_id])), len(hit), sorted(ids))


def test_token_files_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain = Tokenizer.from_str(definition)
    texts = [None, "", " ", "a  b\n\n c", "don't <|endoftext|> stop", "ação 漢字 🙂", "x" * 5000, " ".join(passage(50) for _ in range(200)), *(passage(20) for _ in range(30))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = token_files.read_token_files(token_files.write_token_files(docs, token_files.token_folder(docs), definition, 2)).collect()
    start = 0
    for r in sorted(found, key=lambda r: r.doc_id):
        ids = np.array([*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(found) == len(texts)


def test_only_oversized_buckets_are_split(spark):
    rows = [(i, "x" * RANDOM.randint(0, 400 if i % 3 else 40)) for i in range(2000)]
    found = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), F.octet_length("text"), limit=9000)
    sizes = {r.shard: r.own for r in found.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("own")).collect()}
    assert sum(sizes.values()) == sum(len(t) for _, t in rows)
    for shard in sizes:
        assert sizes[shard] <= 9000
        assert sum(size for other, size in sizes.items() if other.startswith(shard[:-1])) > 9000


def triples(word):
    """Letter triples in order, each weighted by its spread."""
    found = Counter()
    codes = [ord(c) - 96 for c in word]
    for i in range(len(codes)):
        for k in range(i + 2, min(len(codes), i + toxicity.SPAN + 1)):
            for j in range(i + 1, k):
                found[(codes[i] * toxicity.LETTERS + codes[j]) * toxicity.LETTERS + codes[k]] += toxicity.DECAY ** (k - i - 2)
    return found


def test_kernel_counts_common_subsequences():
    words, landmarks = ["idiot", "idxiot", "it", "extraordinarily", "aaaa"], ["idiot", "ordinary", "aaa"]
    table = np.zeros((toxicity.LETTERS**3, len(landmarks)), np.float32)
    for column, landmark in enumerate(landmarks):
        for triple, weight in triples(landmark).items():
            table[triple, column] = weight
    expected = [[sum(w * triples(landmark)[t] for t, w in triples(word).items()) / max(1, len(word) / toxicity.LONG)
                 for landmark in landmarks] for word in words]
    assert toxicity.kernel(toxicity.of_words(words), table) == pytest.approx(np.array(expected), rel=1e-4)
