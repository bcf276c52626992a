"""Corpus operators against brute-force results on small made-up rows, odd ones included."""

import base64
import hashlib
import os
import pickle
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from newslens.llm import (
    attention, contamination, curriculum, nearest, quality, shards, similar_texts, text_scores, token_files, toxicity, web_archive, word_rates)
from newslens.llm.words import word_count
from newslens.storage import fresh_table_path

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdefghiklmnoprstu", k=RANDOM.randint(3, 8))) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


BASE = prose(120)
NEAR = BASE.replace(BASE.split()[60], "changed", 1)
#: Null, empty and blank texts, copies, a near copy, short texts, a long one and a repeated row.
TEXTS = [None, "", " \n\t ", BASE, BASE, NEAR, "one two", "One  two", prose(30), prose(20000), "São Paulo, não?\xa0x", "a \n \n b  ", prose(30)]
DOCS = [(i, t, None if i == 3 else f"s{i % 3}") for i, t in enumerate(TEXTS)] + [(12, TEXTS[12], "s0"), (None, "no id", "s1")]
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_linked(sets, threshold=75):
    """Smallest id that each set reaches by links, from all pairs."""
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


def test_similar_texts_match_all_pairs(spark, docs, no_docs):
    texts = [(i, prose(RANDOM.choice([3, 8, 20, 60]))) for i in range(60)]
    for i in range(60, 200):  # copies with a few words changed
        words = RANDOM.choice(texts)[1].split()
        for _ in range(RANDOM.randint(0, 3)):
            words[RANDOM.randrange(len(words))] = RANDOM.choice(VOCABULARY)
        texts.append((i, " ".join(words)))
    sets = {i: shingles(t) for i, t in texts}
    root = smallest_linked(sets)
    found = similar_texts.group_similar_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}
    odd = {r.doc_id: r.component_id for r in similar_texts.group_similar_texts(docs).collect()}
    assert (odd[0], odd[1], odd[2], odd[4], odd[5], odd[7]) == (0, 1, 2, 3, 3, 6)
    assert similar_texts.group_similar_texts(no_docs).count() == 0


def test_no_link_is_lost_in_a_large_group(spark):
    texts = []
    for i in range(500):  # copies of one text, some barely linked and some not at all
        words = BASE.split()
        for _ in range(RANDOM.randint(0, 7)):
            words[RANDOM.randrange(len(words))] = RANDOM.choice(VOCABULARY)
        texts.append((i, " ".join(words)))
    root = smallest_linked({i: shingles(t) for i, t in texts})
    found = similar_texts.group_similar_texts(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == root


def test_parity_bounds_what_sets_have_in_common():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 48, 3000).astype(np.uint64))
    for a, b in ((keys[:200], keys[20:230]), (keys[:1], keys[1:2]), (keys[:2000], keys[500:]), (keys[:90], keys[:90])):
        differing = sum(int(x).bit_count() for x in (similar_texts.parity(a) ^ similar_texts.parity(b)).view(np.uint64))
        assert len(np.intersect1d(a, b)) <= (len(a) + len(b) - differing) / 2


def test_benchmark_passages(spark, docs, no_docs):
    passage, short = " ".join(BASE.split()[10:40]), "One, two"
    items = spark.createDataFrame([(1, passage), (2, short), (3, None), (None, short), (2, short)], "item_id long, text string")
    rows = {r.doc_id: r for r in contamination.find_benchmark_passages(docs.withColumn("words", F.lit(1)), items).collect()}
    assert (rows[3].n_hit, rows[3].item_ids, rows[3].near_item_ids) == (30, ["1"], ["1"])
    assert (rows[7].n_words, rows[7].n_hit, rows[7].item_ids) == (2, 2, ["2"])
    assert (rows[0].n_words, rows[0].n_hit, rows[9].n_hit) == (0, 0, 0)
    assert contamination.find_benchmark_passages(docs, items.where("false")).agg(F.sum("n_hit")).first()[0] == 0
    assert contamination.find_benchmark_passages(no_docs, items).count() == 0


def test_inserted_words_leave_a_proximity_match(spark):
    words = " ".join(VOCABULARY[:13])
    changed = " ".join([*VOCABULARY[:6], "extra", *VOCABULARY[6:13]])
    found = contamination.find_benchmark_passages(spark.createDataFrame([(1, changed)], "doc_id long, text string"),
                                                  spark.createDataFrame([(5, words)], "item_id long, text string")).first()
    assert (found.n_hit, found.near_item_ids) == (0, ["5"])


def test_mix_comes_near_its_targets(spark, no_docs):
    rows = [(i, None if i % 7 == 0 else f"s{i % 7}", RANDOM.randint(0, 50)) for i in range(3000)]
    mixed = curriculum.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, target long"), F.col("target"))
    per_source = {}
    for r in mixed.select("doc.source", "mix.*").collect():
        assert r.taken <= 3 * r["size"] and list(r.times) == sorted(r.times) and all(0 <= t <= 1 for t in r.times)
        taken, _ = per_source.get(r.source, (0, 0))
        per_source[r.source] = (taken + r.taken, r.target)
    assert all(abs(taken - target) <= 50 for taken, target in per_source.values())
    assert sum(t for _, t in per_source.values()) == pytest.approx(sum(r[2] for r in rows))
    assert curriculum.training_sequence(mixed).columns == ["doc_id", "source", "target"]
    assert curriculum.mix_sources(no_docs, word_count(F.col("text"))).count() == 0


def test_shards_fit_and_keep_all_rows(spark, no_docs):
    rows = [(i if i > 300 else 7, "x" * RANDOM.randint(0, 99)) for i in range(3000)]
    found = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), F.octet_length("text"), limit=5000)
    sums = found.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("own"), F.first("shard_bytes").alias("stated")).collect()
    assert all(r.own == r.stated <= 5000 for r in sums) and len(sums) > 20
    assert found.count() == 3000
    assert shards.assign_shards(no_docs, F.octet_length("text")).count() == 0


def test_later_tasks_of_a_process_encode_only_new_words(tokenizer, monkeypatch):
    from newslens.llm import subwords

    learned, learn = [], subwords.SubwordEncoder.learn
    monkeypatch.setattr(subwords.SubwordEncoder, "learn", lambda self, words: learned.append(sorted(words)) or learn(self, words))
    subwords.shared_encoder.cache_clear()
    first, _ = subwords.shared_encoder(tokenizer).encode(["one two three"])
    second, _ = subwords.shared_encoder(tokenizer).encode(["one two four"])
    assert learned == [["three", "two"], ["four"]]
    plain = subwords.SubwordEncoder(tokenizer).tokenizer
    assert [first.tolist(), second.tolist()] == [plain.encode(t, add_special_tokens=False).ids for t in ("one two three", "one two four")]


def test_token_files_round_trip(spark, docs, no_docs, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    found = token_files.read_token_files(token_files.write_token_files(docs, token_files.token_folder(docs), tokenizer, 2)).collect()
    sizes = sorted(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in DOCS)
    assert sorted(r.n_tokens for r in found) == sizes
    ordered = sorted(found, key=lambda r: r.start)
    assert [r.doc_id for r in ordered] == [None, *sorted(d[0] for d in DOCS if d[0] is not None)]
    assert [r.start for r in ordered] == [sum(r.n_tokens for r in ordered[:i]) for i in range(len(ordered))]
    assert token_files.read_token_files(token_files.write_token_files(no_docs, token_files.token_folder(docs), tokenizer, 2)).count() == 0


def test_archives_return_every_payload(spark):
    pages = [(0, "u", None), (1, "u\r\nX: y", "é" * 30000), (2, None, "é" * 30000), (3, "u", ""), (4, "u", "a\r\n\r\nb"), (None, "u", "c")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in web_archive.read_archives(web_archive.write_archives(table, fresh_table_path(spark, "archives"), segment=1000)).collect()}
    for page_id, _, html in pages:
        body, row = (html or "").encode(), found[page_id]
        assert row.payload_bytes == len(body) and row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert row.record_type == "revisit" or row.payload == body
    assert (found[2].refers_to, found[3].refers_to, found[4].refers_to) == (1, 0, None)
    with pytest.raises(ValueError):
        web_archive.page_of({"warc-record-id": "x"}, [b"cut off"], 99)


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 12)]) for i in range(300)] + [(300, None), (301, [None] * 12), (302, [float("nan")] * 12), (303, [1.0])]
    found = nearest.top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 50 == 0, 5).collect()
    matrix = np.array([v for _, v in rows[:300]])
    expected = {(q, rank + 1, int(c), int(matrix[q] @ matrix[c])) for q in range(0, 300, 50)
                for rank, c in enumerate([c for c in np.lexsort((np.arange(300), -(matrix @ matrix[q]))) if c != q][:5])}
    assert {tuple(r) for r in found} == expected


# The insults and symbols below are made up for the tests.
def test_toxicity_tolerates_inserted_letters(spark):
    texts = [prose(12) + (f" {RANDOM.choice(['grumblefoot', 'snotwizard'])} " if i % 2 else " ") + prose(5) for i in range(400)]
    model = toxicity.train(texts, np.arange(400) % 2 == 1)
    rows = [(1, prose(20)), (2, "you grumblefoot"), (3, "you grumxblefoot"), (4, "snot-wizard"), (5, None), (6, "")]
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [found[i] >= 0.5 for i in range(1, 7)] == [False, True, True, True, False, False]


def test_sites_inform_quality(spark):
    rows = [(i, prose(40) if i % 4 else " ".join(w + "%%$" for w in prose(40).split()), "good" if i % 4 else "bad", None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string, section string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)], "doc_id long, quality int")
    found = quality.classify_quality(docs, labels, "site", "section").collect()
    assert len(found) == 600 and all((r.score > 0.5) == (r.doc_id % 4 > 0) for r in found)
    assert quality.classify_quality(docs, labels.where("false"), "site", "section").count() == 600


def test_attention_gradient_and_scores(spark, docs, tokenizer):
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 40, 600)
    place = np.minimum(np.arange(1 << 16), attention.KEPT - 1)
    pairs = np.zeros((attention.KEPT, attention.KEPT))
    np.add.at(pairs, (ids[:-1], ids[1:]), 1)
    tables = attention.fit_tables(np.bincount(ids, minlength=1 << 16), pairs, place)
    state = attention.first_state(tables)
    assert attention.learn(tables, state, ids, np.array([600]), attention.RATE, 400) == 38
    model = attention.with_state(tables, state)
    # Each token is scored once and later tokens don't matter: scores add up along a text.
    parts = [model.score(ids[:n], np.array([n]))[0] for n in (1, 17, 40)]
    assert 0 > parts[0] > parts[1] > parts[2]
    everything = sum(10 ** model.score(np.array([i]), np.array([1]))[0] for i in range(attention.KEPT - 1))
    rest = np.exp(model.other[attention.KEPT - 1 :].astype(float)).sum()
    assert everything <= 1.0001 and rest == pytest.approx(1, abs=1e-3)
    scored = text_scores.score_texts(docs, F.col("doc_id") == 8, tokenizer, 50256).collect()
    assert len(scored) == len(DOCS) and all(r.score < 0 and r.n_known <= r.n_tokens for r in scored)


def test_attention_learns_from_every_text(spark):
    # Each of the first 1500 ids occurs in one text only, so only that text can change its weights.
    rows = [(i, np.array([i if i < 1500 else 1500, 1501], "<u2").tobytes()) for i in range(4000)]
    encoded = spark.createDataFrame(rows, "row long, ids binary")
    before, after = (text_scores.train_model(texts).layer["embed"] for texts in (encoded.where("false"), encoded))
    assert (before != after).any(1).sum() >= 1501


def test_pairs_of_rare_ids_are_one_row(spark):
    place = np.minimum(np.arange(text_scores.IDS), attention.KEPT - 1)
    pairs = spark.range(5000).select((F.lit(3000) * text_scores.IDS + 3000 + F.col("id")).alias("pair"), F.lit(2).cast("long").alias("n"))
    more = spark.createDataFrame([(5 * text_scores.IDS + 7, 3)], pairs.schema)
    found = {tuple(r) for r in text_scores.count_places(pairs.union(more), place).collect()}
    assert found == {(attention.KEPT**2 - 1, 10000), (5 * attention.KEPT + 7, 3)}


def test_end_of_text_counts_among_rarer_tokens(spark, tokenizer, monkeypatch):
    docs = spark.createDataFrame([(1, "one one one two two", False)], "doc_id long, text string, held_out boolean")
    counts = word_rates.count_words(docs)
    monkeypatch.setattr(word_rates, "FREQUENT", 2)
    encoded = text_scores.encode_texts(docs, tokenizer, 50256, *word_rates.frequent_words(counts))
    found = word_rates.add_rare_words(encoded.drop("ids", "doc_id", "held_out"), counts).first()
    expected = 3 * np.log10(3.5) + 2 * np.log10(2.5) + np.log10(1.5) - 6 * np.log10(6 + 0.5 * 4)
    assert (found.n_tokens, found.n_known, found.base_score) == (6, 6, pytest.approx(expected))


def test_one_row_of_each_group_of_copies_stays(spark):
    other, again, no_id = prose(40), prose(40), prose(40)
    rows = [(2, BASE), (2, other), (1, NEAR), (3, again), (3, again), (None, no_id), (None, no_id), (4, no_id), (None, None), (None, None)]
    found = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(2, other), (1, NEAR), (3, again), (4, no_id), (None, None), (None, None)], key=str)


def test_search_ranks_each_row_of_a_repeated_id(spark):
    rows = [(1, [3.0, 0.0]), (1, [0.0, 3.0]), (2, [2.0, 1.0]), (3, [1.0, 2.0]), (4, [-1.0, -1.0])]
    found = nearest.top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") == 1, 3).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 6), (1, 1, 3, 6), (1, 2, 2, 3), (1, 2, 3, 3), (1, 3, 1, 0), (1, 3, 1, 0)]


@pytest.mark.parametrize("threshold", [66, 40])
def test_short_texts_are_linked_at_low_thresholds(spark, threshold):
    words = VOCABULARY[:14]
    spans = [(0, 5), (0, 6), (0, 7), (1, 7), (4, 10), (4, 11), (7, 13), (7, 14), (9, 14)]
    texts = [(i, " ".join(words[a:b])) for i, (a, b) in enumerate(spans)]
    root = smallest_linked({i: shingles(t) for i, t in texts}, threshold)
    found = similar_texts.group_similar_texts(spark.createDataFrame(texts, "doc_id long, text string"), threshold=threshold).collect()
    assert {r.doc_id: r.component_id for r in found} == root


def test_shared_model_needs_no_package(spark):
    counts = np.ones((attention.KEPT, attention.KEPT))
    model = attention.fit_tables(np.ones(5000), counts, np.minimum(np.arange(5000), attention.KEPT - 1))
    assert b"newslens" not in pickle.dumps(text_scores.shared_model(spark, model).value)
