"""Conversation operators and token counts against brute-force results on made-up rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from newslens.llm import conversation_repair, prefix_trie, token_counts

RANDOM = random.Random(3)
TURNS = "conv_id long, turn long, role string, text string, path string, fault string"


def cheapest(symbols):
    """(cost, letters) of the cheapest repair, by trying the letters of each turn in all states."""
    best = {"": (0, "")}
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def put(into, state, option):
        into[state] = min(into.get(state, option), option)

    def with_insertions(states):
        out = dict(states)
        for _ in range(3):
            for state, (cost, letters) in list(out.items()):
                for role in set(follows[state]) - {"s"}:
                    put(out, role, (cost + 3, letters + "I"))
        return out

    for initial, fault in symbols:
        new = {}
        for state, (cost, letters) in with_insertions(best).items():
            put(new, state, (cost + 4, letters + "D"))
            if fault not in ("blank", "duplicate"):
                more = cost + 3 * (fault == "truncated")
                if initial and initial in follows[state]:
                    put(new, initial, (more, letters + "K"))
                for role in set(follows[state]) - {"s"}:
                    put(new, role, (more + 3, letters + "R"))
        best = new
    return min(option for state, option in with_insertions(best).items() if state in ("", "a"))


def test_repairs_are_the_cheapest():
    for n in (0, 1, 2, 3, 5, 8, 40, 300):
        for _ in range(60):
            likely = RANDOM.choice([["u", "a"], ["u"], ["s", "u", "a", ""]])
            symbols = [(RANDOM.choice(likely), RANDOM.choice([None] * 5 + ["blank", "duplicate", "truncated"])) for _ in range(n)]
            search = conversation_repair.RepairSearch()
            final = [e for symbol in symbols for e in search.add(*symbol)] + search.finish()
            assert "".join(final) == cheapest(symbols)[1]


def test_final_edits_leave_memory():
    search = conversation_repair.RepairSearch()
    open_turns = 0
    for i in range(2000):
        open_turns += 1 - len(search.add("ua"[i % 2], None))
        assert open_turns < 10


def test_repaired_turns(spark):
    # Made-up turns with missing and repeated values.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello"), (1, 1, "user", "Hello"), (1, None, None, None), (1, 4, "assistant", "Hi."),
            (2, 3, "assistant", "Yes!"), (None, 0, "user", "No id?"), (3, 0, "user", " \n")]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)
    edits = conversation_repair.repair_conversations(turns)
    found = {r.conv_id: r for r in conversation_repair.summarize_repairs(edits).collect()}
    figures = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.cost, r.audit) for c, r in found.items()}
    assert figures == {1: (2, 1, 1, 1, 11, "DKKDK"), 2: (0, 0, 0, 0, 3, "IK"), None: (0, 0, 0, 0, 3, "KI"), 3: (0, 1, 0, 0, 4, "D")}
    assert [(r.edit, r.role, r.text) for r in edits.where("conv_id = 2").collect()] == [("I", "user", ""), ("K", "assistant", "Yes!")]
    assert conversation_repair.summarize_repairs(conversation_repair.repair_conversations(turns.limit(0))).count() == 0


def test_prefix_tree(spark, monkeypatch):
    # Made-up turns; conversations 1 to 3 begin alike, 5 and 6 are equal, 7 has no turns.
    texts = {1: "ab", 2: "abc", 3: "abd", 4: "b", 5: "bcc", 6: "bcc", 7: ""}
    rows = [(c, i, "user", x * 3) for c, t in texts.items() for i, x in enumerate(t)] + [(7, None, None, None), (None, 1, "user", "x"), (8, 1, None, None)]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS).withColumnRenamed("turn", "position")
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "end_id")
    expected = {(1, 0, None, 8, 3, 4, 24, 7), (8, 1, 1, 1, 0, 1, 0, 8), (1, 1, 1, 3, 1, 2, 12, None), (1, 2, 1, 3, 2, 2, 6, 1), (2, 3, 1, 1, 0, 1, 0, 2),
                (3, 3, 1, 1, 0, 1, 0, 3), (4, 1, 1, 3, 1, 1, 12, 4), (5, 2, 4, 2, 1, 1, 6, None), (5, 3, 5, 2, 0, 1, 3, 5)}
    for shard_turns in (1000, 7, 3):
        monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
        sequences = prefix_trie.turn_sequences(turns)
        assert {tuple(r[c] for c in names) for r in prefix_trie.prefix_tree(sequences).collect()} == expected
    assert {tuple(r) for r in prefix_trie.sequence_members(sequences).collect()} == {(c, c) for c in (1, 2, 3, 4, 5, 7, 8)} | {(5, 6)}
    assert prefix_trie.prefix_tree(prefix_trie.turn_sequences(turns.limit(0))).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts(spark, name):
    words = ["one", "São", "naïve", "x<|endoftext|>y", "<s>", "世界", "á", "don't", "12", "--", "▁", "e\xa0f", "\U0001f600"]
    texts = [None, "", " ", "a  b", " a b ", "a \n b", "a\tb c", "<|endoftext|> a", "word " * 30000, "x" * 5000]
    texts += ["".join(RANDOM.choice(words) + RANDOM.choice([" ", " ", " ", "  ", "\n", " \n"]) for _ in range(RANDOM.randint(1, 60))) for _ in range(200)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        definition = file.read()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a b", 1)], "doc_id long, text string, n_tokens long")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, definition, name.rpartition(".")[2]).collect()}
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    else:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count = lambda t: len(model.encode(t))
    assert found == {i: (len((t or "").encode()), count(t or "")) for i, t in enumerate(texts)} | {None: (3, count("a b"))}
    assert token_counts.count_tokens(docs.where(F.lit(False)), definition, name.rpartition(".")[2]).count() == 0
