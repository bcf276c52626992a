"""Subword ids of many texts with a public tokenizer file, remembering words seen before."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Words remembered before the memory starts anew.
MAX_WORDS = 600_000
#: What stands for a space in sentencepiece vocabularies, and counts as one in texts.
SPACE = "▁"
#: A space next to white space, and one alone between other characters.
BEFORE_BLANK, AFTER_BLANK = re.compile(rf" [\s{SPACE}]"), re.compile(rf"[\s{SPACE}] ")
SAFE_CUT = re.compile(rf"(?<=[^\s{SPACE}]) (?=[^\s{SPACE}])")
#: Words encoded as one text; more make the tokenizer slower, fewer cost more calls.
WORDS_AT_ONCE = 50


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` over all pairs."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def joined(ids: list[list[int]]) -> np.ndarray:
    return np.array(list(chain.from_iterable(ids)), np.uint32)


def cut(text: str) -> list[str]:
    """``text`` without the spaces at which it can be cut: single ones between other characters."""
    odd = text[:1] == " " or text[-1:] == " " or BEFORE_BLANK.search(text) or AFTER_BLANK.search(text)
    return SAFE_CUT.split(text) if odd else text.split(" ")


class WordEncoder:
    """Byte-level BPE ids of words as they are after a space.

    Words are joined to texts, which takes less than half the time of encoding each alone, and
    the ids dealt back by the bytes that they stand for.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        added = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
        vocabulary = tokenizer.get_vocab()
        self.bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, i in vocabulary.items():
            self.bytes[i] = len(added[i].encode()) if i in added else len(token)  # one character per byte

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids per word)."""
        # White space at a word's end would run into the next space: such a word ends its text.
        cuts = sorted({*range(0, len(words), WORDS_AT_ONCE), *(i + 1 for i, w in enumerate(words[:-1]) if not w or w[-1].isspace())})
        texts = [" " + " ".join(words[a:b]) for a, b in zip(cuts, [*cuts[1:], len(words)])]
        ids = joined([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        return ids, np.diff(np.searchsorted(np.cumsum(self.bytes[ids]), ends, "right"), prepend=0)


class SubwordEncoder:
    """Byte-level BPE ids, equal to the tokenizer's for every text.

    The tokenizer splits texts before single spaces, so the words between these are encoded
    once and their ids looked up from then on.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.words = WordEncoder(self.tokenizer)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids per text), as the tokenizer gives them."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return joined(found), lengths

    def learn(self, words: list[str]) -> None:
        ids, lengths = self.words.encode(words)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths, self.ids = np.concatenate([self.lengths, lengths]), np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and their number per text."""
        if len(self.known) > MAX_WORDS:
            self.forget()
        heads, words, counts = [], [], []
        for text in texts:
            head, *rest = cut(text)
            heads.append(head)
            words += rest
            counts.append(len(rest))
        if new := set(words).difference(self.known):
            self.learn(list(new))
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        head_ids, head_lengths = self.encoded(heads)
        # A text is its head followed by its words: put the heads between the words' entries.
        counts = np.asarray(counts, np.int64)
        first = np.cumsum(counts + 1) - counts - 1
        is_head = np.zeros(len(words) + len(texts), bool)
        is_head[first] = True
        starts, lengths = np.empty(len(is_head), np.int64), np.empty(len(is_head), np.int64)
        starts[~is_head], lengths[~is_head] = self.starts[at], self.lengths[at]
        starts[is_head], lengths[is_head] = len(self.ids) + np.cumsum(head_lengths) - head_lengths, head_lengths
        ids = np.concatenate([self.ids, head_ids])[ranges(starts, lengths)]
        return ids, np.add.reduceat(lengths, first) if len(texts) else head_lengths


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> SubwordEncoder:
    """The encoder of this process: tasks that follow each other in it know the words of earlier ones."""
    return SubwordEncoder(definition)
