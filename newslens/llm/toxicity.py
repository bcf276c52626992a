"""Scores texts for toxicity with a support vector machine over a subsequence string kernel.

The kernel compares two words by the letter triples that they share in order, gaps allowed:
a triple spread over more letters counts less.  An insult with a letter put in, left out or
masked by punctuation still shares most of its triples with the plain form.

Labels belong to texts, not to words.  Training starts from the words that set toxic texts
apart, fits the machine on these witnesses and on words of clean texts, and lets the fitted
machine choose each toxic text's witness anew.  Nystrom landmarks keep the machine small;
as the kernel is an inner product over triples, the landmarks' weights add up to one table of
weights per triple, with which any word is scored exactly and without further kernel values.
A text is as toxic as its worst words; a logistic curve turns that into a probability.

Defined results: null and empty texts and texts without letters get the score of a text
without evidence; long texts are scored whole; repeated rows each get their score; without
labels of both kinds, nothing is known to be toxic and all texts count as clean; the input's columns are kept, apart from one
named like the added score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.hashing import BLANK, LOWER, chunks

#: Longest spread of a letter triple, and what each letter of spread costs.
SPAN = 5
DECAY = 0.6
#: Letters from which on a word's kernel values are averaged rather than summed.
LONG = 10
#: Labelled texts per class that are read for training, a bound on the trainer's memory.
MAX_LABELLED = 1000
LANDMARKS = 160
CLEAN_WORDS = 15_000
#: Clean words that come closest to toxic ones, added to training after each round.
HARD_WORDS = 3000
ROUNDS = 3
#: Different words that a word must follow in toxic texts to be an insult beyond doubt.
TELLING = 5
#: Masked forms of each common insult that are trained on: a letter put in or left out.
MASKED = 6
PENALTY = 1e-3
#: Letter codes: a-z, then bytes beyond ASCII folded into a few codes; 0 is no letter.
LETTERS = 40
CODES = np.where((LOWER >= 97) & (LOWER <= 122), LOWER - 96, np.where(LOWER >= 128, 27 + LOWER % 13, 0)).astype(np.int32)
SPREADS = [(a, b, np.float32(DECAY ** (b - 2))) for b in range(2, SPAN + 1) for a in range(1, b)]


@dataclass
class Letters:
    """The letters of many words in a row: codes, each letter's word and the words' starts."""

    codes: np.ndarray
    word: np.ndarray
    starts: np.ndarray

    def scale(self) -> np.ndarray:
        """Factors that keep long words (keys, addresses) from adding up many weak triples."""
        return (1 / np.maximum(1, np.diff(np.append(self.starts, len(self.codes))) / LONG)).astype(np.float32)

    def triples(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.float32]]:
        """(first letter's position, triple, weight) of all triples within words, by spread."""
        for a, b, weight in SPREADS:
            at = np.flatnonzero(self.word[b:] == self.word[:-b])
            yield at, (self.codes[at] * LETTERS + self.codes[at + a]) * LETTERS + self.codes[at + b], weight


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[Letters, np.ndarray]:
    """The letters of all words, other characters left out, and each word's text.

    Single letters that follow each other count as one word, spaced out.
    """
    blank = np.concatenate([[0], np.cumsum(BLANK[data], dtype=np.int64)])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    codes = CODES[data]
    at = np.flatnonzero(codes)
    word, text = blank[at] + text[at], text[at]
    new = np.concatenate([[True], word[1:] != word[:-1]])[: len(at)]
    starts = np.flatnonzero(new)
    single = np.diff(np.append(starts, len(at))) == 1
    same_text = text[starts[1:]] == text[starts[:-1]]
    new[starts[1:][single[1:] & single[:-1] & same_text]] = False
    starts = np.flatnonzero(new)
    return Letters(codes[at], np.cumsum(new), starts), text[starts]


def word_scores(words: Letters, table: np.ndarray) -> np.ndarray:
    """Each word's decision value without the bias."""
    by_letter = np.zeros(len(words.codes), np.float32)
    for at, triple, weight in words.triples():
        by_letter[at] += weight * table[triple]
    return np.add.reduceat(by_letter, words.starts) * words.scale() if len(words.starts) else by_letter


def of_words(words: list[str]) -> Letters:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return letters(data, np.array([0, len(data)]))[0]


def kernel(words: Letters, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of words and landmarks; landmarks: their triples' weights, one column each."""
    out = np.zeros((len(words.starts), landmarks.shape[1]), np.float32)
    for at, triple, weight in words.triples():
        for some in np.array_split(np.arange(len(at)), max(1, len(at) // 50_000)):
            if len(some):
                own = words.word[at[some]] - 1
                first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
                out[own[first]] += weight * np.add.reduceat(landmarks[triple[some]], first, axis=0)
    return out * words.scale()[:, None]


def fit_machine(features: np.ndarray, signs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights (the bias last) of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(np.float64)
    ridge = PENALTY * weights.sum() * np.diag(np.append(np.ones(features.shape[1]), 1e-6))
    w = np.zeros(x.shape[1])
    for _ in range(20):
        inside = signs * (x @ w) < 1
        own = x[inside] * weights[inside, None]
        new = np.linalg.solve(own.T @ x[inside] + ridge, own.T @ signs[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


@dataclass
class ToxicityModel:
    """Weights per letter triple, the bias, and the logistic curve's slope and middle."""

    table: np.ndarray
    bias: float
    slope: float = 4.0
    middle: float = 0.0

    def evidence(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each text's highest decision value; -1, a clean word's, without any above it."""
        words, text = letters(data, offsets)
        out = np.full(len(offsets) - 1, -1.0)
        np.maximum.at(out, text, word_scores(words, self.table) + self.bias)
        return out

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (evidence - self.middle), -30, 30)))


def masked(word: str, rng: np.random.Generator) -> str:
    """``word`` with a letter put in or, if it is long, perhaps left out."""
    at = int(rng.integers(1, len(word)))
    if len(word) > 5 and rng.random() < 0.3:
        return word[:at] + word[at + 1 :]
    return word[:at] + chr(97 + int(rng.integers(26))) + word[at:]


def train(texts: list[str], toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fits the machine on labelled texts; ``toxic`` marks the toxic ones."""
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(LETTERS**3, np.float32), -1.0)
    rng = np.random.default_rng(seed)
    known: dict[str, str] = {}  # one string for all occurrences of a word
    spoken = [[known.setdefault(w, w) for w in ("".join(filter(str.isalpha, w.lower())) for w in t.split()) if w] for t in texts]
    split = [sorted(set(words)) for words in spoken]
    # Copies repeat a word with its neighbour; an insult of its own standing follows many words.
    follows: dict[str, set[str]] = {}
    for words, label in zip(spoken, toxic):
        for before, w in zip(["", *words], words) if label else ():
            follows.setdefault(w, set()).add(before)
    in_clean = Counter(w for words, label in zip(split, toxic) if not label for w in words)
    per_class = np.array([(~toxic).sum(), toxic.sum()])
    odds = {w: np.log((len(b) + 0.1) / per_class[1]) - np.log((in_clean[w] + 0.1) / per_class[0]) for w, b in follows.items()}
    telling = {w for w, b in follows.items() if len(b) >= TELLING and odds[w] > 3}
    seen = {*follows, *in_clean}

    def witnesses_by(value: dict[str, float]) -> list[str]:
        """Per toxic text its telling words, or else the one of the highest value."""
        return [w for ws, t in zip(split, toxic) if t and ws for w in (telling.intersection(ws) or [max(ws, key=value.__getitem__)])]

    common = witnesses_by(odds)
    all_clean = sorted(in_clean)
    clean = sorted(seen - {*follows}) or all_clean
    all_letters = of_words(all_clean)
    clean = [clean[i] for i in rng.permutation(len(clean))[:CLEAN_WORDS]]
    for _ in range(ROUNDS):
        witnesses, counts = np.unique(common, return_counts=True)
        chosen = [*witnesses[np.argsort(-counts)][: LANDMARKS // 2], *clean[: LANDMARKS // 2]]
        marks = of_words([str(w) for w in chosen])
        landmarks = np.zeros((LETTERS**3, len(marks.starts)), np.float32)
        for at, triple, weight in marks.triples():
            np.add.at(landmarks, (triple, marks.word[at] - 1), weight)
        landmarks *= marks.scale()
        # Nystrom: features whose inner products are the kernel restricted to the landmarks' span.
        values, vectors = np.linalg.eigh(kernel(marks, landmarks).astype(np.float64))
        kept = values > 1e-4 * values.max()
        root = vectors[:, kept] / np.sqrt(values[kept])
        variants = [masked(str(w), rng) for w, n in zip(witnesses, counts) if n > 2 and len(w) > 3 for _ in range(MASKED)]
        insults = [*map(str, witnesses), *variants]
        examples = [*insults, *clean]
        signs = np.where(np.arange(len(examples)) < len(insults), 1.0, -1.0)
        # Plain forms count by how many texts they explain, all masked forms together as much as half of them.
        shares = np.concatenate([np.sqrt(counts) / np.sqrt(counts).sum(), np.full(len(variants), 0.5 / max(1, len(variants)))])
        weights = np.concatenate([0.3 * len(clean) * shares, np.ones(len(clean))])
        w = fit_machine(kernel(of_words(examples), landmarks) @ root, signs, weights)
        model = ToxicityModel((landmarks @ (root @ w[:-1])).astype(np.float32), float(w[-1]))
        close = np.argsort(-word_scores(all_letters, model.table))[:HARD_WORDS]
        clean = list(dict.fromkeys([*clean, *(all_clean[i] for i in close)]))
        every = sorted({x for ws, t in zip(split, toxic) if t for x in ws})
        value = dict(zip(every, word_scores(of_words(every), model.table)))
        common = witnesses_by(value)
    encoded = [t.encode() for t in texts]
    evidence = model.evidence(np.frombuffer(b"".join(encoded), np.uint8), np.concatenate([[0], np.cumsum([len(e) for e in encoded])]))
    # The curve's middle: the cut with the fewest errors, halfway between neighbours.
    order = np.argsort(evidence)
    errors = np.concatenate([[0], np.cumsum(np.where(toxic[order], 1, -1))])
    best = np.flatnonzero(errors == errors.min())
    bounds = np.concatenate([[evidence[order[0]] - 1], evidence[order], [evidence[order[-1]] + 1]])
    model.middle = float((bounds[best[0]] + bounds[best[-1] + 1]) / 2)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = MAX_LABELLED) -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``per_class`` rows per class, chosen by a hash of their ids."""
    chosen = [labels.where(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id")).limit(per_class) for kind in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").where("text is not null").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return [r["text"] for r in rows], np.array([r["toxic"] == 1 for r in rows], bool)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is toxic."""
    docs = docs.drop(score)
    schema = docs.select("*", F.lit(0.0).alias(score)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, text):
                found = model.probability(model.evidence(data, offsets))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], [*part.schema.names, score])

    return docs.mapInArrow(run, schema)
