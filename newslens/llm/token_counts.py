"""Counts the tokens of whole texts without keeping the tokens.

Texts are cut where a tokenizer cuts them anyway, before a single space between two
characters that aren't white space.  Equal pieces of a batch are encoded once, in batches of
about as many bytes each, so one very long text neither fills a tokenizer's memory nor
holds up the others.  Only lengths leave the encoder.

Defined results: null and empty texts have no bytes and no tokens; rows with equal or null ids
each get a result of their own; other columns are dropped; an empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.hashing import chunks
from newslens.llm.subwords import SPACE, WordEncoder, cut

#: Characters that an encoder gets at once, unless a single piece is longer.
ENCODE_SIZE = 1 << 18
#: Pieces whose lengths a task remembers before it starts anew.
MAX_PIECES = 500_000

#: Numbers of tokens of texts, and of pieces that follow a space.
Counter = Callable[[list[str]], Iterable[int]]


def byte_pair_counters(definition: bytes) -> tuple[Counter, Counter | None]:
    """Counters for a definition of the tokenizers library; none for pieces if it can't be cut."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Cutting is safe where the tokenizer itself splits before single spaces and changes no text.
    probe = [p for p, _ in tokenizer.pre_tokenizer.pre_tokenize_str("ab cd")] if tokenizer.pre_tokenizer else []
    added = tokenizer.get_added_tokens_decoder().values()
    safe = tokenizer.normalizer is None and probe == ["ab", "Ġcd"] and not any(" " in t.content or t.lstrip or t.rstrip for t in added)
    whole = lambda texts: map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    words = WordEncoder(tokenizer) if safe else None
    return whole, (lambda pieces: words.encode(pieces)[1].tolist()) if words else None


def sentence_piece_counters(definition: bytes) -> tuple[Counter, Counter | None]:
    """Counters for a model of the sentencepiece library; none for pieces if it can't be cut."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=definition)
    count = lambda texts: map(len, model.encode(texts, num_threads=1))
    # A piece of the vocabulary that goes on after a space would span a cut; without the space
    # that the model puts before each text, a cut would lose one.
    spans = any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in range(model.get_piece_size()))
    safe = not spans and model.encode("a b", out_type=str) == model.encode("a", out_type=str) + model.encode("b", out_type=str)
    return count, count if safe else None


def balanced(pieces: list[str], limit: int = ENCODE_SIZE) -> Iterator[list[str]]:
    """``pieces`` in runs of about ``limit`` characters, shortest first."""
    pieces = sorted(pieces, key=len)
    ends = np.cumsum([len(p) for p in pieces])
    start = 0
    while start < len(pieces):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield pieces[start:stop]
        start = stop


def count_tokens(docs: DataFrame, tokenizer: bytes, kind: str = "json", key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row.

    ``tokenizer`` is the content of a tokenizer file, so executors need no copy of it, and
    ``kind`` its extension: ``json`` (tokenizers) or ``model`` (sentencepiece).  No begin, end or
    other special tokens are added; special strings inside texts count as the library takes them.
    """
    load = {"json": byte_pair_counters, "model": sentence_piece_counters}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, following = load(tokenizer)
        lengths: dict[str, int] = {}
        for batch in batches:
            for part, _, offsets in chunks(batch, "text"):
                texts = [cut(t or "") if following else [t or ""] for t in part.column("text").to_pylist()]
                if len(lengths) > MAX_PIECES:
                    lengths = {}
                for some in balanced(list({p for pieces in texts for p in pieces[1:]}.difference(lengths))):
                    lengths.update(zip(some, following(some)))
                starts = dict(pair for some in balanced(list({pieces[0] for pieces in texts})) for pair in zip(some, whole(some)))
                totals = [starts[pieces[0]] + sum(map(lengths.__getitem__, pieces[1:])) for pieces in texts]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(totals, pa.int64())],
                                                 ["doc_id", "n_bytes", "n_tokens"])

    slim = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    id_type = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long")
