"""Array views of many texts at once: bytes, words and 64-bit word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
#: A random 64-bit number per byte; upper-case letters have those of lower case.
BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)[LOWER] * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def chunks(batch: pa.RecordBatch, text: str, limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with about ``limit`` bytes of text or one longer text, each with
    the texts' UTF-8 bytes and their offsets (one more than texts); null counts as empty."""
    column = pc.fill_null(batch.column(text), "").cast(pa.large_string())
    if not len(column):
        return
    ends = np.cumsum(pc.binary_length(column).to_numpy())
    start = 0
    while start < len(column):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        own = pa.concat_arrays([column.slice(start, stop - start)])
        offsets = np.frombuffer(own.buffers()[1], np.int64)[own.offset : own.offset + len(own) + 1]
        data = np.frombuffer(own.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        yield batch.slice(start, stop - start), data, offsets - offsets[0]
        start = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of blank-separated words, and the first word's index for each text
    and the end."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~BLANK[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


class Powers:
    """Powers of the hash base and of its inverse, as many as needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            cls.up, cls.down = (np.cumprod(np.array([1, *[b] * size], np.uint64), dtype=np.uint64) for b in (BASE, BASE_INVERSE))
        return cls.up[:n], cls.down


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of ``values``."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word in lower case (A-Z only).

    A polynomial of the bytes: one running sum gives the words' sums as differences, and a
    power of the base's inverse takes out their positions.
    """
    up, down = Powers.of(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * up, dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts])
