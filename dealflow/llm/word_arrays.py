"""Words of whole Arrow text columns as arrays of 64-bit hashes.

A column's UTF-8 buffer is hashed in one pass: every byte gets a random
64-bit value, a word's hash is the polynomial of its bytes, read off prefix
sums, then scrambled.  No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
SPACE = b"\t\n\x0b\x0c\r "


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(fold_case: bool = False, separators: bytes = SPACE) -> np.ndarray:
    """A value per byte: 0 for separators; A-Z like a-z when ``fold_case``."""
    values = scramble(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its ``len + 1`` offsets into them; nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def even_slices(batch: pa.RecordBatch, column: str, limit: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``limit`` bytes of text (one row at least), so memory stays level."""
    ends = buffers(batch.column(column))[1]
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words of each text."""
    data, offsets = buffers(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    value = values[data]
    inside = np.concatenate(([False], value != 0, [False]))
    cut = np.zeros(len(data) + 1, bool)  # a text ends where the next begins
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value * np.multiply.accumulate(powers))))
    powers[1:] = _BASE_INVERSE
    hashes = (sums[ends] - sums[starts]) * np.multiply.accumulate(powers)[starts]
    return scramble(hashes + (ends - starts).astype(np.uint64)), np.diff(np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, size: int, positions: range | tuple | None = None) -> np.ndarray:
    """A hash for each run of ``size`` words, over the chosen ``positions`` of it (all by default)."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for p in positions or range(size):
        out = out * _BASE + hashes[p:p + n]
    return scramble(out)
