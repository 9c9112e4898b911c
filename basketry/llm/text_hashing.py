"""Vectorised hashing of words and shingles for batches of texts.

A batch of texts is one byte buffer. A word's hash is a polynomial over its
bytes modulo 2**64, so all words of a batch are hashed with a few array
operations instead of a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
ASCII_SPACES = b" \t\n\v\f\r"
_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def counters(n: int, start: int = 1) -> np.ndarray:
    """``n`` well-spread 64-bit integers, the same in every process."""
    return np.arange(start, start + n, dtype=np.uint64) * np.uint64(_STEP)


BYTE_CODES = mix(counters(256))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the polynomial's base, and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers[0][:n], _powers[1][:n]


def bounded_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                   max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of ``column``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class Words(NamedTuple):
    """Words of a batch: hashes and byte ranges; text i owns ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    buffer: np.ndarray


def word_table(separators: bytes = ASCII_SPACES) -> np.ndarray:
    """Which byte values belong to words when ``separators`` split them."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def hash_words(texts: list[bytes], in_word: np.ndarray) -> Words:
    """All words of ``texts``; every text ends a word, and byte 32 must be a separator."""
    buffer = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    edges = np.flatnonzero(np.diff(in_word[buffer].view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, ends, np.zeros(len(texts) + 1, np.int64), buffer)
    up, down = powers(len(buffer))
    codes = np.where(in_word, BYTE_CODES, np.uint64(0))
    sums = np.add.reduceat(codes[buffer] * up, starts)
    return Words(mix(sums * down[starts]), starts, ends, np.searchsorted(starts, begins), buffer)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of each run of five words of one text; a shorter text is one shingle.

    Repeated shingles stay; a text without words has none.
    """
    if not len(words):
        return words
    weights = counters(SHINGLE_WORDS) | np.uint64(1)
    width = min(SHINGLE_WORDS, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total += words[k:len(words) - width + 1 + k] * weights[k]
    return mix(total)
