"""Vectorised words and hashes for Arrow batches of texts.

Texts are handled as the UTF-8 bytes of a whole block at once, so that the cost for each word is a few
array operations instead of a Python call. Blocks bound the memory that this takes.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Lower-case byte of every byte that belongs to a word, 0 for separators.
WORD_BYTES = np.zeros(256, np.uint8)
for _c in (string.ascii_lowercase + string.digits).encode():
    WORD_BYTES[_c] = _c
WORD_BYTES[ord("A") : ord("Z") + 1] = WORD_BYTES[ord("a") : ord("z") + 1]
WORD_BYTES[128:] = np.arange(128, 256)

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _powers[base]
    if len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about a megabyte: first row, bytes, and where each text begins and ends.

    Null texts are empty. A text longer than a block forms one by itself.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes, begin and end of every word, and the first word of every text."""
    low = WORD_BYTES[data]
    inside = np.zeros(len(low) + 1, bool)
    inside[:-1] = low != 0
    edge = np.zeros(len(low) + 1, bool)
    edge[offsets] = True
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    begin = np.flatnonzero(inside & (~before | edge))
    end = np.flatnonzero(before & (~inside | edge))
    return low, begin, end, np.searchsorted(begin, offsets)


def span_hashes(low: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span."""
    sums = np.zeros(len(low) + 1, np.uint64)
    np.cumsum(low * powers(_BASE, len(low)), out=sums[1:])
    return mix((sums[end] - sums[begin]) * powers(_INVERSE, len(low) + 1)[begin] + (end - begin).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and the first word of every text."""
    low, begin, end, first = word_spans(data, offsets)
    return span_hashes(low, begin, end), first
