"""Word shingles of whole texts as 64-bit hashes, computed over blocks of texts in NumPy.

A word is a run of bytes other than ASCII white space, with A-Z in lower case.
Every function here works on lists of UTF-8 byte strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def values(column: pa.Array, rows: int = 128) -> Iterator:
    """Values of an Arrow column as Python objects, a few rows at a time."""
    for start in range(0, len(column), rows):
        yield from column.slice(start, rows).to_pylist()


def blocks(texts: Iterable, size: int = BLOCK_BYTES) -> Iterator[list]:
    """Consecutive lists of texts of about ``size`` bytes; a longer text stands alone."""
    block, held = [], 0
    for text in texts:
        if block and held + len(text) > size:
            yield block
            block, held = [], 0
        block.append(text)
        held += len(text)
    if block:
        yield block


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in order, and where each text's words begin (one more entry than texts).

    The hash of a word is a polynomial of its bytes.  Prefix sums of the
    polynomial over the whole block give every word's value at once.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    edge = np.zeros(len(data) + 1, bool)
    edge[0] = True
    edge[ends] = True
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    stop = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    lower = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(data))
    return _mixed((sums[stop] - sums[start]) * inverse[start]), np.concatenate(([0], np.searchsorted(start, ends)))


def shingle_sets(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words none."""
    words, at = word_hashes(texts)
    rows = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rows = _mixed(rows * np.uint64(_BASE) + words[k:len(words) - width + 1 + k]) if len(rows) else rows
    sets = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= width:
            sets.append(np.unique(rows[a:b - width + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for k in range(a, b):
                whole = _mixed(whole * np.uint64(_BASE) + words[k:k + 1])
            sets.append(whole)
    return sets
