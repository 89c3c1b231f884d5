"""Hashes of word shingles for a whole Arrow batch of texts at a time.

Words are runs of bytes other than blank, tab and line breaks, with A-Z lower-cased. A
shingle is ``width`` words in a row; a text with fewer words is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
#: Texts are hashed in pieces of about this many bytes, which bounds memory.
PIECE_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value for each byte; A-Z share those of a-z.
BYTE = mix(np.arange(1, 257, dtype=np.uint64) * STEP)
BYTE[65:91] = BYTE[97:123]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (and the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[at[0]:at[-1]], at - at[0]


@lru_cache(maxsize=4)
def _first_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return _first_powers(int(base), 1 << max(19, n.bit_length()))[:n]


def _hash_piece(data: np.ndarray, at: np.ndarray, width: int) -> Iterator[np.ndarray]:
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = at[:-1][at[:-1] < at[1:]]
    first[starts] = inside[starts]
    begin = np.flatnonzero(first)
    if len(begin):
        value = np.where(inside, BYTE[data] * _powers(STEP, len(data)), np.uint64(0))
        words = mix(np.add.reduceat(value, begin) * _powers(BACK, len(data))[begin])
    else:
        words = np.zeros(0, np.uint64)
    edge = np.searchsorted(begin, at)
    whole = words[:max(0, len(words) - width + 1)].copy()
    for k in range(1, width):
        whole = mix(whole) + words[k:len(whole) + k]
    whole = mix(whole)
    for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
        if b - a >= width:
            yield np.unique(whole[a:b - width + 1])
        elif b > a:
            h = words[a:a + 1]
            for k in range(a + 1, b):
                h = mix(h) + words[k:k + 1]
            yield mix(h ^ np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles (none for a text without words)."""
    data, at = text_bytes(texts)
    i, n = 0, len(at) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + PIECE_BYTES, "right")) - 1)
        yield from _hash_piece(data[at[i]:at[j]], at[i:j + 1] - at[i], width)
        i = j
