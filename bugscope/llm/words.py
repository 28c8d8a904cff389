"""Words of many texts at once, found and hashed by array operations.

Words are runs of characters other than blanks (space, tab to carriage return)
after A-Z are put in lower case.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BYTE = np.arange(256, dtype=np.uint64)
_LOWER = _BYTE + np.where((_BYTE >= 65) & (_BYTE <= 90), 32, 0).astype(np.uint64) + np.uint64(1)
_BLANK = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be undone modulo 2^64
#: Bytes that are hashed together, unless a single word is longer.
PART_BYTES = 1 << 20
_powers = np.ones((2, 1), dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(length: int) -> np.ndarray:
    """Powers of the base and of its inverse, up to the longest input so far."""
    global _powers
    if _powers.shape[1] < length:
        steps = np.ones((2, length), dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


class Words(NamedTuple):
    """Hashes of all words in order, and per text the place of its first word and their number."""

    hashes: np.ndarray
    first: np.ndarray
    counts: np.ndarray


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins (one more place at the end)."""
    if not len(texts):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def hashed_words(texts: pa.Array) -> Words:
    """64-bit hashes of all words of a string array; null texts have none."""
    data, edges = joined_bytes(texts)
    places, hashes, start = [], [], 0
    while start < len(data):
        stop = min(start + PART_BYTES, len(data))
        while stop < len(data) and not (cuts := np.flatnonzero(_BLANK[data[start:stop]])).size:
            stop = min(stop + PART_BYTES, len(data))  # one very long word
        if stop < len(data):
            stop = start + int(cuts[-1]) + 1
        inner = edges[np.searchsorted(edges, start) : np.searchsorted(edges, stop)]
        begins, found = _hashed_part(data[start:stop], np.unique(inner) - start)
        places.append(begins + start)
        hashes.append(found)
        start = stop
    begins = np.concatenate([np.empty(0, dtype=np.int64), *places])
    first = np.searchsorted(begins, edges)
    return Words(np.concatenate([np.empty(0, dtype=np.uint64), *hashes]), first[:-1], np.diff(first))


def _hashed_part(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins, and its hash; a word also ends where a text begins."""
    blank = np.append(_BLANK[data], True)
    begins = ~blank[:-1]
    begins[1:] &= blank[:-2]
    begins[breaks] = ~blank[breaks]
    ends = ~blank[:-1] & blank[1:]
    before = breaks[breaks > 0] - 1
    ends[before] = ~blank[before]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, undo = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * power[: len(data)], out=sums[1:])
    return begins, mixed((sums[ends] - sums[begins]) * undo[begins])
