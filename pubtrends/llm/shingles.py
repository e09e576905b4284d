"""Hashed words and word shingles of many texts at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(2027)
#: A random odd number for each byte; bytes that separate words count nothing.
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[_SPACES] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes of text that are hashed together; a longer text is taken alone.
SLICE_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes of some texts at a time, in order, and the bounds of each text in them; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def word_hashes(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased), the byte each begins at, and the bounds of each text's words."""
    text = ~_SPACES[data]
    first = text.copy()
    first[1:] &= ~text[:-1]
    inner = edges[(edges > 0) & (edges < len(data))]
    first[inner] = text[inner]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, edges)
    if not len(starts):
        return np.empty(0, np.uint64), starts, bounds
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE, np.uint64))
    return mixed(np.add.reduceat(_BYTE[_LOWER[data]] * powers[place], starts)), starts, bounds


def shingles(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all shingles of ``size`` words, for some texts at a time.

    Yields the hashes and the bounds of each text's share, in order.  A text
    with fewer words has its whole sequence as one shingle; one without words
    has none.  A hash occurs as often as its shingle.
    """
    for data, edges in slices(texts):
        words, _, bounds = word_hashes(data, edges)
        counts = np.diff(bounds)
        end = np.repeat(bounds[1:], counts)
        index = np.arange(len(words))
        sums = np.zeros(len(words), np.uint64)
        for k in range(size):
            there = index + k < end
            sums[there] += words[index[there] + k] * _PLACE[k]
        begins = (index + size <= end) | (index == np.repeat(bounds[:-1], counts))
        yield mixed(sums[begins]), np.append(0, np.cumsum(begins))[bounds]
