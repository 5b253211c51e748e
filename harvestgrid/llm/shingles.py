"""Word and shingle hashes of a batch of texts, computed over its UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
#: Bytes of text hashed at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

_RNG = np.random.default_rng(11)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {b: _powers(b, SLICE_BYTES) for b in (_BASE, _INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    return _POWERS[base][:n] if n <= SLICE_BYTES else _powers(base, n)


def text_slices(texts: pa.Array, rows: int = SLICE_ROWS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of slices of a string column, at most ``rows`` in each; null as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + rows, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a slice, and where each row's words begin."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a row's end also ends its last word
    edge[offsets] = True
    before = np.concatenate(([False], word[:-1])) & ~edge[:-1]
    after = np.concatenate((word[1:], [False])) & ~edge[1:]
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its five-word shingles. A
    text with fewer words is one shingle, one without words has none."""
    for _, data, offsets in text_slices(texts):
        words, begins = word_hashes(data, offsets)
        n = max(len(words) - SHINGLE + 1, 0)
        runs = np.zeros(n, np.uint64)
        for k, place in enumerate(_PLACES):
            runs += words[k:k + n] * np.uint64(place)
        runs = mix(runs)
        for a, b in zip(begins[:-1], begins[1:]):
            if b - a >= SHINGLE:
                yield np.unique(runs[a:b - SHINGLE + 1])
            elif b > a:
                places = np.array(_PLACES[:b - a], np.uint64)
                yield mix((words[a:b] * places).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)
