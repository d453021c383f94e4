"""Sets of hashed word shingles of whole texts, computed on the bytes of Arrow string columns.

Words are what lies between ASCII white space, with A-Z lower-cased. A text's set holds one 64-bit hash for each
distinct run of ``size`` words; a shorter text is one run; a text without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_PLACE_CODES = np.random.default_rng(2).integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_PORTION = 1 << 18


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def unmixed(x: np.ndarray) -> np.ndarray:
    """What :func:`mixed` has made ``x`` of."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(pow(0xC4CEB9FE1A85EC53, -1, 2**64))
    x = (x ^ (x >> np.uint64(33))) * np.uint64(pow(0xFF51AFD7ED558CCD, -1, 2**64))
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of texts that lie side by side in ``data``, and where each text's words start."""
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    start = np.flatnonzero(~space & (edge[:-1] | np.r_[True, space[:-1]]))
    end = np.flatnonzero(~space & (edge[1:] | np.r_[space[1:], True])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * _powers(pow(_BASE, -1, 2**64), len(data))[start])
    return hashes, np.searchsorted(start, bounds)


def _portions(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _PORTION, side="right")) - 1)
        yield data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its word shingles; null counts as empty."""
    for data, bounds in _portions(texts):
        words, at = _word_hashes(data, bounds) if len(data) else (np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            n = min(size, b - a)
            if not n:
                yield words[:0]
                continue
            runs = np.full(b - a - n + 1, n, np.uint64)
            for k in range(n):
                runs += words[a + k : b - n + k + 1] * _PLACE_CODES[k]
            yield np.unique(mixed(runs))
