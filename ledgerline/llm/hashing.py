"""Vectorised 64-bit hashes of byte ranges and word shingles."""

from __future__ import annotations

import numpy as np

U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64) * U(2) + U(1)
_PLACE = np.random.default_rng(20250102).integers(1, 1 << 63, 64, dtype=np.uint64) * U(2) + U(1)
_powers = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> U(31))
    x = x * U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U(29))
    x = x * U(0x94D049BB133111EB)
    return x ^ (x >> U(32))


def _power(n: int, base: int) -> np.ndarray:
    held = _powers.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, 1 << 16), base, np.uint64)
        held[0] = 1
        held = np.multiply.accumulate(held)
        if n <= 1 << 22:
            _powers[base] = held
    return held[:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes; :func:`range_hash` reads any byte range from it."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(len(data), _BASE), out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    return mix((sums[stop] - sums[start]) * _power(len(sums), _INVERSE)[start] + (stop - start).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and how many each text has.

    Words are runs of bytes other than white space of ASCII; A-Z count as a-z.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    start = np.flatnonzero(inside & (~before | border[:-1]))
    stop = np.flatnonzero(inside & (~after | border[1:])) + 1
    hashes = range_hash(prefix_sums(LOWER[data]), start, stop)
    return hashes, np.diff(np.searchsorted(start, offsets))


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word runs of ``size``; a shorter text is one run, an empty one none."""
    word, counts = words(data, offsets)
    runs = np.zeros(max(len(word) - size + 1, 0), np.uint64)
    for k in range(size):
        runs += word[k : k + len(runs)] * _PLACE[k]
    runs = mix(runs)
    out, at = [], 0
    for n in counts.tolist():
        if n >= size:
            out.append(np.unique(runs[at : at + n - size + 1]))
        elif n:
            out.append(mix((word[at : at + n] * _PLACE[:n]).sum(keepdims=True) + U(n)))
        else:
            out.append(runs[:0])
        at += n
    return out
