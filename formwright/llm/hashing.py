"""Vectorized 64-bit hashes of byte strings, words and word shingles.  Arithmetic wraps at 2**64."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PrefixHash:
    """Hashes of substrings from one running sum, so that each costs the same at any length."""

    def __init__(self):
        self._up = self._down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        n = 1 << n.bit_length()
        for name, base in (("_up", _BASE), ("_down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            setattr(self, name, np.multiply.accumulate(steps))

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self._up):
            self._powers(len(data))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self._up[:len(data)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to its end."""
        return mix((sums[ends] - sums[starts]) * self._down[starts])

    def windows(self, sums: np.ndarray, width: int) -> np.ndarray:
        """Hash of every substring of ``width`` bytes, by its start."""
        return mix((sums[width:] - sums[:-width]) * self._down[:len(sums) - width])

    def words(self, data: np.ndarray) -> np.ndarray:
        """Hash of each word between white space."""
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _IS_WORD[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return self.between(self.sums(data), edges[::2], edges[1::2])


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run, an empty one none."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k:len(words) - width + 1 + k]
    return np.unique(mix(total))


def min_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values of a non-empty set, as unsigned 32-bit numbers."""
    factors, shifts = _MIN_HASH[:n, :1], _MIN_HASH[:n, 1:]
    best = np.full(n, 0xFFFFFFFFFFFFFFFF, np.uint64)
    for at in range(0, len(values), 512):
        np.minimum(best, (factors * values[at:at + 512] + shifts).min(axis=1), out=best)
    return (best >> np.uint64(32)).astype(np.uint32)


_MIN_HASH = np.random.default_rng(21).integers(1, 1 << 63, (512, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
