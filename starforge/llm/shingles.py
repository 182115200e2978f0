"""Word and shingle hashes of a text, computed with NumPy over its UTF-8 bytes.

A word is a run of ASCII letters and digits and of non-ASCII characters, with
case ignored. These helpers run inside Spark's Python tasks, one text at a time.
"""

from __future__ import annotations

import numpy as np

WORDS_PER_SHINGLE = 5

_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256))
_BYTE_BASE = 0x100000001B3
_WORD_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that their order looks random (the splitmix64 finalizer)."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


class _Powers:
    """Powers of a base and of its inverse modulo 2^64, extended as longer texts come."""

    def __init__(self, base: int):
        self._bases = np.uint64(base), np.uint64(pow(base, -1, 2**64))
        self._tables = [np.ones(1, dtype=np.uint64)] * 2

    def upto(self, n: int) -> list[np.ndarray]:
        if n > self._tables[0].size:
            size = max(2 * n, 1 << 16)
            self._tables = []
            for base in self._bases:
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                self._tables.append(np.multiply.accumulate(factors))
        return self._tables


_POWERS = _Powers(_BYTE_BASE)


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in text order; empty for null and for text without words."""
    data = np.frombuffer(
        (text or "").lower().encode("utf-8", "replace").translate(_WORD_BYTES), dtype=np.uint8
    )
    edges = np.flatnonzero(np.diff(data != 0, prepend=False))
    starts = edges[::2]  # every second change enters a word
    if not starts.size:
        return np.empty(0, dtype=np.uint64)
    powers, inverses = _POWERS.upto(data.size)
    # each word's polynomial, moved to position 0 so that it doesn't depend on where the word stands
    return mix(np.add.reduceat(data * powers[: data.size], starts) * inverses[starts])


def shingle_hashes(words: np.ndarray, size: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text with words is one shingle."""
    if not words.size:
        return words
    size = min(size, words.size)
    n = words.size - size + 1
    total = words[:n].copy()
    for k in range(1, size):
        total *= _WORD_BASE
        total += words[k : k + n]
    return mix(total)
