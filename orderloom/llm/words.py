"""Words of a text as bytes, and hashes of runs of consecutive words.

A word is a run of ASCII letters (lower-cased), ASCII digits and characters
beyond ASCII; everything else separates words.
"""

from __future__ import annotations

import numpy as np


def _word_bytes() -> bytes:
    table = bytearray(b" " * 256)
    for byte in range(256):
        if chr(byte).isascii() and chr(byte).isalnum():
            table[byte] = ord(chr(byte).lower())
        elif byte >= 0x80:
            table[byte] = byte
    return bytes(table)


_TABLE = _word_bytes()
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_RUN_BASE = 0xD6E8FEB86659FD93


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in order; none for null."""
    return text.encode().translate(_TABLE).split() if text else []


class _Powers:
    """Powers of a base modulo 2^64, extended to the longest text seen so far."""

    def __init__(self, base: int) -> None:
        self.base = np.uint64(base)
        self.values = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, 2 * len(self.values)), self.base)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_up, _down = _Powers(_BASE), _Powers(_INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply-and-shift finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of every run of `size` consecutive words.

    A text with fewer words, but not none, has one run: all its words. Words
    are hashed from prefix sums over the whole text, without a Python loop.
    """
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" " + text.encode().translate(_TABLE) + b" ", np.uint8)
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _up.upto(len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _down.upto(len(data))[starts])
    size = min(size, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_RUN_BASE) + hashes[k : k + len(runs)]
    return np.unique(mix(runs))
