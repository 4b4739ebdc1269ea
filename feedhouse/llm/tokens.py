"""Words, hashes and windows of one text at a time, as numpy arrays.

These are the per-text building blocks of the operators that look for repeated passages.
A word is a run of bytes other than space and the control characters 9 to 13. Hashes are
polynomials over 64-bit integers, so the hash of every window of a text comes out of one
running sum; each is scrambled afterwards, which makes the low and high bits usable alone.
"""

from __future__ import annotations

import numpy as np

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """Hashes of any span of a sequence of 64-bit values, from one running sum."""

    def __init__(self, seed: int):
        self._base = seed * 2 + 1
        self._inverse = pow(self._base, -1, 1 << 64)
        self._powers = self._table(self._base, 1 << 12)
        self._inverses = self._table(self._inverse, 1 << 12)

    @staticmethod
    def _table(base: int, n: int) -> np.ndarray:
        factors = np.full(n, base, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Running sums of ``values``, one more than there are values."""
        while len(self._powers) <= len(values):
            n = 2 * len(self._powers)
            self._powers, self._inverses = self._table(self._base, n), self._table(self._inverse, n)
        out = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self._powers[:len(values)], out=out[1:])
        return out

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span ``[start, end)``."""
        return scramble((sums[ends] - sums[starts]) * self._inverses[starts] + ends.astype(np.uint64)
                        - starts.astype(np.uint64))

    def windows(self, values: np.ndarray, width: int) -> np.ndarray:
        """The hash of each run of ``width`` values (empty when there are fewer)."""
        n = len(values) - width + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        sums = self.sums(values)
        return scramble((sums[width:] - sums[:n]) * self._inverses[:n])


_BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BYTES = RollingHash(0x5851F42D4C957F2D)
WORDS = RollingHash(0x2545F4914F6CDD1D)
WORDS_AGAIN = RollingHash(0x369DEA0F31A53F85)


def byte_values(data: bytes) -> np.ndarray:
    """Each byte as a random-looking 64-bit value, ready for hashing."""
    return _BYTE_VALUES[np.frombuffer(data, dtype=np.uint8)]


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of ``data``."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SEPARATOR[np.frombuffer(data, dtype=np.uint8)]
    step = np.diff(inside)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each word."""
    return BYTES.spans(BYTES.sums(byte_values(data)), starts, ends)


def chosen_grams(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the position of its smallest one (the last such).

    The choice depends on nothing outside the run, so equal windows of text choose the
    same gram wherever they stand, and neighbouring windows mostly share one.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    # The low bits give way to the position, counted down so that a tie goes to the last.
    bits = np.uint64(max(1, int(len(hashes)).bit_length()))
    at = np.arange(len(hashes), dtype=np.uint64)
    keyed = ((hashes >> bits) << bits) | (at[::-1])
    span = 1
    while 2 * span <= width:
        keyed = np.minimum(keyed[:-span], keyed[span:])
        span *= 2
    if span < width:
        keyed = np.minimum(keyed[:n], keyed[width - span:width - span + n])
    return (len(hashes) - 1 - (keyed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))
