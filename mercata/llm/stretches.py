"""Hashes of any stretch of a sequence, and sample positions chosen by content.

A sequence (bytes or words) is given as one 64-bit code per unit. Prefix sums
of ``code * BASE**index`` make the hash of any stretch one subtraction, so all
windows of a text are hashed in a few vectorised passes.

Sample positions follow the minimiser rule: of the grams inside each window
the one with the smallest hash is sampled. The choice depends on the window's
content alone, so equal windows anywhere in a corpus hold a sampled gram at the
same offset, and comparing samples finds every repeated window.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(11).integers(1 << 32, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW = np.uint64((1 << 24) - 1)
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base**0 … base**(n-1)`` modulo 2**64, kept for the next text."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Stretches:
    """Hashes of the stretches ``[lo, hi)`` of one sequence."""

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        self._sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(codes * _power(_BASE, self.n), out=self._sums[1:])

    def hash(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        return mix((self._sums[hi] - self._sums[lo]) * _power(_INVERSE, self.n + 1)[lo])

    def grams(self, length: int) -> np.ndarray:
        """Hashes of all stretches of ``length`` units, in order of their start."""
        if self.n < length:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:-length]) * _power(_INVERSE, self.n - length + 1))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of ``text``: runs without ASCII white space."""
    space = np.ones(len(text) + 2, np.int8)
    space[1:-1] = _IS_SPACE[np.frombuffer(text, np.uint8)]
    edge = np.diff(space)
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def word_codes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code for every word."""
    return Stretches(BYTE_CODES[np.frombuffer(text, np.uint8)]).hash(starts, ends)


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours, by doubling."""
    run, size = values, 1
    while size * 2 <= width:
        run, size = pick(run[:-size], run[size:]), size * 2
    n = len(values) - width + 1
    return pick(run[:n], run[width - size:width - size + n])


def _order(hashes: np.ndarray) -> np.ndarray:
    """What decides between grams: the upper 40 bits, leaving 24 bits free."""
    return hashes & ~_LOW


def sample(seq: Stretches, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the sampled grams: the smallest one of every window, ties included."""
    if seq.n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    width = window - gram + 1
    hashes = seq.grams(gram)
    order = _order(hashes)
    least = np.zeros(len(hashes) + width - 1, np.uint64)
    least[width - 1:len(hashes)] = _slide(order, width, np.minimum)
    at = np.flatnonzero(_slide(least, width, np.maximum) == order)
    return at, hashes[at]


def sample_of_window(seq: Stretches, window: int, gram: int) -> np.ndarray:
    """For every window start of a sequence of at least ``window`` units, the position of its smallest gram."""
    order = _order(seq.grams(gram))
    place = np.arange(len(order), dtype=np.uint64)
    least = _slide(order | (place & _LOW), window - gram + 1, np.minimum)
    start = place[:len(least)]
    return (start + ((least - start) & _LOW)).astype(np.int64)
