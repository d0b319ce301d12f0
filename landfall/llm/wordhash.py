"""Hashes of words and of word sequences, for whole texts at a time."""

from __future__ import annotations

import numpy as np

#: Bytes hashed at a time; longer texts are taken in parts that end with a word.
PART = 1 << 22

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_ODD = _rng.integers(1, 1 << 62, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power(which: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n`` of an odd number and of its inverse, modulo 2**64."""
    if which not in _powers or len(_powers[which][0]) <= n:
        base = int(_ODD[which])
        both = []
        for x in (base, pow(base, -1, 1 << 64)):
            p = np.full(max(n + 1, 1 << 16), x, np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        _powers[which] = both[0], both[1]
    return _powers[which]


def _spans(values: np.ndarray, start: np.ndarray, end: np.ndarray, which: int) -> np.ndarray:
    """A polynomial hash of ``values[start:end]`` for each span, the same wherever it lies."""
    up, down = _power(which, len(values))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)])))
    return _mixed((total[end] - total[start]) * down[start])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word. Words are what stands between ASCII white space."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    word = np.zeros(len(raw) + 2, np.int8)
    word[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    edge = np.diff(word)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    parts, at = [], 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + PART)))
        lo, hi = start[at], end[to - 1]
        parts.append(_spans(_BYTE[raw[lo:hi]], start[at:to] - lo, end[at:to] - lo, 0))
        at = to
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, size: int, which: int = 1) -> np.ndarray:
    """A hash of each run of ``size`` words; ``which`` (1 or 2) picks one of two functions."""
    start = np.arange(max(0, len(words) - size + 1))
    return _spans(words, start, start + size, which)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each run of ``size`` values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        width += step
    return values
