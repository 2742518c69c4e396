"""Hashes of the words of whole texts, a batch at a time in numpy.

A word is a run of characters other than space and the control characters 9 to 13.
"""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(11)
_LETTERS = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit of the result depends on every bit given."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: list[str], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, one text after the other, and where each text's words begin (and the last end).

    ``lower`` takes A to Z as a to z.
    """
    global _powers
    encoded = [text.encode("utf-8", "replace") for text in texts]
    raw = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)
    if len(raw) > _powers.shape[1]:
        size = 1 << len(raw).bit_length()
        _powers = np.stack([np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, _INVERSE)])
    gap = _GAP[raw]
    starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    sums = np.cumsum(_LETTERS[_LOWER[raw] if lower else raw] * _powers[0, : len(raw)])
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * _powers[1, starts])
    text_starts = np.cumsum([1] + [len(e) + 1 for e in encoded])
    return hashes, np.searchsorted(starts, text_starts)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every ``n`` consecutive words (across texts as well: the caller leaves those out)."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)
