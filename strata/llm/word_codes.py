"""Numeric codes of words and of runs of words, for array code inside tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

FACTOR = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes over their whole range."""
    codes = (codes ^ (codes >> HALF)) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> HALF)) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> HALF)


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A code for each ``size`` consecutive codes; none if there are fewer.
    Built by doubling, so the cost grows with the logarithm of ``size``."""
    if len(codes) < size:
        return codes[:0]
    out, done, power, length, factor = None, 0, codes, 1, FACTOR
    while True:
        if size & length:
            tail = power[done : len(power)]
            out = power if out is None else out[: len(tail)] * factor + tail[: len(out)]
            done += length
        if done == size:
            return mixed(out[: len(codes) - size + 1])
        power = power[:-length] * factor + power[length:]
        factor, length = np.uint64(int(factor) ** 2 & 0xFFFFFFFFFFFFFFFF), 2 * length
