"""Hashes of words, of windows of words, and MinHash values, as NumPy arrays."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word; bytes split at the white space that separates words."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, by start."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    return mixed(total)


def multipliers(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1)


def minhash(grams: np.ndarray, by: np.ndarray) -> np.ndarray:
    """The least product with each multiplier, modulo 2**64."""
    low = np.full(len(by), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 4096):
        np.minimum(low, (grams[at:at + 4096, None] * by).min(axis=0), out=low)
    return low
