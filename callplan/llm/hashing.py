"""Vectorised hashing of word and byte n-grams."""

from collections.abc import Callable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The odd 64-bit integer closest to 2**64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Sized so that a batch fits in the CPU cache.
HASH_BATCH_SIZE = 2**15


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit values into element-wise hashes. The result depends on argument order."""
    mixed = first * MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    return mixed


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable, current_width: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``width`` positions by doubling. Each input value spans ``current_width``."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_ngrams(content: bytes, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` bytes. ``content`` must be at least ``length`` bytes long."""
    word_size = 8 if length >= 8 else 1
    words = np.ndarray(
        len(content) - word_size + 1, f"<u{word_size}", content, strides=(1,)
    )
    hashes = np.empty(len(content) - length + 1, np.uint64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        batch = words[start : start + HASH_BATCH_SIZE + length - word_size].astype(
            np.uint64
        )
        np.multiply(
            reduce_sliding_windows(batch, length, chain, word_size),
            MULTIPLIER,
            out=hashes[start : start + HASH_BATCH_SIZE],
        )
    return hashes
