"""One-permutation MinHash with optimal densification (Shrivastava, ICML 2017) and LSH banding."""

import math

import numpy as np

from callplan.llm.hashing import chain, hash_words


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``width``
    words forms a single shingle, or none if it has no words.
    """
    words = text.lower().split()
    hashes = hash_words(words)
    if not words:
        return hashes
    n_shingles = max(1, len(words) - width + 1)
    shingles = hashes[:n_shingles]
    for shift in range(1, min(width, len(words))):
        shingles = chain(shingles, hashes[shift : shift + n_shingles])
    shingles = np.sort(shingles)
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def choose_bands(
    threshold: float, false_negative_rate: float, max_bins: int = 512
) -> tuple[int, int]:
    """Return ``(n_bands, band_size)`` for the largest bands that meet ``false_negative_rate`` at the threshold."""
    if threshold == 1:
        return 1, max_bins
    for band_size in range(32, 0, -1):
        n_bands = math.ceil(
            math.log(false_negative_rate) / math.log1p(-(threshold**band_size))
        )
        if n_bands * band_size <= max_bins:
            break
    return n_bands, band_size


class BandHasher:
    """Hashes a set to one LSH bucket per band. Sets with similarity s collide in a band with probability s ** band_size."""

    def __init__(self, n_bands: int, band_size: int, seed: int):
        rng = np.random.default_rng(seed)
        n_bins = n_bands * band_size
        self._bin_starts = np.arange(n_bins, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // n_bins
        )
        self._weights = rng.integers(
            2**63, size=(n_bands, band_size), dtype=np.uint64
        ) * np.uint64(2) + np.uint64(1)
        # Each bin probes itself first, then the other bins in an independent random order.
        probe_priorities = rng.random((n_bins, n_bins))
        np.fill_diagonal(probe_priorities, -1)
        self._probed_bin = np.argsort(probe_priorities, axis=0).astype(np.uint16)
        self._attempt = np.argsort(self._probed_bin, axis=0).astype(np.uint16)
        self._bins = np.arange(n_bins)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash per bin of sorted ``shingles``. Empty bins copy the first non-empty bin they probe."""
        bin_offsets = np.searchsorted(shingles, self._bin_starts)
        is_non_empty = np.append(bin_offsets[1:], len(shingles)) > bin_offsets
        source_bins = self._probed_bin[
            self._attempt[is_non_empty].min(axis=0), self._bins
        ]
        return shingles[bin_offsets[source_bins]]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return np.empty(0, np.int64)
        return (
            (self.signature(shingles).reshape(self._weights.shape) * self._weights)
            .sum(axis=1)
            .view(np.int64)
        )
