"""Prefilter texts for n-gram overlap with benchmark items, using far less memory than a suffix automaton."""

from array import array
from collections.abc import Iterable, Sequence

import numpy as np

from callplan.llm.hashing import chain, reduce_sliding_windows, hash_words
from callplan.llm.suffix_automaton import BenchmarkItem


class WindowPrefilter:
    """A sorted index of 64-bit hashes of the benchmark items' windows. Words must be ``bytes``."""

    def __init__(self, items: Iterable[BenchmarkItem]):
        self._widths, window_hashes = set(), array("Q")
        for item in items:
            self._widths.add(item.window)
            window_hashes.frombytes(
                reduce_sliding_windows(
                    hash_words(item.words), item.window, chain
                ).tobytes()
            )
        self._windows = np.frombuffer(window_hashes, np.uint64)
        self._windows.sort()

    def suspects(self, words: Sequence[bytes]) -> bool:
        """Check for a benchmark window. There are no false negatives; only hash collisions cause false positives."""
        hashes = hash_words(words)
        return any(
            self._has_any(reduce_sliding_windows(hashes, width, chain))
            for width in self._widths
            if width <= len(words)
        )

    def _has_any(self, window_hashes: np.ndarray) -> bool:
        candidates = self._windows.take(
            np.searchsorted(self._windows, window_hashes), mode="clip"
        )
        return bool((candidates == window_hashes).any())
