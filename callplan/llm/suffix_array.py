"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes that share a prefix form a longest common prefix (LCP) interval. These intervals nest as a tree,
which is traversed bottom-up in one stack-based pass. An interval's prefix is always right-maximal. If it is
also left-diverse (its suffixes are not all preceded by the same byte), it is a maximal repeat.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from callplan.llm.hashing import hash_ngrams

# Sentinel for suffixes that have no preceding byte, or whose preceding bytes differ.
DIVERSE = -1


class SuffixRange(NamedTuple):
    """Suffixes with ranks in ``[first, end)``, their preceding byte, and their LCP lengths with adjacent suffixes."""

    first: int
    end: int
    before: int
    with_previous: int
    with_next: int


class Repeat(NamedTuple):
    """A prefix of ``length`` bytes shared by the suffixes with ranks in ``[first, end)``."""

    first: int
    end: int
    length: int


def scan_intervals(
    ranges: Iterable[SuffixRange],
) -> tuple[list[Repeat], list[SuffixRange]]:
    """Return the left-diverse LCP intervals, innermost first, and the ranges of intervals that are still open.

    Adjacent ranges are merged when neither has a longer LCP with its other neighbour. Partitions of an array can
    therefore be scanned independently; a second scan of their open ranges finds the cross-partition intervals.
    """
    repeats, stack = [], []
    for first, end, prev_symbol, prev_lcp, next_lcp in ranges:
        while stack and stack[-1].with_previous <= prev_lcp >= next_lcp:
            left, length = stack.pop(), prev_lcp
            first, prev_lcp = left.first, left.with_previous
            if prev_symbol != left.before:
                prev_symbol = DIVERSE
            if prev_symbol == DIVERSE and prev_lcp < length > next_lcp:
                repeats.append(Repeat(first, end, length))
        if prev_lcp or next_lcp:
            stack.append(SuffixRange(first, end, prev_symbol, prev_lcp, next_lcp))
    return repeats, stack


def build_singleton_ranges(
    suffixes: Sequence[bytes],
    prev_symbols: Sequence[int],
    first_rank: int,
    width: int = 1,
) -> list[SuffixRange]:
    """Build one range per sorted suffix, with an LCP length of 0 at the two outer boundaries."""
    lcp_lengths = [
        0,
        *(
            n_bytes // width
            for n_bytes in starmap(_common_prefix_length, pairwise(suffixes))
        ),
        0,
    ]
    return [
        SuffixRange(rank, rank + 1, prev_symbol, *adjacent_lcps)
        for rank, (prev_symbol, adjacent_lcps) in enumerate(
            zip(prev_symbols, pairwise(lcp_lengths)), first_rank
        )
    ]


class SuffixArray:
    """A sparse suffix array over deduplicated texts, whose occurrence counts are given by ``text_counts``.

    Suffixes that cannot start a maximal repeat of at least ``min_length`` bytes are omitted. ``text_no`` and
    ``offset`` are indexed by rank and locate the start of each suffix, which extends to the end of its text.
    If the texts consist of symbols of ``width`` bytes, all lengths and offsets count symbols instead.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        text_counts: np.ndarray,
        min_length: int,
        width: int = 1,
    ):
        self._min_length = min_length
        locations, self._stretches = [], []
        for bucket in _group_suffixes_by_prefix(texts, text_counts, min_length, width):
            # Add the suffixes of duplicated texts twice so that each is detected as a repeat.
            bucket += [entry for entry in bucket if text_counts[entry[0]] > 1]
            entries = (
                (texts[text_idx][offset * width :], (text_idx, offset), prev_symbol)
                for text_idx, offset, prev_symbol in bucket
            )
            suffixes, sorted_locations, prev_symbols = zip(*sorted(entries))
            self._stretches += build_singleton_ranges(
                suffixes, prev_symbols, len(locations), width
            )
            locations += sorted_locations
        self.text_no, self.offset = np.array(locations, np.int64).reshape(-1, 2).T

    def maximal_repeats(self) -> list[Repeat]:
        """Return the maximal repeats of at least ``min_length``, with longer repeats before their prefixes."""
        return [
            repeat
            for repeat in scan_intervals(self._stretches)[0]
            if repeat.length >= self._min_length
        ]


def _group_suffixes_by_prefix(
    texts: Sequence[bytes], text_counts: np.ndarray, prefix_length: int, width: int
) -> Iterator[list[tuple[int, ...]]]:
    """Bucket repeated, left-diverse suffixes by prefix hash, as (text index, offset, preceding symbol) tuples.

    Hash collisions only add candidates, which are later compared byte by byte.
    """
    content = b"".join(texts)
    text_lengths = np.fromiter(map(len, texts), np.int64, len(texts)) // width
    text_indices = np.repeat(np.arange(len(texts)), text_lengths - prefix_length + 1)
    positions = np.arange(len(text_indices)) + text_indices * (prefix_length - 1)
    hashes = hash_ngrams(content, prefix_length * width)[::width][positions]

    order = np.argsort(hashes)
    hashes = hashes[order]
    text_indices = text_indices[order]
    positions = positions[order]
    offsets = positions - (np.cumsum(text_lengths) - text_lengths)[text_indices]
    prev_symbols = np.where(
        offsets > 0,
        np.frombuffer(content, f"u{width}")[positions - 1].astype(np.int32),
        DIVERSE,
    )
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    min_prev = np.minimum.reduceat(prev_symbols, starts)
    max_prev = np.maximum.reduceat(prev_symbols, starts)
    is_candidate = (np.add.reduceat(text_counts[text_indices], starts) > 1) & (
        (min_prev == DIVERSE) | (min_prev != max_prev)
    )
    for start, end in zip(
        starts[is_candidate].tolist(),
        np.append(starts[1:], len(order))[is_candidate].tolist(),
    ):
        yield list(
            zip(
                text_indices[start:end].tolist(),
                offsets[start:end].tolist(),
                prev_symbols[start:end].tolist(),
            )
        )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    differing_bits = (
        int.from_bytes(left[:min_length]) ^ int.from_bytes(right[:min_length])
    ).bit_length()
    return min_length - (differing_bits + 7) // 8
