"""Units for measuring repeat length: bytes, or words (ignoring whitespace differences)."""

from array import array
from collections import defaultdict
from itertools import count

import numpy as np

from callplan.llm.hashing import (
    MULTIPLIER,
    chain,
    hash_ngrams,
    reduce_sliding_windows,
    hash_words,
)
from callplan.llm.spans import Span

IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))


class ByteUnit:
    """Treats each byte as one symbol."""

    width = 1

    def run_hashes(self, content: bytes, length: int) -> np.ndarray:
        return hash_ngrams(content, length)

    def symbols(self, texts: list[bytes]) -> list[bytes]:
        return texts

    def in_bytes(self, content: bytes, spans: list[Span]) -> list[Span]:
        return spans


class WordUnit:
    """Treats each word, delimited by ASCII whitespace, as one symbol of ``width`` bytes."""

    width = array("I").itemsize

    def run_hashes(self, content: bytes, length: int) -> np.ndarray:
        """Hash each n-gram of ``length`` words."""
        return (
            reduce_sliding_windows(hash_words(content.split()), length, chain)
            * MULTIPLIER
        )

    def symbols(self, texts: list[bytes]) -> list[bytes]:
        """Dictionary-encode the words of each text. Ids identify words uniquely, but only within one call."""
        word_ids = defaultdict(count().__next__)
        return [
            array("I", map(word_ids.__getitem__, text.split())).tobytes()
            for text in texts
        ]

    def in_bytes(self, content: bytes, spans: list[Span]) -> list[Span]:
        """Convert word spans to byte spans, excluding surrounding whitespace. Starts and ends may be arrays."""
        is_space = np.frombuffer((b" " + content + b" ").translate(IS_SPACE), bool)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        return [
            (boundaries[2 * start], boundaries[2 * end - 1]) for start, end in spans
        ]


Unit = ByteUnit | WordUnit

BYTES, WORDS = ByteUnit(), WordUnit()
