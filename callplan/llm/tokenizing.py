"""Load tokenizer files and encode texts with them."""

import os
from array import array
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Token ids are stored as little-endian unsigned integers of this many bytes.
ID_BYTES = 4

# Limits for the encoder's LRU word cache: total words, number of blocks, and bytes per word.
REMEMBERED_WORDS = 1_000_000
MAX_CACHED_BLOCKS = 64
MAX_CACHED_WORD_LENGTH = 32

# Most words are Latin letters only (one end-of-word token) or letters plus a punctuation mark (two).
PLAIN_WORD_PATTERNS = {1: "^[A-Za-zÀ-ÖØ-öø-ÿ]+$", 2: "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]$"}
WORDS_PER_CALL = 200


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition as a string. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def build_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Build a tokenizer without truncation or padding, single-threaded by default to use one core per task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes texts as token ids without adding special tokens.

    If the tokenizer uses an end-of-word suffix and drops whitespace, words can be encoded independently, so each
    distinct word in a block is encoded once and recent words are cached. Otherwise, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = build_tokenizer(tokenizer_json)
        self._recent: deque[pa.RecordBatch] = deque(maxlen=MAX_CACHED_BLOCKS)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            bool(suffix)
            and not self._encode_text(" \t\n\v\f\r")
            and all(token.content.split() == [token.content] for token in added_tokens)
        )
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._ends_word[token_id] = self._by_word and token.endswith(suffix)

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return list(map(self._encode_text, texts.to_pylist()))
        # Arrow's allocator would otherwise retain the memory of large arrays from earlier blocks.
        pa.default_memory_pool().release_unused()
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, encoding cache misses and updating the LRU cache."""
        hits = self._take_recent(words)
        encoded = pa.concat_batches(
            [
                hits,
                *self._encode_new(
                    words.filter(pc.invert(pc.is_in(words, hits["word"])))
                ),
            ]
        )
        self._recent.append(
            encoded.filter(
                pc.less_equal(pc.binary_length(encoded["word"]), MAX_CACHED_WORD_LENGTH)
            )
        )
        while sum(map(len, self._recent)) > REMEMBERED_WORDS:
            self._recent.popleft()
        return encoded["ids"].take(pc.index_in(words, encoded["word"]))

    def _take_recent(self, words: pa.Array) -> pa.RecordBatch:
        """Remove and return the cache entries for ``words``, copying only one block at a time."""
        cached_words = pa.chunked_array(
            [block["word"] for block in self._recent], pa.string()
        )
        hit_mask = pc.is_in(cached_words, words).combine_chunks()
        hits = [_to_encoded_batch([], [])]
        for _ in range(len(self._recent)):
            block = self._recent.popleft()
            block_mask = hit_mask[: len(block)]
            hit_mask = hit_mask[len(block) :]
            hits.append(block.filter(block_mask))
            self._recent.append(block.filter(pc.invert(block_mask)))
        return pa.concat_batches(hits)

    def _encode_new(self, words: pa.Array) -> Iterator[pa.RecordBatch]:
        for ends_per_word, pattern in PLAIN_WORD_PATTERNS.items():
            is_plain = pc.match_substring_regex(words, pattern)
            for word_batch in batched(
                words.filter(is_plain).to_numpy(zero_copy_only=False), WORDS_PER_CALL
            ):
                yield _to_encoded_batch(
                    word_batch, self._encode_together(word_batch, ends_per_word)
                )
            words = words.filter(pc.invert(is_plain))
        yield _to_encoded_batch(words, list(map(self._encode_text, words.to_pylist())))

    def _encode_together(self, words: Sequence[str], ends_per_word: int) -> list[bytes]:
        """Encode words in one tokenizer call, which halves the cost, then split the ids at end-of-word tokens."""
        ids = self._encode_text(" ".join(words))
        ends = (
            np.flatnonzero(self._ends_word[np.frombuffer(ids, np.uint32)]) + 1
        ) * ID_BYTES
        if len(ends) != ends_per_word * len(words):
            return list(map(self._encode_text, words))
        return [
            ids[start:end]
            for start, end in pairwise(
                [0, *ends[ends_per_word - 1 :: ends_per_word].tolist()]
            )
        ]

    def _encode_text(self, text: str) -> bytes:
        return array(
            "I",
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        ).tobytes()


def _to_encoded_batch(words: Sequence[str], ids: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch(
        {"word": pa.array(words, pa.string()), "ids": pa.array(ids, pa.binary())}
    )
