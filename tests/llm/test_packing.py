import zlib
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callplan.llm import queries, tokenizing
from callplan.llm.packing import (
    PackingConfig,
    Piece,
    explode_pieces,
    pack_documents,
    pad_token_ids,
)
from callplan.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_corpus


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def pack_lengths(config, lengths):
    pieces = [
        Piece(doc_id, length, 0, memoryview(bytes(length)))
        for doc_id, length in enumerate(lengths)
    ]
    windows = list(config.place(pieces, count()))
    leftover_windows = [window for window in windows if window.leftover]
    assert len(leftover_windows) <= config.open_windows
    merged = [window for window in windows if not window.leftover] + list(
        config.merge(leftover_windows)
    )
    return [
        [(piece.document, piece.start, len(piece.ids)) for piece in window.pieces]
        for window in merged
    ]


def test_uses_best_fit_and_evicts_fullest_window():
    assert pack_lengths(
        PackingConfig(10, open_windows=2, max_padding=10), [5, 7, 2, 6]
    ) == [
        [(1, 0, 7), (2, 0, 2)],
        [(3, 0, 6)],
        [(0, 0, 5)],
    ]


@settings(max_examples=300)
@given(st.lists(st.integers(1, 50), max_size=60), st.integers(1, 5), st.integers(0, 3))
def test_every_token_is_packed_once_and_at_most_one_window_exceeds_max_padding(
    lengths, open_windows, max_padding
):
    windows = pack_lengths(PackingConfig(16, open_windows, max_padding), lengths)
    packed_positions = [
        (doc_id, start + i)
        for window in windows
        for doc_id, start, length in window
        for i in range(length)
    ]
    assert sorted(packed_positions) == [
        (doc_id, i) for doc_id, length in enumerate(lengths) for i in range(length)
    ]
    assert all(length for window in windows for *_, length in window)
    padding_lengths = [16 - sum(length for *_, length in window) for window in windows]
    assert (
        min(padding_lengths, default=0) >= 0
        and sum(padding > max_padding for padding in padding_lengths) <= 1
    )


@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
@pytest.mark.parametrize("remembered", [5, 1000])
def test_encoder_matches_tokenizer_under_cache_eviction(name, remembered, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", remembered)
    encoder = Encoder(read_tokenizer(name))
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    fragments = [
        *"aAsSt'.,!1 \t\n\x1c\x85\xa0̸́=Σİ你😀",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "the",
    ]

    @settings(max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=20).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        encoded = [
            np.frombuffer(token_ids, "<u4").tolist()
            for token_ids in encoder.encode(pa.array(["skipped", *texts])[1:])
        ]
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_sample_is_packed_tightly_and_checksums_match(
    spark, sample_dir, sample_documents, encode
):
    tokens_by_doc = {doc_id: encode(text) for doc_id, text in sample_documents}
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) <= 2048
        and sorted(sequence_lengths.values())[1] >= 2040
    )


def test_edge_case_rows_round_trip_through_packing(odd, definition, encode):
    pieces = explode_pieces(
        pack_documents(odd, definition, 1, PackingConfig(64, 2, 1))
    ).collect()
    actual = Counter(
        (piece.document, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.token_ids, "<u4"), piece.start
        )
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in EDGE_CASE_DOCUMENTS
        for indexed_token in enumerate(encode(text))
    )


@pytest.mark.parametrize(("text", "padded_length"), [("a b c", 4), ("a b", 10)])
def test_pads_sequence_unless_length_is_power_of_two(
    spark, definition, encode, text, padded_length
):
    sequences_df = pack_documents(
        make_corpus(spark, [(1, text)]), definition, 1, PackingConfig(10)
    )
    token_ids = np.frombuffer(
        sequences_df.select(pad_token_ids(10, pad_id=7)).first()[0], "<u4"
    ).tolist()
    assert token_ids == [*encode(text), *[7] * 10][:padded_length]


def test_empty_input_produces_no_sequences(empty, definition):
    assert pack_documents(empty, definition, 1).isEmpty()
