import random

import pytest
from tokenizers import Tokenizer

from callplan.llm import queries
from callplan.llm.token_counts import count_tokens
from callplan.llm.tokenizing import read_tokenizer
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_corpus, sort_rows
from tests.support import rows


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(queries.COUNTING_TOKENIZER)


def compute_expected_token_counts(tokenizer_json, documents):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return sort_rows(
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in documents
    )


def test_sample_counts_match_tokenizer(spark, sample_dir, sample_documents, definition):
    expected = [
        (*row, row[2] > 512)
        for row in compute_expected_token_counts(definition, sample_documents)
    ]
    assert rows(queries.token_counts(spark, sample_dir)) == expected


@pytest.mark.parametrize("common", [0, 20])
def test_handles_edge_case_rows_with_few_or_no_broadcast_pre_tokens(
    odd, definition, common, cramped
):
    assert rows(count_tokens(odd, definition, common)) == compute_expected_token_counts(
        definition, EDGE_CASE_DOCUMENTS
    )


def test_handles_whitespace_contractions_special_tokens_and_unicode_planes(
    spark, definition
):
    rng = random.Random(0)
    fragments = [
        *"aZ'sd1.  \n\t\x1c\x85\xa0　",
        "'ll",
        "<|endoftext|>",
        "<|endoftext",
        "\r\n",
    ]
    non_ascii_chars = [
        chr(code_point)
        for code_point in range(0x80, 0x32400, 41)
        if not 0xD800 <= code_point < 0xE000
    ]
    documents = [
        (doc_id, "".join(rng.choices([*fragments, *[char] * 4], k=25)))
        for doc_id, char in enumerate(non_ascii_chars)
    ]
    assert rows(
        count_tokens(make_corpus(spark, documents), definition, 500)
    ) == compute_expected_token_counts(definition, documents)


def test_handles_empty_input(empty, definition):
    assert count_tokens(empty, definition).isEmpty()


def test_rejects_unsupported_pre_tokenizer(empty):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(empty, read_tokenizer(queries.PACKING_TOKENIZER))
