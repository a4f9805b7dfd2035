import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import collect_list, sort_array, struct

from callplan.llm import queries
from callplan.llm.repeat_groups import find_repeat_groups
from callplan.llm.repeats import remove_repeats
from callplan.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_corpus,
    sort_rows,
    generate_text,
)
from tests.support import rows


def brute_force_byte_dedup(documents, min_length):
    """Return each document's ID, removed byte count, removed span count and remaining bytes."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    window_counts = Counter(
        content[i : i + min_length]
        for _, content in contents
        for i in range(len(content) - min_length + 1)
    )
    result = []
    for doc_id, content in contents:
        repeat_mask = np.zeros(len(content), bool)
        for i in range(len(content) - min_length + 1):
            if window_counts[content[i : i + min_length]] > 1:
                repeat_mask[i : i + min_length] = True
        kept_bytes = np.frombuffer(content, np.uint8)[~repeat_mask].tobytes()
        result.append(
            (
                doc_id,
                int(repeat_mask.sum()),
                sum(is_removed for is_removed, _ in groupby(repeat_mask.tolist())),
                kept_bytes,
            )
        )
    return sort_rows(result)


def brute_force_word_repeats(documents, window_size):
    """Return each document's ID with the byte count and spans covered by repeated word windows."""

    def iter_windows(text):
        words = list(re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
        for i in range(len(words) - window_size + 1):
            window = words[i : i + window_size]
            yield b" ".join(word[0] for word in window), window[0].start(), window[
                -1
            ].end()

    window_counts = Counter(
        window for _, text in documents for window, _, _ in iter_windows(text)
    )
    result = []
    for doc_id, text in documents:
        repeat_mask = np.zeros(len((text or "").encode()), bool)
        for window, start, end in iter_windows(text):
            repeat_mask[start:end] |= window_counts[window] > 1
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        result.append(
            (
                doc_id,
                int(repeat_mask.sum()),
                list(zip(boundaries[::2], boundaries[1::2])),
            )
        )
    return sort_rows(result)


def maximal_repeats(texts, min_length):
    """Map each maximal repeat in the (text_id, bytes) pairs to its (text_id, start) occurrences."""
    occurrences_by_substring = defaultdict(list)
    for text_id, text in texts:
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences_by_substring[text[start:end]].append(
                    (text_id, start, text[start - 1 : start], text[end : end + 1])
                )

    def is_maximal_on_side(adjacent_bytes):
        return len(set(adjacent_bytes)) > 1 or b"" in adjacent_bytes

    return {
        repeat: {match[:2] for match in matches}
        for repeat, matches in occurrences_by_substring.items()
        if len(matches) > 1
        and is_maximal_on_side([match[2] for match in matches])
        and is_maximal_on_side([match[3] for match in matches])
    }


def collect_removal_summary(result_df):
    return rows(
        result_df.selectExpr("doc_id", "n_removed", "size(removed_spans)", "kept_bytes")
    )


def collect_repeated_spans(result_df):
    span_rows = result_df.select("doc_id", "n_passage_bytes", "passage_spans").collect()
    return sort_rows(
        [
            (doc_id, n_bytes, list(map(tuple, spans)))
            for doc_id, n_bytes, spans in span_rows
        ]
    )


def generate_documents_with_repeats(seed, n_documents):
    rng = random.Random(seed)
    source = generate_text(seed, 120)

    def generate_fragment():
        start = rng.randrange(len(source))
        passage = source[start : start + rng.randrange(90)]
        return rng.choice(
            [passage, generate_text(rng.random(), 4), "ab" * rng.randrange(30)]
        )

    return [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randrange(5))))
        for doc_id in range(n_documents)
    ]


@settings(max_examples=400)
@given(
    st.dictionaries(
        st.text("ab", min_size=3, max_size=14), st.integers(1, 3), min_size=1
    ),
    st.integers(1, 3),
)
def test_suffix_array_maximal_repeats_match_brute_force(text_counts, min_length):
    texts = [text.encode() for text in text_counts]
    suffix_array = SuffixArray(texts, np.array(list(text_counts.values())), min_length)
    actual = {}
    for repeat in suffix_array.maximal_repeats():
        occurrences = list(
            zip(
                suffix_array.text_no[repeat.first : repeat.end],
                suffix_array.offset[repeat.first : repeat.end],
            )
        )
        actual[texts[occurrences[0][0]][occurrences[0][1] :][: repeat.length]] = set(
            occurrences
        )
    expanded_texts = [
        (text_id, text)
        for text_id, text in enumerate(texts)
        for _ in range(text_counts[text.decode()])
    ]
    assert actual == maximal_repeats(expanded_texts, min_length)


@pytest.mark.parametrize("length", [1, 7, 32])
def test_repeat_removal_matches_brute_force(spark, length):
    documents = generate_documents_with_repeats(length, 60)
    assert collect_removal_summary(
        remove_repeats(make_corpus(spark, documents), length)
    ) == brute_force_byte_dedup(documents, length)


def test_skewed_buckets_are_split_without_missing_repeats(spark, cramped):
    passage = generate_text(0, 12)
    documents = generate_documents_with_repeats(1, 40) + [
        (100 + n, generate_text(n, 2) + passage[n % 7 :] + generate_text(-n, 3))
        for n in range(40)
    ]
    assert collect_removal_summary(
        remove_repeats(make_corpus(spark, documents), 32, bucket_bytes=150)
    ) == brute_force_byte_dedup(documents, 32)


@pytest.mark.parametrize(("bucket_bytes", "block_suffixes"), [(600, 3), (10**6, 10**6)])
def test_groups_contain_all_occurrences_of_each_maximal_repeat(
    spark, bucket_bytes, block_suffixes
):
    documents = (
        generate_documents_with_repeats(2, 40)
        + [(50, generate_text(50, 20))] * 2
        + [(51, None)]
    )
    contents = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    groups = defaultdict(set)
    groups_df = find_repeat_groups(
        make_corpus(spark, documents), 20, bucket_bytes, block_suffixes
    )
    for repeat_id, doc_id, start, end in groups_df.collect():
        groups[repeat_id, dict(contents)[doc_id][start:end]].add((doc_id, start))
    assert (
        len(groups)
        == len({repeat_id for repeat_id, _ in groups})
        == len({repeat for _, repeat in groups})
        > 20
    )
    assert {
        repeat: occurrences for (_, repeat), occurrences in groups.items()
    } == maximal_repeats(contents, 20)


def test_long_and_nested_repeats_are_reported_in_full(spark):
    passage = generate_text(4, 400).encode("ascii", "ignore").decode()[:2000]
    documents = [(1, f"<{passage}>"), (2, f"[[{passage}]]"), (3, f"({passage[:900]})")]
    groups = find_repeat_groups(make_corpus(spark, documents)).groupBy("repeat_id")
    occurrences_df = groups.agg(
        sort_array(collect_list(struct("doc_id", "start", "end"))).alias("places")
    )
    assert rows(occurrences_df, "places") == [
        ([(1, 1, 901), (2, 2, 902), (3, 1, 901)],),
        ([(1, 1, 2001), (2, 2, 2002)],),
    ]


def test_removes_self_overlapping_repeats(spark):
    documents = [
        (n, f"<{(generate_text(n, 1 + n % 9) * 99)[: 18 + n]}>") for n in range(120)
    ]
    assert collect_removal_summary(
        remove_repeats(make_corpus(spark, documents), 32)
    ) == brute_force_byte_dedup(documents, 32)


def test_keeps_repeat_one_byte_below_min_length(spark):
    passage = generate_text(3, 200).encode("ascii", "ignore").decode()
    documents = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        (3, passage[500:899]),
        (4, passage[500:899]),
    ]
    removed_counts = rows(
        remove_repeats(make_corpus(spark, documents)), "doc_id", "n_removed"
    )
    assert removed_counts == [(1, 400), (2, 400), (3, 0), (4, 0)]


def test_passage_of_over_fifty_short_words_is_reported_but_not_removed(spark, tmp_path):
    passage = " ".join(f"a{n:02}" for n in range(51))
    shorter_passage = " ".join(f"b{n:02}" for n in range(50))
    texts = [
        f"one {passage} two",
        f"{passage} three",
        passage.replace(" ", "\r\n"),
        f"x {shorter_passage}",
        f"xx {shorter_passage}",
    ]
    make_corpus(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = rows(
        queries.repeated_passages(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_passage_bytes",
    )
    assert report == [(0, 0, 203), (1, 0, 203), (2, 0, 253), (3, 0, 0), (4, 0, 0)]


@pytest.mark.parametrize("words", [1, 6])
def test_repeated_passages_match_brute_force(spark, words):
    documents = [
        *generate_documents_with_repeats(words, 60),
        (100, "la " * words),
        (101, "lo\t" * (words + 1)),
        (102, "a b c " * 40),
        *EDGE_CASE_DOCUMENTS,
    ]
    result_df = remove_repeats(make_corpus(spark, documents), 32, passage_words=words)
    assert collect_repeated_spans(result_df) == brute_force_word_repeats(
        documents, words
    )
    assert collect_removal_summary(result_df) == brute_force_byte_dedup(documents, 32)


def test_skewed_word_buckets_are_split_without_missing_repeats(spark):
    words = generate_text(0, 20).split()
    documents = [
        (
            n,
            " \n\t"[n % 3].join(
                [generate_text(n + 1, 2), *words[n % 7 :], generate_text(n + 50, 3)]
            ),
        )
        for n in range(40)
    ]
    result_df = remove_repeats(
        make_corpus(spark, documents), bucket_bytes=150, passage_words=8
    )
    assert collect_repeated_spans(result_df) == brute_force_word_repeats(documents, 8)


def test_reports_no_passages_below_min_word_count(spark):
    documents = [(1, "word" * 50), (2, "word" * 50), (3, " " * 200)]
    assert collect_repeated_spans(
        remove_repeats(make_corpus(spark, documents), passage_words=51)
    ) == [(n, 0, []) for n in (1, 2, 3)]


def test_sample_matches_brute_force(spark, sample_dir, sample_documents):
    passage_bytes = {
        doc_id: n_bytes
        for doc_id, n_bytes, _ in brute_force_word_repeats(sample_documents, 51)
    }
    assert rows(queries.repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            n_removed + len(kept_bytes),
            n_removed,
            n_spans,
            sha256(kept_bytes).hexdigest(),
            passage_bytes[doc_id],
        )
        for doc_id, n_removed, n_spans, kept_bytes in brute_force_byte_dedup(
            sample_documents, 400
        )
    ]


def test_handles_edge_case_rows(odd):
    result_df = remove_repeats(odd)
    assert collect_removal_summary(result_df) == brute_force_byte_dedup(
        EDGE_CASE_DOCUMENTS, 400
    )
    assert_conflicting_columns_preserved(result_df)


def test_handles_empty_input(empty):
    assert remove_repeats(empty).isEmpty()
