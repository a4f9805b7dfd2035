import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callplan.llm import decontamination
from callplan.llm.decontamination import decontaminate, find_contamination
from callplan.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from callplan.llm.window_screen import WindowPrefilter
from callplan.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_corpus,
    sort_rows,
)
from tests.support import rows

# Benchmark items as (text, window size) pairs. Each character represents one word.
benchmark_items_strategy = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 5))
)


def brute_force_window_matches(items, words):
    return {
        (start, start + window_size, name)
        for name, item_words, window_size in items
        for start in range(len(words) - window_size + 1)
        if any(
            words[start : start + window_size] == item_words[i : i + window_size]
            for i in range(len(item_words))
        )
    }


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(max_examples=600)
@given(benchmark_items_strategy, st.text("abcd", max_size=30))
def test_automaton_matches_brute_force(item_specs, words):
    items = [
        BenchmarkItem(str(item_id), text, min(window_size, len(text)))
        for item_id, (text, window_size) in enumerate(item_specs)
    ]
    matches = {
        (start, end, name)
        for start, end, names in SuffixAutomaton(items).occurrences(words)
        for name in names
    }
    assert matches == brute_force_window_matches(items, words)


@settings(max_examples=600)
@given(benchmark_items_strategy, st.text("abcd", max_size=30))
def test_prefilter_flags_exactly_the_texts_with_a_matching_window(item_specs, text):
    items = [
        BenchmarkItem(
            "", list(map(str.encode, item_text)), min(window_size, len(item_text))
        )
        for item_text, window_size in item_specs
    ]
    words = list(map(str.encode, text))
    assert WindowPrefilter(items).suspects(words) == bool(
        brute_force_window_matches(items, words)
    )


@pytest.mark.parametrize(
    ("share", "automaton_bytes"), [(1.0, 10**6), (0.5, 10**6), (1.0, 100)]
)
def test_matches_are_independent_of_benchmark_block_size(spark, share, automaton_bytes):
    rng = random.Random(0)
    benchmark = [
        (item_id, rng.choices("abcdé", k=rng.randint(3, 12))) for item_id in range(14)
    ]
    documents = [
        (doc_id, rng.choices("abcdé", k=rng.randrange(60))) for doc_id in range(200)
    ]
    items = [
        BenchmarkItem(str(item_id), words, min(5, math.ceil(share * len(words))))
        for item_id, words in benchmark
    ]
    expected = []
    for doc_id, words in documents:
        matches = brute_force_window_matches(items, words)
        matched_positions = {i for start, end, _ in matches for i in range(start, end)}
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted({name for *_, name in matches}),
            )
        )

    result_df = find_contamination(
        make_corpus(
            spark,
            [
                (doc_id, ", ".join(words).replace("a", "A"))
                for doc_id, words in documents
            ],
        ),
        make_benchmark_df(
            spark, [(item_id, "_".join(words)) for item_id, words in benchmark]
        ),
        min_words=5,
        min_item_share=share,
        automaton_bytes=automaton_bytes,
    )
    assert rows(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_additional_blocks_share_scans_that_materialize_only_candidates(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(candidates_df):
        materialized_dfs.append(materialize(candidates_df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    monkeypatch.setattr(decontamination, "BLOCKS_PER_SCREEN", 2)
    items = [(item_id, f"item no {item_id}") for item_id in range(10)]
    contaminated_docs = [(100 + item_id, f"see {text} here") for item_id, text in items]
    result_df = find_contamination(
        make_corpus(spark, [*EDGE_CASE_DOCUMENTS, *contaminated_docs]),
        make_benchmark_df(spark, items),
        automaton_bytes=20,
    )
    assert rows(result_df.filter("n_hit > 0"), "doc_id", "item_ids") == [
        (100 + n, [str(n)]) for n, _ in items
    ]
    assert len(materialized_dfs) == 2
    assert {text for df in materialized_dfs for text, in rows(df, "text")} <= {
        text for _, text in contaminated_docs
    }


def test_removes_contaminated_spans_and_drops_mostly_contaminated_documents(spark):
    documents = [
        (1, "Él 😀 asked: WHAT is, two? and then left"),
        (2, "so what is two"),
        (3, "what is three"),
    ]
    clean_df = decontaminate(
        make_corpus(spark, documents), make_benchmark_df(spark, [(5, "What is two")])
    )
    assert rows(clean_df) == [
        (1, "Él 😀 asked: \n? and then left"),
        (3, "what is three"),
    ]


def test_handles_edge_case_rows_and_benchmark_items(spark, odd):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, None),
            (2, " ?! "),
            (3, "word"),
            (3, "word"),
            (None, "WORD"),
            (10, "Word."),
        ],
    )
    result_df = find_contamination(odd, benchmark_df)
    assert rows(result_df.filter("n_hit > 0"), "doc_id", "item_ids") == [
        (5, ["", "10", "3"])
    ]
    assert rows(decontaminate(odd, benchmark_df), "doc_id", "text") == sort_rows(
        row for row in EDGE_CASE_DOCUMENTS if row[0] != 5
    )
    assert_conflicting_columns_preserved(result_df)


def test_handles_empty_benchmark_or_corpus(spark, odd, empty):
    assert rows(
        decontaminate(odd, make_benchmark_df(spark, [])), "doc_id", "text"
    ) == sort_rows(EDGE_CASE_DOCUMENTS)
    assert decontaminate(empty, make_benchmark_df(spark, [(1, "word")])).isEmpty()
