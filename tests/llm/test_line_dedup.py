import random

import pytest

from callplan.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_corpus,
    sort_rows,
)
from tests.support import rows


def reference_line_dedup(documents, window_size):
    seen, result = set(), []
    for doc_id, text in sorted(documents):
        lines, removed_indices = text.split("\n") if text else [], set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - window_size + 1):
            window = tuple(
                lines[i] for i in nonblank_indices[start : start + window_size]
            )
            if window in seen:
                removed_indices.update(
                    range(
                        nonblank_indices[start],
                        nonblank_indices[start + window_size - 1] + 1,
                    )
                )
            seen.add(window)
        kept_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result.append((doc_id, len(lines), len(removed_indices), kept_text))
    return result


@pytest.mark.parametrize("size", [1, 3])
def test_removes_duplicate_windows_after_first_occurrence(spark, any_limits, size):
    rng = random.Random(size)
    documents = [
        (
            doc_id,
            "\n".join(
                rng.choices(
                    ["a", "b", "c", "A", "a ", "é", "", " "], k=rng.randrange(14)
                )
            ),
        )
        for doc_id in rng.sample(range(999), 150)
    ]
    documents += [(1000 + i, f"own {i}\nhome\nabout\ncontact") for i in range(80)]
    result_df = remove_repeated_lines(make_corpus(spark, documents), size)
    assert rows(
        result_df, "doc_id", "n_lines", "n_removed_lines", "kept_text"
    ) == reference_line_dedup(documents, size)


def test_overlapping_windows_merge_into_one_span(spark):
    result_df = remove_repeated_lines(
        make_corpus(spark, [(2, "x\na\nb\n\nc\nd\ny\na\nb"), (1, "a\nb\nc\nd")])
    )
    assert rows(result_df, "doc_id", "removed_lines", "kept_text") == [
        (1, [], "a\nb\nc\nd"),
        (2, [(1, 6)], "x\ny\na\nb"),
    ]


def test_drops_only_the_later_duplicate_from_edge_case_rows(odd):
    deduplicated_df = drop_repeated_lines(odd)
    assert deduplicated_df.dtypes == odd.dtypes
    assert rows(deduplicated_df, "doc_id", "text") == sort_rows(
        row for row in EDGE_CASE_DOCUMENTS if row[0] != 1
    )
    assert_conflicting_columns_preserved(remove_repeated_lines(odd))


def test_handles_empty_input(empty):
    assert drop_repeated_lines(empty).isEmpty()
