"""Deduplicate repeated sequences of lines across a corpus.

Documents are split into sliding windows of three lines by default. Only window hashes are shuffled to find
the first occurrence of each; later occurrences are merged into line spans and removed from their documents.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    concat,
    count,
    greatest,
    lit,
    posexplode,
    split,
    struct,
    transform,
)

from callplan.llm.columns import (
    digest,
    document_key,
    text_or_empty,
    unique_column_name,
    unwrap_rows,
    expand_struct,
    wrap_rows,
)
from callplan.llm.joins import attach, inner_join_lookup
from callplan.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    merge_spans,
    split_around_spans,
)
from callplan.llm.tasks import document_udf
from callplan.operators.groups import Groups
from callplan.sources.scratch import materialize

NON_BLANK_PATTERN = re.compile(r"[^\x20\x09-\x0D]")


def remove_repeated_lines(
    documents: DataFrame,
    window: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_lines``, ``n_removed_lines``, ``removed_lines`` (zero-based line spans) and ``kept_text``.

    Lines are split on ``\\n`` and compared exactly. A window is ``window`` consecutive non-blank lines; blank
    lines inside it are removed with it. The first occurrence of each window, ordered by id and then line, is
    kept, including within a single document. A line is removed if any later occurrence covers it.

    Texts shorter than one window are unchanged, and null text has no lines and stays null. Long texts are
    not truncated. Null ids sort first; different texts with the same id are ordered by hash; rows with the
    same id and text count as one document and get the same result. Existing output columns are overwritten,
    other columns are preserved, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    key = document_key(id_column, text_column)
    texts = documents.select(key.alias("key"), text_or_empty(text_column).alias("text"))
    windows = materialize(_windows(texts, window))
    position = struct("key", "line")
    repeated = (
        windows.groupBy("window")
        .agg(F.min(position).alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = inner_join_lookup(
        windows, repeated.drop("n"), "window", Groups.of(windows, "window")
    ).filter(position > col("first"))

    def remove_windows(text: str | None, starts: list[int] | None) -> tuple:
        lines = text.split("\n") if text else []
        if not starts:
            return len(lines), 0, [], text
        non_blank_indices = [
            index for index, line in enumerate(lines) if NON_BLANK_PATTERN.search(line)
        ]
        spans = merge_spans(
            (non_blank_indices[start], non_blank_indices[start + window - 1] + 1)
            for start in starts
        )
        return (
            len(lines),
            total_span_length(spans),
            spans,
            "\n".join(
                line for segment in split_around_spans(lines, spans) for line in segment
            ),
        )

    starts_column = unique_column_name(documents, "_starts")
    annotated = attach(
        documents,
        key,
        duplicates.groupBy("key").agg(collect_set("line")),
        starts_column,
    )
    result_schema = f"n_lines long, n_removed_lines long, removed_lines {SPANS_TYPE}, kept_text string"
    return expand_struct(
        annotated,
        document_udf(remove_windows, result_schema)(
            col(text_column).cast("string"), starts_column
        ),
    ).drop(starts_column)


def drop_repeated_lines(
    documents: DataFrame,
    window: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each text with its ``remove_repeated_lines`` output, dropping rows that the removal leaves blank."""
    deduplicated = remove_repeated_lines(
        wrap_rows(documents, id_column, text_column), window
    )
    should_keep = (col("n_removed_lines") == 0) | col("kept_text").rlike(
        NON_BLANK_PATTERN.pattern
    )
    return unwrap_rows(deduplicated.filter(should_keep), {text_column: "kept_text"})


def _windows(texts: DataFrame, size: int) -> DataFrame:
    """Return each ``window`` hash and its starting ``line`` index, counting only non-blank lines."""
    non_blank_lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(NON_BLANK_PATTERN.pattern)
    )
    hashed = texts.select("key", transform(non_blank_lines, digest).alias("lines"))
    n_windows = greatest(F.size("lines") - size + 1, lit(0))
    shifted = [
        F.slice("lines", shift + 1, n_windows).alias(f"line_{shift}")
        for shift in range(size)
    ]
    windows = hashed.select(
        "key", posexplode(arrays_zip(*shifted)).alias("line", "hashes")
    )
    concatenated_hashes = concat(
        *(col("hashes")[f"line_{shift}"] for shift in range(size))
    )
    return windows.select("key", "line", digest(concatenated_hashes).alias("window"))
