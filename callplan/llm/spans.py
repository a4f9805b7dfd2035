"""Utilities for spans: half-open offset ranges within a document."""

from collections.abc import Iterable, Sequence

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def split_around_spans[Content: Sequence](
    content: Content, spans: Sequence[Span]
) -> list[Content]:
    """Return the ``len(spans) + 1`` slices before, between and after the spans, which must be sorted."""
    boundaries = [0, *(offset for span in spans for offset in span), len(content)]
    return [content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def total_span_length(spans: Iterable[Span]) -> int:
    return sum(end - start for start, end in spans)
