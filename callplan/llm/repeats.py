"""Find and remove long duplicate byte substrings in a corpus using suffix arrays.

A corpus-wide suffix array does not fit in one task, so suffixes are partitioned by content. Each window of
``min_length`` bytes is bucketed by its minimizer: the smallest hash among the shorter anchors it contains.
Identical windows share a bucket, as do long runs of adjacent windows, which are shuffled as one segment.

1. Only segment positions and buckets are shuffled at first, to find the buckets that occur more than once.
2. The bytes of those segments are partitioned by bucket, and each task scans their suffix array for maximal repeats.
3. A bucket too large for one task is deduplicated, and its distinct segments are searched recursively with
   longer anchors. In the base case an anchor is a whole window, and a bucket holds a single repeat.

Hashes are used only for partitioning; every reported match is compared byte by byte. The same search finds
repeated word sequences when windows and anchors are measured in words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    first,
    inline,
    lit,
    struct,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from callplan.llm.columns import (
    digest,
    document_key,
    unique_column_name,
    utf8,
    expand_struct,
)
from callplan.llm.hashing import MULTIPLIER, reduce_sliding_windows
from callplan.llm.joins import attach, inner_join_lookup
from callplan.llm.spans import (
    SPANS_TYPE,
    Span,
    total_span_length,
    merge_spans,
    split_around_spans,
)
from callplan.llm.suffix_array import SuffixArray
from callplan.llm.tasks import split_batches, document_udf
from callplan.llm.units import BYTES, WORDS, Unit
from callplan.operators.groups import Groups
from callplan.sources.scratch import materialize

# Default limit on the segment bytes that a task receives for a single bucket.
BUCKET_BYTES = 4 << 20

# Target segment bytes per suffix array. A larger bucket exceeds it, since it must be indexed as a whole.
ARRAY_BYTES = 1 << 20

# The number of anchors per window is divided by this factor each time a bucket is split.
NARROWING_FACTOR = 8


def remove_repeats(
    documents: DataFrame,
    min_length: int = 400,
    bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    passage_words: int | None = None,
) -> DataFrame:
    """Remove all occurrences, including the first, of every repeated substring of at least ``min_length`` bytes.

    Adds ``n_removed``, ``removed_spans`` (merged UTF-8 byte ranges) and ``kept_bytes``, which may contain partial
    characters. Repeats never cross document boundaries, may self-overlap and are detected on the original input.
    ``bucket_bytes`` limits how much one task must index at once and does not affect the result.

    A passage of many short words can fall below ``min_length``. If ``passage_words`` is set, every sequence of that
    many words that also occurs elsewhere, regardless of spacing, is reported in ``passage_spans`` (merged byte
    ranges) and ``n_passage_bytes``. This includes removed passages and does not affect what is removed.

    Null text is treated as empty, and long texts are not truncated. Ids may be null or duplicated; duplicate rows
    count as repeats. Existing columns are preserved unless an output replaces them. Empty input returns no rows.
    """
    texts = prepare_search_texts(documents, id_column, text_column)
    matches = RepeatSearch(min_length, bucket_bytes).by_owner(texts)
    result_schema = f"n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
    if passage_words is not None:
        # Materialize the first search before starting the second, so that Spark can free its shuffle files.
        matches = materialize(matches)
        passages = RepeatSearch(passage_words, bucket_bytes, unit=WORDS).by_owner(texts)
        matches = matches.join(
            passages.withColumnRenamed("spans", "passages"), "owner", "full"
        )
        result_schema += f", n_passage_bytes long, passage_spans {SPANS_TYPE}"

    def summarize_spans(spans: list[dict] | None) -> tuple[int, list[Span]]:
        merged_spans = merge_spans((span["start"], span["end"]) for span in spans or ())
        return total_span_length(merged_spans), merged_spans

    def remove_spans(
        content: bytes,
        spans: list[dict] | None,
        passage_spans: list[dict] | None = None,
    ) -> tuple:
        n_removed, removed_spans = summarize_spans(spans)
        result = (
            n_removed,
            removed_spans,
            b"".join(split_around_spans(content, removed_spans)),
        )
        return (
            result if passage_words is None else result + summarize_spans(passage_spans)
        )

    spans_column = unique_column_name(documents, "_spans")
    span_fields = matches.drop("owner").columns
    annotated = attach(
        documents,
        document_key(id_column, text_column),
        matches.select("owner", struct(*span_fields)),
        spans_column,
    )
    result_struct = document_udf(remove_spans, result_schema)(
        utf8(text_column), *(col(spans_column)[field] for field in span_fields)
    )
    return expand_struct(annotated, result_struct).drop(spans_column)


def prepare_search_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Build the search input: a document key (``owner``), an occurrence count (``copies``) and UTF-8 ``content``."""
    return documents.select(
        document_key(id_column, text_column).alias("owner"),
        lit(1).cast("long").alias("copies"),
        utf8(text_column).alias("content"),
    )


@dataclass(frozen=True)
class RepeatSearch:
    """Finds repeats that are maximal within their segments, keeping the longest at each start position.

    If ``merged`` is set, overlapping repeats within a segment are merged into one span to keep the result small.
    ``min_length`` is measured in ``unit``, but spans are always byte offsets.
    """

    min_length: int
    bucket_bytes: int = BUCKET_BYTES
    merged: bool = True
    unit: Unit = BYTES

    def __post_init__(self):
        if self.min_length < 1:
            raise ValueError(f"min_length must be at least 1, got {self.min_length}")

    def by_owner(self, texts: DataFrame) -> DataFrame:
        """Return one row per ``owner`` that contains repeats, with their ``spans``."""
        return self._search(texts, max(1, self.min_length * 3 // 4))

    def _search(self, texts: DataFrame, n_anchors: int) -> DataFrame:
        bounds = materialize(
            _find_segment_bounds(texts, self.min_length, n_anchors, self.unit)
        )
        buckets = bounds.groupBy("bucket").agg(
            expr("sum(copies + echo) > 1").alias("recurs"),
            (F.sum("length") > self.bucket_bytes).alias("crowded"),
        )
        buckets = materialize(buckets.where("recurs").drop("recurs"))

        candidate_bounds = inner_join_lookup(
            bounds, buckets, "bucket", Groups.of(bounds, "bucket")
        )
        bounds_agg = collect_set(struct("bucket", "crowded", "origin", "length")).alias(
            "cuts"
        )
        candidate_texts = inner_join_lookup(
            texts, candidate_bounds.groupBy("owner").agg(bounds_agg), "owner"
        )
        segments = candidate_texts.select("owner", "copies", "content", inline("cuts"))
        segments = segments.withColumn(
            "content", substring("content", col("origin") + 1, col("length"))
        )
        if buckets.where("crowded").isEmpty():
            return _collect_spans_by_owner(self._scan(segments))
        segments = materialize(segments)
        small_bucket_spans = self._scan(segments.where("NOT crowded"))
        return _collect_spans_by_owner(
            small_bucket_spans.unionByName(
                self._split(segments.where("crowded"), n_anchors)
            )
        )

    def _scan(self, segments: DataFrame) -> DataFrame:
        return _scan(segments, self.min_length, self.merged, self.unit)

    def _split(self, segments: DataFrame, n_anchors: int) -> DataFrame:
        """Search each distinct segment once, then join its spans back to every occurrence."""
        segments = segments.withColumn("segment", digest(col("content")))
        deduplicated = segments.groupBy(col("segment").alias("owner"), "bucket").agg(
            F.sum("copies").alias("copies"), first("content").alias("content")
        )
        if n_anchors > 1:
            matches = self._search(
                materialize(deduplicated.drop("bucket")),
                max(1, n_anchors // NARROWING_FACTOR),
            )
        else:
            matches = _collect_spans_by_owner(
                self._scan(deduplicated.withColumn("origin", lit(0)))
            )
        occurrences = segments.select("owner", "origin", "segment")
        return inner_join_lookup(
            occurrences,
            matches.toDF("segment", "spans"),
            "segment",
            Groups.of(occurrences, "segment"),
        ).drop("segment")


def _find_segment_bounds(
    texts: DataFrame, min_length: int, n_anchors: int, unit: Unit
) -> DataFrame:
    """Return the ``bucket``, ``origin``, ``length`` and ``echo`` flag of every segment."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "content"):
            bounds = [
                _segment_content(content, min_length, n_anchors, unit)
                for content in batch["content"].to_pylist()
            ]
            row_indices = np.repeat(
                np.arange(len(batch)), [segments.shape[1] for segments in bounds]
            )
            columns = [
                *batch.select(["owner", "copies"]).take(row_indices).columns,
                *np.hstack(bounds),
            ]
            yield pa.record_batch(
                columns, names=["owner", "copies", "bucket", "origin", "length", "echo"]
            )

    schema = f"{texts.select('owner', 'copies').schema.toDDL()}, bucket long, origin long, length long, echo long"
    return texts.where(F.length("content") >= min_length).mapInArrow(
        segment_batches, schema
    )


def _segment_content(
    content: bytes, window_size: int, n_anchors: int, unit: Unit
) -> np.ndarray:
    """Segment the content by minimizer and return four array rows: buckets, start offsets, lengths and ``echo`` flags.

    Every window of ``window_size`` units belongs to exactly one segment. ``echo`` is set if the segment's
    minimizer occurs more than once in the text, possibly within the segment itself.
    """
    anchor_hashes = unit.run_hashes(content, window_size - n_anchors + 1)
    if len(anchor_hashes) < n_anchors:
        return np.empty((4, 0), np.int64)
    window_minimizers = reduce_sliding_windows(anchor_hashes, n_anchors, np.minimum)
    is_boundary = np.concatenate(
        [[True], window_minimizers[1:] != window_minimizers[:-1], [True]]
    )
    boundaries = np.flatnonzero(is_boundary)
    # The minimizer never changes in periodic text, so split long runs at fixed intervals.
    for run in np.flatnonzero(np.diff(boundaries) > window_size):
        is_boundary[boundaries[run] : boundaries[run + 1] : window_size] = True
    boundaries = np.flatnonzero(is_boundary)
    minimizers = window_minimizers[boundaries[:-1]]
    sorted_hashes = np.sort(anchor_hashes[anchor_hashes <= minimizers.max()])
    is_repeated = (
        np.searchsorted(sorted_hashes, minimizers, "right")
        - np.searchsorted(sorted_hashes, minimizers)
        > 1
    )
    [(starts, ends)] = unit.in_bytes(
        content, [(boundaries[:-1], boundaries[1:] + window_size - 1)]
    )
    return np.stack(
        [(minimizers * MULTIPLIER).view(np.int64), starts, ends - starts, is_repeated]
    )


def _scan(
    segments: DataFrame, min_length: int, merge_overlaps: bool, unit: Unit
) -> DataFrame:
    """Repartition segments by bucket and find each segment's repeated ``spans`` with a suffix array."""
    spans_type = to_arrow_type(DataType.fromDDL(SPANS_TYPE))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            encoded = batch["content"].dictionary_encode()
            copies = np.bincount(
                encoded.indices.to_numpy(), batch["copies"].to_numpy()
            ).astype(np.int64)
            texts = encoded.dictionary.to_pylist()
            spans = _find_longest_repeats(texts, copies, min_length, unit)
            spans = map(merge_spans, spans) if merge_overlaps else spans
            spans = pa.array(map(unit.in_bytes, texts, spans), spans_type)
            yield batch.select(["owner", "origin"]).append_column(
                "spans", spans.take(encoded.indices)
            )

    segments = segments.select("bucket", "owner", "origin", "copies", "content")
    schema = f"{segments.select('owner', 'origin').schema.toDDL()}, spans {SPANS_TYPE}"
    return (
        segments.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(scan_partition, schema)
    )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by bucket into batches of about ``ARRAY_BYTES``, without splitting any bucket."""
    pending: list[pa.RecordBatch] = []
    for chunk in split_batches(batches, "content"):
        batch = pa.concat_batches([*pending, chunk])
        buckets = batch["bucket"].to_numpy()
        sizes = pc.binary_length(batch["content"]).to_numpy()
        bucket_starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        batch_ids = (np.cumsum(sizes) - sizes)[bucket_starts] // ARRAY_BYTES
        boundaries = bucket_starts[
            np.flatnonzero(np.diff(batch_ids, prepend=-1))
        ].tolist()
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)
        pending = [batch.slice(boundaries[-1])]
    yield from pending


def _find_longest_repeats(
    texts: list[bytes], copies: np.ndarray, min_length: int, unit: Unit
) -> list[list[Span]]:
    """Return the spans of maximal repeats in each text, keeping only the longest at each start position."""
    suffix_array = SuffixArray(unit.symbols(texts), copies, min_length, unit.width)
    longest = np.zeros(len(suffix_array.offset), np.int64)
    for repeat in reversed(suffix_array.maximal_repeats()):
        longest[repeat.first : repeat.end] = repeat.length
    spans: list[list[Span]] = [[] for _ in texts]
    for text_index, start, length in np.stack(
        [suffix_array.text_no, suffix_array.offset, longest], axis=1
    )[longest > 0].tolist():
        spans[text_index].append((start, start + length))
    return spans


def _collect_spans_by_owner(segments: DataFrame) -> DataFrame:
    """Collect ``spans`` per owner, converting segment-relative offsets to owner-relative ones."""
    span = struct(
        *(
            (col("origin") + col(field)).cast("int").alias(field)
            for field in ("start", "end")
        )
    )
    spans = segments.select("owner", "origin", inline("spans"))
    return spans.groupBy("owner").agg(collect_set(span).alias("spans"))
