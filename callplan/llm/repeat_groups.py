"""Find the full-length maximal repeats in a corpus, with all their occurrences.

The search in ``repeats`` truncates repeats at segment boundaries, which is sufficient for removal. This module
takes the few suffixes that start a left-diverse repeat and sorts them globally over their full repeated length.
Blocks of that suffix array are scanned in parallel, and a second pass resolves the intervals that span blocks.
"""

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from callplan.llm.columns import digest
from callplan.llm.joins import inner_join_lookup
from callplan.llm.repeats import BUCKET_BYTES, RepeatSearch, prepare_search_texts
from callplan.llm.spans import merge_spans
from callplan.llm.suffix_array import (
    DIVERSE,
    Repeat,
    SuffixRange,
    scan_intervals,
    build_singleton_ranges,
)
from callplan.llm.tasks import document_udf
from callplan.operators.groups import Groups, left_join_lookup
from callplan.operators.ordering import with_row_number
from callplan.sources.scratch import materialize

# Scan output rows are either repeats (``length`` is set) or unresolved suffix ranges (``family`` is set).
SCAN_NUMERIC_COLUMNS = (*SuffixRange._fields, "length")
SCAN_SCHEMA = ", ".join(
    [*(f"{name} long" for name in SCAN_NUMERIC_COLUMNS), "family binary"]
)


def find_repeat_groups(
    documents: DataFrame,
    min_length: int = 400,
    bucket_bytes: int = BUCKET_BYTES,
    block_size: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per maximal repeat occurrence: ``repeat_id``, document id, and ``start``/``end`` byte offsets.

    A maximal repeat has at least ``min_length`` bytes and cannot be extended in either direction without losing
    an occurrence. Repeats can be nested, so a large group of near-duplicates produces far more rows than it has
    bytes. ``bucket_bytes`` and ``block_size`` (in suffixes) only limit task size. Edge cases are handled as in
    ``remove_repeats``.
    """
    texts = prepare_search_texts(documents, id_column, text_column)
    occurrences = materialize(
        _find_left_diverse_suffixes(
            texts, RepeatSearch(min_length, bucket_bytes, merged=False)
        )
    )
    distinct_suffixes = occurrences.groupBy("suffix_key", "family").agg(
        first("suffix").alias("suffix"),
        _common_byte(F.min("before"), F.max("before")),
        count("*").alias("n"),
    )
    # Emit two entries for a suffix with multiple occurrences, so the scan detects it as a repeat.
    entries = distinct_suffixes.withColumn(
        "entry", explode(sequence(lit(1), least("n", lit(2))))
    )
    ranked = with_row_number(entries, ["family", "suffix", "entry"], "rank", first=0)

    repeats = _scan_in_blocks(ranked, block_size).filter(col("length") >= min_length)
    # Explode ranks in two steps to avoid skew: no single task has to expand all the ranks of a very frequent repeat.
    chunks = repeats.selectExpr(
        "*", f"explode(sequence(first, end - 1, {block_size})) AS part"
    ).repartition("part")
    members = chunks.selectExpr(
        "concat(first, '-', length) AS repeat_id",
        "length",
        f"explode(sequence(part, least(part + {block_size}, end) - 1)) AS rank",
    )
    members = left_join_lookup(
        materialize(members),
        ranked.filter("entry = 1").select("rank", "suffix_key"),
        "rank",
    )
    return members.join(occurrences, "suffix_key").select(
        "repeat_id",
        col("owner.id").alias(id_column),
        "start",
        expr("int(start + length)").alias("end"),
    )


def _common_byte(min_byte: Column, max_byte: Column) -> Column:
    return when(min_byte == max_byte, min_byte).otherwise(DIVERSE).alias("before")


def _find_left_diverse_suffixes(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return the start positions of maximal repeats, each with its ``suffix`` truncated to the repeated region.

    Suffixes in the same ``family`` share their first ``min_length`` bytes.
    """
    min_length = search.min_length

    def extract_suffix_metadata(content: bytes, spans: list[dict]) -> list[tuple]:
        merged_ends = [
            end
            for _, end in merge_spans((span["start"], span["end"]) for span in spans)
        ]
        return [
            (
                start,
                merged_ends[bisect_right(merged_ends, start)],
                content[start - 1] if start else DIVERSE,
                xxh3_128_digest(content[start : start + min_length]),
            )
            for start in {span["start"] for span in spans}
        ]

    metadata_udf = document_udf(
        extract_suffix_metadata,
        "array<struct<start: int, end: int, before: int, family: binary>>",
    )
    matched_texts = inner_join_lookup(texts, search.by_owner(texts), "owner")
    starts = materialize(
        matched_texts.select("owner", metadata_udf("content", "spans").alias("starts"))
    )
    starts = starts.select("owner", inline("starts"))
    starts = Groups.of(starts, "family").totals(
        starts, lowest=F.min("before"), highest=F.max("before")
    )
    left_diverse = starts.filter(_common_byte(col("lowest"), col("highest")) == DIVERSE)
    starts_by_owner = left_diverse.groupBy("owner").agg(
        collect_set(struct("start", "end", "before", "family")).alias("starts")
    )
    suffixes = inner_join_lookup(texts, starts_by_owner, "owner").select(
        "owner", "content", inline("starts")
    )
    suffixes = suffixes.withColumn(
        "suffix", expr("substring(content, start + 1, end - start)")
    ).drop("content", "end")
    return suffixes.withColumn("suffix_key", digest(col("suffix")))


def _scan_in_blocks(ranked: DataFrame, block_size: int) -> DataFrame:
    """Return the ``first`` rank, ``end`` rank and ``length`` of every left-diverse interval."""

    def scan_block(key: tuple[pa.Scalar], suffixes: pa.Table) -> pa.Table:
        columns = suffixes.sort_by("rank").to_pydict()
        ranges = build_singleton_ranges(
            columns["suffix"], columns["before"], columns["rank"][0]
        )
        repeats, unresolved = scan_intervals(
            r for r in ranges if r.first // block_size == key[0].as_py()
        )
        family_by_rank = dict(zip(columns["rank"], columns["family"]))
        return _to_scan_table(
            repeats,
            [{**r._asdict(), "family": family_by_rank[r.first]} for r in unresolved],
        )

    def scan_unresolved(ranges: pa.Table) -> pa.Table:
        sorted_rows = ranges.sort_by("first").select(SuffixRange._fields).to_pylist()
        return _to_scan_table(
            scan_intervals(SuffixRange(**row) for row in sorted_rows)[0], []
        )

    # Pad each block with one suffix on either side, to compute the longest common prefixes at its boundaries.
    block_ids = expr(
        f"array_distinct(array(greatest(rank - 1, 0) div {block_size}, rank div {block_size}, (rank + 1) div {block_size}))"
    )
    blocks = ranked.select(
        "rank", "suffix", "before", "family", explode(block_ids).alias("block")
    )
    scanned = materialize(blocks.groupBy("block").applyInArrow(scan_block, SCAN_SCHEMA))
    cross_block = (
        scanned.filter("length IS NULL")
        .groupBy("family")
        .applyInArrow(scan_unresolved, SCAN_SCHEMA)
    )
    return scanned.union(cross_block).select(*Repeat._fields)


def _to_scan_table(repeats: list[Repeat], unresolved: list[dict]) -> pa.Table:
    schema = pa.schema(
        [
            *((name, pa.int64()) for name in SCAN_NUMERIC_COLUMNS),
            ("family", pa.binary()),
        ]
    )
    return pa.Table.from_pylist(
        [*(repeat._asdict() for repeat in repeats), *unresolved], schema
    )
