"""Detect and remove benchmark contamination in training documents.

The normalised benchmark items are indexed in a suffix automaton, and each document's words are streamed
through it. Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from callplan.llm.columns import (
    document_key,
    text_or_empty,
    unique_column_name,
    unwrap_rows,
    expand_struct,
    wrap_rows,
)
from callplan.llm.joins import attach
from callplan.llm.spans import (
    SPANS_TYPE,
    Span,
    total_span_length,
    merge_spans,
    split_around_spans,
)
from callplan.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from callplan.llm.tasks import WorkerSingleton, document_udf
from callplan.llm.window_screen import WindowPrefilter
from callplan.sources.scratch import materialize

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# Equivalent of WORD plus lowercasing for UTF-8 bytes: every separator maps to a space.
NORMALISATION_TABLE = bytes(
    byte if WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

HITS_TYPE = f"struct<runs: {SPANS_TYPE}, item_ids: array<string>>"

# A prefilter for this many item blocks uses about as much memory as the automaton for a single block.
BLOCKS_PER_SCREEN = 32

# The (id, text) pairs of the benchmark items indexed in one automaton.
ItemBlock = list[tuple[str, str]]


@dataclass(frozen=True)
class _MatchThresholds:
    """A match counts as a hit if it spans at least ``min_words`` words or ``min_share`` of the item."""

    min_words: int
    min_share: Fraction

    def automaton(self, block: ItemBlock) -> SuffixAutomaton:
        return SuffixAutomaton(list(self._items(block)))

    def screen(self, blocks: Sequence[ItemBlock]) -> WindowPrefilter:
        return WindowPrefilter(self._items(chain.from_iterable(blocks)))

    def _items(self, texts: Iterable[tuple[str, str]]) -> Iterator[BenchmarkItem]:
        for item_id, text in texts:
            if words := _normalised_words(text):
                yield BenchmarkItem(
                    item_id,
                    words,
                    min(self.min_words, math.ceil(self.min_share * len(words))),
                )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_item_share: float = 1.0,
    automaton_bytes: int = 2 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match documents against a ``benchmark`` with ``item_id`` and ``text`` columns.

    A word sequence shared with an item is a hit if it spans at least ``min_words`` words or ``min_item_share``
    of that item. Adds ``n_words``, ``n_hit`` (number of words in hits), ``item_ids`` (as sorted strings),
    ``hit_spans`` (in code points) and ``clean_text``, in which each span is replaced by a newline.

    Items are broadcast in blocks of about ``automaton_bytes`` of text, each using roughly 100 times that in
    worker memory. A single block needs no shuffle. Each batch of ``BLOCKS_PER_SCREEN`` additional blocks adds one
    scan that selects candidate texts by window hash, and the automata for those blocks read only the candidates.

    Null or empty text in either table has no words, and null text stays null. Long texts are not truncated.
    Items with the same id count once, and a null item id becomes the empty string. Each document produces
    one row regardless of its id. Existing output columns are overwritten and other columns are preserved.
    """
    if min_words < 1 or not 0 < min_item_share <= 1:
        raise ValueError(
            "min_words must be at least 1, and min_item_share above 0 and at most 1"
        )
    thresholds = _MatchThresholds(min_words, Fraction(str(min_item_share)))
    blocks = _partition_benchmark(benchmark, automaton_bytes)
    first_automaton = WorkerSingleton(
        documents.sparkSession, thresholds.automaton, next(blocks)
    )
    key = document_key(id_column, text_column)
    texts = documents.select(key.alias("key"), text_or_empty(text_column).alias("text"))
    other_hit_dfs = [
        hits
        for batch in batched(blocks, BLOCKS_PER_SCREEN)
        for hits in _scan_candidates(texts, batch, thresholds)
    ]

    def match_document(text: str | None, other_hits: list[dict] | None) -> tuple:
        words = _normalised_words(text or "")
        word_spans, item_ids = _find_hits(first_automaton.get(), words)
        for hits in other_hits or ():
            word_spans = merge_spans(
                [*word_spans, *((span["start"], span["end"]) for span in hits["runs"])]
            )
            item_ids = sorted({*item_ids, *hits["item_ids"]})
        if not word_spans:
            return len(words), 0, [], [], text
        word_offsets = [word.span() for word in WORD.finditer(text)]
        char_spans = [
            (word_offsets[start][0], word_offsets[end - 1][1])
            for start, end in word_spans
        ]
        return (
            len(words),
            total_span_length(word_spans),
            item_ids,
            char_spans,
            "\n".join(split_around_spans(text, char_spans)),
        )

    other_hits_column = unique_column_name(documents, "_other_hits")
    if other_hit_dfs:
        hits_by_key = (
            reduce(DataFrame.union, other_hit_dfs)
            .groupBy("key")
            .agg(collect_set("hits"))
        )
        documents = attach(documents, key, hits_by_key, other_hits_column)
    else:
        documents = documents.withColumn(
            other_hits_column, lit(None).cast(f"array<{HITS_TYPE}>")
        )
    result_schema = f"n_words long, n_hit long, item_ids array<string>, hit_spans {SPANS_TYPE}, clean_text string"
    match_result = document_udf(match_document, result_schema)(
        col(text_column).cast("string"), other_hits_column
    )
    return expand_struct(documents, match_result).drop(other_hits_column)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    **match_options,
) -> DataFrame:
    """Remove the spans found by ``find_contamination`` from each text, keeping the input columns.

    A document is dropped entirely if hits cover more than ``max_hit_share`` of its words.
    """
    annotated = find_contamination(
        wrap_rows(documents, id_column, text_column), benchmark, **match_options
    )
    return unwrap_rows(
        annotated.filter(col("n_hit") <= max_hit_share * col("n_words")),
        {text_column: "clean_text"},
    )


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[ItemBlock]:
    """Hash-partition the distinct items into blocks of about ``block_bytes``. Always yields at least one block."""
    items = benchmark.select(
        text_or_empty("item_id").alias("name"), text_or_empty("text").alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length(concat("name", "text")))).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_index in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("name", "text"), lit(n_blocks)) == block_index
        )
        yield [tuple(item) for item in block.collect()]


def _normalised_words(text: str) -> list[bytes]:
    return text.encode().translate(NORMALISATION_TABLE).split()


def _find_hits(
    automaton: SuffixAutomaton, words: list[bytes]
) -> tuple[list[Span], list[str]]:
    hits = list(automaton.occurrences(words))
    return merge_spans(hit[:2] for hit in hits), sorted(
        set().union(*(hit[2] for hit in hits))
    )


def _scan_candidates(
    texts: DataFrame, blocks: Sequence[ItemBlock], thresholds: _MatchThresholds
) -> list[DataFrame]:
    """Prefilter ``texts`` in a single scan and return one DataFrame of hits per block."""
    spark = texts.sparkSession
    prefilter = WorkerSingleton(spark, thresholds.screen, blocks)
    is_candidate = document_udf(
        lambda text: prefilter.get().suspects(_normalised_words(text)), "boolean"
    )
    candidates = materialize(texts.filter(is_candidate("text")))
    return [
        _scan(candidates, WorkerSingleton(spark, thresholds.automaton, block))
        for block in blocks
    ]


def _scan(texts: DataFrame, automaton: WorkerSingleton[SuffixAutomaton]) -> DataFrame:
    """Return the ``key`` and ``hits`` of each text that matches the automaton."""
    hits_udf = document_udf(
        lambda text: _find_hits(automaton.get(), _normalised_words(text)), HITS_TYPE
    )
    return texts.select("key", hits_udf("text").alias("hits")).filter(
        "size(hits.runs) > 0"
    )
