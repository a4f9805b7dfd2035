"""Count each document's tokens without producing their ids.

A byte-level BPE tokenizer first splits a text into pre-tokens and never merges across them. Each
distinct pre-token in the corpus is therefore tokenized only once. A document's total is the sum of
its pre-tokens' token counts, weighted by their frequency in the document.
"""

import json
import math
import re
import sys
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    isnull,
    log2,
    octet_length,
    when,
    xxhash64,
)
from tokenizers import Regex, normalizers

from callplan.functions.arrays import to_lists
from callplan.llm.columns import document_key, text_or_empty
from callplan.llm.tasks import WorkerSingleton, split_batches
from callplan.llm.tokenizing import build_tokenizer
from callplan.sources.scratch import materialize

# Byte-level pre-tokenization regex, with placeholders for the letter, number and whitespace classes.
SPLIT_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
UNICODE_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# A task flushes its partial counts once it exceeds this many distinct pre-tokens.
MAX_COUNTER_SIZE = 500_000

# Together with the limit on the number of common pre-tokens, this bounds the broadcast size.
MAX_COMMON_PRE_TOKEN_BYTES = 64


class PreTokenizer:
    """Applies byte-level pre-tokenization and counts the BPE tokens in a pre-token."""

    def __init__(self, tokenizer_json: str, bmp_pattern: str, full_pattern: str):
        tokenizer = build_tokenizer(tokenizer_json)
        self._model = tokenizer.model
        self._to_alphabet = normalizers.ByteLevel()
        self._special = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._special_rule = re.compile(f"({special_pattern or '(?!)'})")
        self._basic_rule = re.compile(bmp_pattern)
        self._full_rule = re.compile(full_pattern)

    def split(self, text: str) -> list[str]:
        # Character classes within the Basic Multilingual Plane compile to bitmaps, which match several times faster.
        pattern = (
            self._basic_rule
            if len(text.encode("utf-16-le")) == 2 * len(text)
            else self._full_rule
        )
        parts = self._special_rule.split(text)
        pre_tokens = parts[1::2]
        for segment in parts[::2]:
            pre_tokens += pattern.findall(segment)
        return pre_tokens

    def n_pieces(self, pre_token: str) -> int:
        if pre_token in self._special:
            return 1
        return len(self._model.tokenize(self._to_alphabet.normalize_str(pre_token)))


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    common_pre_tokens: int = 400_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_bytes`` (UTF-8) and ``n_tokens``, given a byte-level tokenizer's JSON definition.

    Token counts for up to ``common_pre_tokens`` frequent pre-tokens are broadcast, so hot keys are joined and
    aggregated map-side and only rare pre-tokens need a shuffle join. This limit does not affect the result.

    No special tokens are added; one that appears in the text counts as a single token. Null or empty text has
    zero tokens, and long texts are not truncated. Each input row produces one output row, including duplicates
    and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    _check_byte_level(json.loads(tokenizer))
    pre_tokenizer = WorkerSingleton(
        documents.sparkSession,
        PreTokenizer,
        tokenizer,
        _build_split_pattern(0xFFFF),
        _build_split_pattern(sys.maxunicode),
    )
    texts = documents.select(
        document_key(id_column, text_column).alias("key"),
        text_or_empty(text_column).alias("text"),
    ).select("key.*", octet_length("text").alias("n_bytes"), "text")
    key_columns = ["id", "text_hash", "n_bytes"]

    vocabulary = materialize(
        _count_pieces(_count_pre_tokens(texts, pre_tokenizer), pre_tokenizer)
    )
    common = WorkerSingleton(
        documents.sparkSession,
        _as_dict,
        _collect_most_common(vocabulary, common_pre_tokens),
    )
    subtotals = _count_pre_tokens_per_row(texts, pre_tokenizer, common)
    # Subtotal rows have a null key and never match. Salt them by document to avoid skewing them into one task.
    salted_key = when(isnull("rare"), xxhash64(*key_columns)).otherwise(
        xxhash64("rare")
    )
    join_condition = (salted_key == xxhash64("pre_token")) & (
        col("rare") == col("pre_token")
    )
    totals = (
        subtotals.join(vocabulary, join_condition, "left")
        .groupBy(*key_columns)
        .agg(
            expr("count_if(rare IS NULL) AS copies"),
            expr("sum(amount * coalesce(n_pieces, 1)) AS total"),
        )
    )
    tokens_per_copy = array_repeat(expr("total div copies"), col("copies").cast("int"))
    return totals.select(
        col("id").alias(id_column),
        col("n_bytes").cast("long"),
        explode(tokens_per_copy).alias("n_tokens"),
    )


def _count_pre_tokens(
    texts: DataFrame, pre_tokenizer: WorkerSingleton[PreTokenizer]
) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``frequency``."""

    def flush_counts(counts: Counter) -> pa.RecordBatch:
        columns = [
            pa.array(list(counts), pa.string()),
            pa.array(list(counts.values()), pa.int64()),
        ]
        counts.clear()
        return pa.record_batch(columns, names=["pre_token", "frequency"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = pre_tokenizer.get().split
        counts = Counter()
        for block in split_batches(batches, "text"):
            for text in block["text"].to_pylist():
                counts.update(split(text))
            if len(counts) > MAX_COUNTER_SIZE:
                yield flush_counts(counts)
        yield flush_counts(counts)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "pre_token string, frequency long"
    )
    return partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )


def _count_pieces(
    vocabulary: DataFrame, pre_tokenizer: WorkerSingleton[PreTokenizer]
) -> DataFrame:
    @arrow_udf("long")
    def n_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(
            map(
                pre_tokenizer.get().n_pieces, pre_tokens.to_numpy(zero_copy_only=False)
            ),
            pa.int64(),
        )

    return vocabulary.withColumn("n_pieces", n_pieces("pre_token"))


def _collect_most_common(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` frequent, short pre-tokens. A histogram sets the cutoff to avoid a global sort."""
    candidates = vocabulary.filter(
        octet_length("pre_token") <= MAX_COMMON_PRE_TOKEN_BYTES
    )
    frequency_bucket = floor(8 * log2("frequency"))
    histogram = dict(
        sorted(candidates.groupBy(frequency_bucket).count().collect(), reverse=True)
    )
    top_buckets = [
        bucket
        for bucket, total in zip(histogram, accumulate(histogram.values()))
        if total <= limit
    ]
    return (
        candidates.filter(frequency_bucket.isin(top_buckets))
        .select("pre_token", "n_pieces")
        .toArrow()
    )


def _as_dict(common: pa.Table) -> dict[str, int]:
    return dict(zip(*to_lists(common, "pre_token", "n_pieces")))


def _count_pre_tokens_per_row(
    texts: DataFrame,
    pre_tokenizer: WorkerSingleton[PreTokenizer],
    common: WorkerSingleton[dict],
) -> DataFrame:
    """For each row, emit each ``rare`` pre-token's count, plus a null-keyed token subtotal for common pre-tokens."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = pre_tokenizer.get().split
        piece_lookup = common.get()
        for block in split_batches(batches, "text"):
            rare, amounts, rows_per_doc = [], [], []
            for text in block["text"].to_pylist():
                counts = Counter(split(text))
                piece_counts = list(map(piece_lookup.get, counts, repeat(0)))
                unmatched = [
                    pre_token
                    for pre_token, n_pieces in zip(counts, piece_counts)
                    if not n_pieces
                ]
                rare += [None, *unmatched]
                amounts += [
                    math.sumprod(piece_counts, counts.values()),
                    *map(counts.get, unmatched),
                ]
                rows_per_doc.append(1 + len(unmatched))
            exploded = block.drop_columns("text").take(
                np.repeat(np.arange(len(block)), rows_per_doc)
            )
            exploded = exploded.append_column("rare", pa.array(rare, pa.string()))
            yield exploded.append_column("amount", pa.array(amounts, pa.int64()))

    return texts.mapInArrow(
        count_partition,
        f"{texts.drop('text').schema.toDDL()}, rare string, amount long",
    )


def _check_byte_level(config: dict) -> None:
    pre_tokenizer_config = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer_config.get("type") != "ByteLevel"
        or pre_tokenizer_config["add_prefix_space"]
        or not pre_tokenizer_config.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "counting by pre-token needs a plain byte-level tokenizer without a normalizer"
        )


def _build_split_pattern(max_code_point: int) -> str:
    def format_ranges(ranges: list[tuple[int, int]]) -> str:
        return "".join(
            f"\\U{first:08x}-\\U{last:08x}"
            for first, last in ranges
            if first <= max_code_point
        )

    return SPLIT_PATTERN_TEMPLATE.format(
        **{
            name: format_ranges(_code_point_ranges(pattern))
            for name, pattern in UNICODE_CLASSES.items()
        }
    )


@cache
def _code_point_ranges(character_class: str) -> list[tuple[int, int]]:
    """Resolve a class to code point ranges using ``tokenizers``, whose Unicode version may differ from Python's."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    matching_chars = normalizers.Replace(
        Regex(f"[^{character_class}]+"), ""
    ).normalize_str(all_chars)
    code_points = np.frombuffer(matching_chars.encode("utf-32-le"), np.uint32)
    return [
        (int(run[0]), int(run[-1]))
        for run in np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    ]
