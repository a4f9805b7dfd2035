"""Partition a corpus into shards of roughly equal byte size, clustered by metadata columns.

The shards are the leaves of a k-d tree. A node is split along its widest dimension at the byte-weighted
median, or at the matching quantile if it has an odd number of shards. Exact split points are found for all nodes
of a level at once by iteratively refining histograms. Only the tree and the histograms are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from callplan.functions.numbers import MAX_LONG, collection_literal
from callplan.llm.columns import text_or_empty, unwrap_rows
from callplan.operators.groups import left_join_lookup
from callplan.operators.ordering import preceding_by_window
from callplan.settings import TASK_ROWS, get_shuffle_partitions
from callplan.sources.scratch import materialize

# A row's sort key for a dimension is its coordinate followed by hashes of its text and id. The hashes break
# ties, so a skewed value or a group of duplicates too large for one child can be split across both.
COORDINATE_BITS, TEXT_BITS, ID_BITS = 20, 14, 28

# Total histogram bins collected per pass, shared by the nodes of a level, and the minimum bins per node.
HISTOGRAM_CELLS, MIN_BINS = 2**15, 16


@dataclass
class _Split:
    """Search state for a node's split point. Keys up to ``cut`` go left; the right child starts at shard ``middle``.

    ``low`` and ``high`` bound the candidate keys, and ``missing`` is how many bytes of that range should go left.
    """

    dimension: int
    middle: int
    low: int
    high: int
    missing: float
    cut: int | None = None

    def narrow(self, bins: list[tuple[int, int, int]]) -> None:
        """Narrow the search to the (min key, max key, bytes) bin that contains the split point."""
        *leading_bins, (self.low, self.high, bin_bytes) = sorted(bins)
        for candidate in leading_bins:
            if self.missing < candidate[2]:
                self.low, self.high, bin_bytes = candidate
                break
            self.missing -= candidate[2]
        if self.low == self.high:
            self.cut = self.low if self.missing >= bin_bytes / 2 else self.low - 1


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    n_shards: int | None = None,
    target_bytes: int = 1 << 30,
    row_overhead_bytes: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus ``row_overhead_bytes``) and zero-based ``shard`` and ``slot`` columns.

    If ``n_shards`` is omitted, it is derived from ``target_bytes``. Shard sizes differ from the mean by at most
    the size of the largest document, so a very long one can leave an adjacent shard empty. Slots are contiguous
    and order each shard pseudorandomly. Numeric and temporal ``dimensions`` preserve their ordering; other
    types are hashed, which only co-locates equal values.

    Null text counts as zero bytes, and null, NaN and infinite values map to the low end of their dimension.
    Ties are broken by text, then by id, which may be null; rows that match on all three share a shard but get
    distinct slots. Existing columns are preserved unless an output replaces them. Empty input returns no rows.
    """
    if not dimensions or target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive number of shards and of target bytes"
        )
    text = text_or_empty(text_column)
    row_hash = shiftrightunsigned(xxhash64(id_column, text), 1)
    tiebreaker = (
        shiftleft(_top_bits(xxhash64(text), TEXT_BITS), ID_BITS) + row_hash % 2**ID_BITS
    )
    keys = [
        shiftleft(coord, TEXT_BITS + ID_BITS) + tiebreaker
        for coord in _scale_dimensions(documents, dimensions)
    ]
    rows = documents.select(
        struct("*").alias("row"),
        (octet_length(text).cast("long") + row_overhead_bytes).alias("size"),
        array(keys).alias("keys"),
        row_hash.alias("draw"),
        lit(0).alias("shard"),
    )
    points = materialize(rows.drop("row"))
    n_rows, total_bytes = points.agg(count("*"), zeroifnull(F.sum("size"))).first()
    n_shards = n_shards or max(1, math.ceil(total_bytes / target_bytes))

    # Map each node, identified by its first shard, to the exclusive end of its shard range.
    node_ends = {0: n_shards}
    while splits := _find_level_splits(
        points, len(dimensions), node_ends, total_bytes / n_shards
    ):
        points = _apply_splits(points, splits)
        rows = _apply_splits(rows, splits)
        for node, split in splits.items():
            node_ends[node], node_ends[split.middle] = split.middle, node_ends[node]

    spark = documents.sparkSession
    n_buckets = math.ceil(
        max(n_rows / TASK_ROWS.of(spark), 8 * get_shuffle_partitions(spark)) / n_shards
    )
    return unwrap_rows(
        _with_slots(rows, points, n_buckets),
        {name: name for name in ("size", "shard", "slot")},
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _top_bits(hash_value: Column, n_bits: int) -> Column:
    return shiftrightunsigned(hash_value, 64 - n_bits)


def _scale_dimensions(documents: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Min-max scale each dimension to the same integer range, so that their widths are comparable."""
    values = []
    for name, field in zip(dimensions, documents.select(*dimensions).schema):
        if isinstance(field.dataType, NumericType):
            number = col(name).cast("double")
            values.append(when(F.abs(number) < math.inf, number / 2))
        elif isinstance(field.dataType, DateType | TimestampType | TimestampNTZType):
            values.append(col(name).cast("timestamp").cast("double"))
        else:
            values.append(when(isnotnull(name), xxhash64(name).cast("double")))
    min_max_aggs = (
        array(zeroifnull(F.min(value)), zeroifnull(F.max(value))) for value in values
    )
    ranges = documents.agg(*min_max_aggs).first()
    normalized = (
        try_divide(value - lit(low), lit(high) - lit(low))
        for value, (low, high) in zip(values, ranges)
    )
    return [
        zeroifnull(floor(fraction * (2**COORDINATE_BITS - 1)))
        for fraction in normalized
    ]


def _find_level_splits(
    points: DataFrame, n_dimensions: int, node_ends: dict[int, int], shard_bytes: float
) -> dict[int, _Split]:
    """Compute the split for every non-empty node that covers more than one shard."""
    if all(end - start == 1 for start, end in node_ends.items()):
        return {}
    keys = [col("keys")[dimension] for dimension in range(n_dimensions)]
    node_stats = points.groupBy("shard").agg(
        F.sum("size"), array([array(F.min(key), F.max(key)) for key in keys])
    )
    splits, preceding_bytes = {}, 0
    for node, node_bytes, bounds in sorted(node_stats.collect()):
        if node_ends[node] - node > 1:
            middle = (node + node_ends[node]) // 2
            widest = max(
                range(n_dimensions),
                key=lambda dimension: bounds[dimension][1] - bounds[dimension][0],
            )
            # Target the boundary's global byte offset, so that errors do not accumulate across levels.
            splits[node] = _Split(
                widest,
                middle,
                *bounds[widest],
                missing=middle * shard_bytes - preceding_bytes,
            )
        preceding_bytes += node_bytes

    while pending := {
        node: split for node, split in splits.items() if split.cut is None
    }:
        n_bins = max(MIN_BINS, HISTOGRAM_CELLS // len(pending))
        key = get("keys", _split_attribute(pending, "dimension", 0).cast("int"))
        low = _split_attribute(pending, "low", 0)
        high = _split_attribute(pending, "high", -1)
        with_bounds = points.select(
            "shard", "size", key.alias("key"), low.alias("low"), high.alias("high")
        )
        bin_expr = expr(
            f"IF(key BETWEEN low AND high, (key - low) div ((high - low) div {n_bins} + 1), NULL)"
        )
        histogram = with_bounds.groupBy("shard", bin_expr).agg(
            F.min("key"), F.max("key"), F.sum("size")
        )
        bins_by_node = defaultdict(list)
        for node, bin_index, *bin_stats in histogram.collect():
            if bin_index is not None:
                bins_by_node[node].append(tuple(bin_stats))
        for node, split in pending.items():
            split.narrow(bins_by_node[node])
    return splits


def _split_attribute(splits: dict[int, _Split], attribute: str, default: int) -> Column:
    """Look up a split attribute for each row's node, falling back to ``default`` if the node has no split."""
    values = [
        getattr(splits[node], attribute) if node in splits else default
        for node in range(max(splits) + 1)
    ]
    return coalesce(
        get(collection_literal(values, "array<long>"), "shard"), lit(default)
    )


def _apply_splits(rows: DataFrame, splits: dict[int, _Split]) -> DataFrame:
    goes_right = get(
        "keys", _split_attribute(splits, "dimension", 0).cast("int")
    ) > _split_attribute(splits, "cut", MAX_LONG)
    right_child = _split_attribute(splits, "middle", 0).cast("int")
    return rows.withColumn(
        "shard", when(goes_right, right_child).otherwise(col("shard"))
    )


def _with_slots(rows: DataFrame, points: DataFrame, n_buckets: int) -> DataFrame:
    """Number each shard's rows in ``draw`` (row hash) order, using range buckets to spread the work across tasks."""
    bucket = expr(f"draw div {MAX_LONG // n_buckets}").alias("cell")
    counts = points.groupBy("shard", bucket).count()
    offsets = materialize(
        preceding_by_window(
            counts, ["shard"], ["cell"], {"offset": col("count")}, {}
        ).drop("count")
    )
    local_index = (
        row_number().over(Window.partitionBy("shard", "cell").orderBy("draw", "keys"))
        - 1
    )
    return left_join_lookup(
        rows.select("*", bucket), offsets, "shard", "cell"
    ).withColumn("slot", col("offset") + local_index)
