"""Skew-aware group aggregates, running totals and lookup joins.

A window is the cheapest way to add a group aggregate to each row, but like a shuffle join it sends the
whole group to one task. A shared login or a switchboard can account for a third of a call log.
``Groups`` detects these hot keys first and handles their rows separately, with the same result.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from callplan.operators.ordering import preceding_by_range, preceding_by_window
from callplan.settings import BROADCAST_BYTES, TASK_ROWS, get_shuffle_partitions
from callplan.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Maximum number of hot keys to collect and broadcast. If there are more, all remaining keys are salted.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key that is exactly at the per-task row limit.
PROBE_ROWS = 200


@dataclass(frozen=True)
class Groups:
    """Grouping columns and the hashes of their hot keys, which have too many rows for one task.

    The hot keys affect only the execution strategy, never the result, so they can be estimated from a
    sample and reused for any table derived from the sampled one. If there are too many hot keys to list,
    ``pieces`` is the number of salt buckets needed for the largest remaining group.
    """

    keys: tuple[str, ...]
    hot: tuple[int, ...] = ()
    pieces: int = 1

    @classmethod
    def of(cls, frame: DataFrame, *keys: str) -> "Groups":
        """Detect hot keys in one scan of the ``keys`` columns."""
        return cls.several(frame, keys)[0]

    @classmethod
    def several(cls, frame: DataFrame, *key_sets: Sequence[str]) -> list["Groups"]:
        """Detect the hot keys of several groupings in one scan."""
        max_rows = TASK_ROWS.of(frame.sparkSession)
        fraction = min(1.0, PROBE_ROWS / max_rows)
        hashes = array([xxhash64(*keys) for keys in key_sets])
        hot_keys = (
            frame.sample(fraction, seed=0)
            .select(posexplode(hashes).alias("grouping", "key"))
            .groupBy("grouping", "key")
            .count()
            .filter(col("count") > max_rows * fraction)
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS + 1)
        )
        n_buckets = (
            math.ceil(hot_keys.pop()["count"] / (max_rows * fraction))
            if len(hot_keys) > MAX_HOT_KEYS
            else 1
        )
        if hot_keys:
            logger.info("spreading %d hot keys of %s", len(hot_keys), key_sets)
        return [
            cls(
                tuple(keys),
                tuple(row.key for row in hot_keys if row.grouping == index),
                n_buckets,
            )
            for index, keys in enumerate(key_sets)
        ]

    def pin(self, frame: DataFrame) -> DataFrame:
        """Materialize an expensive input if it has hot keys, since the default and hot-key paths both read it."""
        return materialize(frame) if self.hot else frame

    def totals(self, frame: DataFrame, **aggregates: Column) -> DataFrame:
        """Add each row's group aggregates as new columns. Rows with hot keys are not shuffled."""
        window = Window.partitionBy(*self.keys)

        def agg_by_window(rows: DataFrame) -> DataFrame:
            return rows.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )

        def agg_by_join(rows: DataFrame, join: Callable[..., DataFrame]) -> DataFrame:
            # A struct join key is null-safe, which matches how windows group null keys.
            keyed = rows.withColumn("_group", struct(*self.keys))
            totals = keyed.groupBy("_group").agg(
                *(expr.alias(name) for name, expr in aggregates.items())
            )
            return join(keyed, totals, ["_group"]).drop("_group")

        default_fn = (
            agg_by_window
            if self.pieces == 1
            else partial(agg_by_join, join=self._shuffle_join)
        )
        return self._route(
            frame, default_fn, partial(agg_by_join, join=_broadcast_join)
        )

    def preceding(
        self,
        frame: DataFrame,
        order: Sequence[Column | str],
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums (initially 0) and maxima (initially null) over the preceding rows in each group."""
        args = self.keys, order, sums or {}, maxima or {}
        default_fn = (
            preceding_by_window
            if self.pieces == 1
            else partial(preceding_by_range, few_groups=False)
        )
        return self._route(
            frame,
            lambda rows: default_fn(rows, *args),
            lambda rows: preceding_by_range(rows, *args),
        )

    def join(self, frame: DataFrame, table: DataFrame) -> DataFrame:
        """Left-join a table of any size that has at most one row per key."""
        keys = list(self.keys)

        def join_hot_keys(rows: DataFrame) -> DataFrame:
            # Cast the join keys first, because equal numbers of different types hash differently.
            cast_table = table.withColumns(
                {key: col(key).try_cast(rows.schema[key].dataType) for key in keys}
            )
            return _broadcast_join(rows, cast_table.filter(self._is_hot()), keys)

        return self._route(
            frame, lambda rows: self._shuffle_join(rows, table, keys), join_hot_keys
        )

    def _shuffle_join(
        self, frame: DataFrame, table: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Left-join ``table``, replicating its rows across each key's salt buckets when salting is needed."""
        if self.pieces == 1:
            return frame.join(table, keys, "left")
        salted = materialize(
            frame.withColumn("_piece", monotonically_increasing_id() % self.pieces)
        )
        replicated = salted.select(*keys, "_piece").distinct().join(table, keys)
        return salted.join(replicated, [*keys, "_piece"], "left").drop("_piece")

    def _route(
        self,
        frame: DataFrame,
        default_fn: Callable[[DataFrame], DataFrame],
        hot_key_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if not self.hot:
            return default_fn(frame)
        is_hot = self._is_hot()
        return default_fn(frame.filter(~is_hot)).unionByName(
            hot_key_fn(frame.filter(is_hot))
        )

    def _is_hot(self) -> Column:
        keys = ", ".join(f"`{key}`" for key in self.keys)
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.hot)
        return F.expr(f"xxhash64({keys}) IN ({hashes})")


def _broadcast_join(frame: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    return frame.join(broadcast(table), keys, "left")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the estimated size of a stored or materialized table is within the broadcast threshold."""
    row_bytes = reduce(
        add,
        (_estimate_bytes(table[field.name], field.dataType) for field in table.schema),
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES.of(
        table.sparkSession
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    base_bytes = lit(16).cast("long")
    match data_type:
        case StringType() | BinaryType():
            return base_bytes + zeroifnull(octet_length(value))
        case ArrayType(elementType=NumericType()):
            return base_bytes + zeroifnull(array_size(value)) * 8
        case ArrayType(elementType=element):
            return coalesce(
                aggregate(
                    value, base_bytes, lambda acc, x: acc + _estimate_bytes(x, element)
                ),
                base_bytes,
            )
        case StructType():
            return reduce(
                add,
                (
                    _estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
            )
    return base_bytes


def left_join_lookup(
    frame: DataFrame, table: DataFrame, *keys: str, small: bool | None = None
) -> DataFrame:
    """Left-join a table with one row per key, using a broadcast if it is small or else a skew-aware shuffle.

    Pass ``small`` to reuse an earlier ``fits_broadcast`` result. The shuffle join reads ``frame`` up to
    three times, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(table) if small is None else small:
        return _broadcast_join(frame, table, list(keys))
    return Groups.of(frame, *keys).join(frame, table)


def group_across_partitions(frame: DataFrame, *keys: str) -> GroupedData:
    """Group for compute-heavy work, assigning partitions round-robin by the last key, which must be an integer.

    Otherwise Spark would coalesce partitions that are small in bytes, and hashing would put several groups in one.
    """
    n_partitions = get_shuffle_partitions(frame.sparkSession)
    *prefix_keys, index_key = keys
    partition_id = (
        xxhash64(lit(0), *prefix_keys) % n_partitions + col(index_key) % n_partitions
    ).cast("int")
    return (
        frame.withColumn("_task", partition_id)
        .repartitionById(n_partitions, "_task")
        .groupBy("_task", *keys)
    )
