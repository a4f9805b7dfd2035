"""Row numbers and running totals over data that is too large to sort in one task.

Rows are range-partitioned. Each partition is processed independently and then offset by the
subtotals of the preceding partitions, which need only one row per partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from callplan.functions.numbers import collection_literal
from callplan.settings import get_shuffle_partitions
from callplan.sources.scratch import materialize

# monotonically_increasing_id stores a row's offset within its partition in these low bits.
PARTITION_OFFSET_MASK = 2**33 - 1


def with_row_number(
    frame: DataFrame, order: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in one shuffle. ``order`` must not have ties."""
    partitioned = materialize(
        frame.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": spark_partition_id(),
                name: monotonically_increasing_id().bitwiseAND(PARTITION_OFFSET_MASK),
            }
        )
    )
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = [first]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    offset = get(collection_literal(offsets, "array<bigint>"), "_range")
    return partitioned.withColumn(name, offset + col(name)).drop("_range")


def preceding_by_window(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """Add running sums and maxima over the preceding rows in each group. Each group must fit in one task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    columns = {
        name: coalesce(F.sum(expr).over(window), lit(0)) for name, expr in sums.items()
    }
    columns |= {name: F.max(expr).over(window) for name, expr in maxima.items()}
    return frame.withColumns(columns)


def preceding_by_range(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
    few_groups: bool = True,
) -> DataFrame:
    """Add the same columns as ``preceding_by_window`` for groups of any size.

    ``few_groups`` broadcasts the subtotals, so use it only when the number of groups is bounded.
    """
    partitioned = materialize(
        frame.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("_group", struct(*keys))
    partition_keys = ["_group", "_range"]
    carry_names = {name: f"_carried_{name}" for name in (*sums, *maxima)}

    subtotals = partitioned.groupBy(partition_keys).agg(
        *(F.sum(expr).alias(carry_names[name]) for name, expr in sums.items()),
        *(F.max(expr).alias(carry_names[name]) for name, expr in maxima.items()),
    )
    prefix_totals = preceding_by_window(
        subtotals,
        ["_group"],
        ["_range"],
        {carry_names[name]: col(carry_names[name]) for name in sums},
        {carry_names[name]: col(carry_names[name]) for name in maxima},
    )
    running_totals = {name: col(name) + col(carry_names[name]) for name in sums}
    running_totals |= {name: greatest(name, carry_names[name]) for name in maxima}
    # Reading the materialized table back loses its partitioning, so repartition to restore one task per range.
    repartitioned = partitioned.repartitionById(
        get_shuffle_partitions(frame.sparkSession), "_range"
    )
    return (
        preceding_by_window(repartitioned, partition_keys, order, sums, maxima)
        .join(broadcast(prefix_totals) if few_groups else prefix_totals, partition_keys)
        .withColumns(running_totals)
        .drop(*partition_keys, *carry_names.values())
    )
