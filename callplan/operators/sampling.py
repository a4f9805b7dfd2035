"""Exact-size random splits and samples that do not depend on row order or partitioning.

Each row gets a seeded hash of its unique ID. Selecting exactly k rows of a class then only requires
the class's k-th smallest hash, which is found with a few small histograms, without sorting or
shuffling the rows. The result is a plain column expression.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add, or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

SEED = 1
TEST_FRACTION = Fraction(1, 10)

RANDOM_BITS = 63
BITS_PER_SCAN = 12

ClassSizes = Mapping[int, int]


def draw(salt: str, seed: int, *keys: Column | str) -> Column:
    """Hash the keys to a uniform 63-bit integer, independent across salts and seeds."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *keys), 1)


def get_class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the row counts for ``label`` 0 and ``label`` 1."""
    n_negative, n_positive = df.agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    ).first()
    return n_negative, n_positive


def stratified_split(
    df: DataFrame,
    test_share: Fraction | float = TEST_FRACTION,
    seed: int = SEED,
    key: str = "visit_id",
) -> DataFrame:
    """Add a train/test ``split`` column with exactly ``ceil(n * test_share)`` test rows, stratified by label."""
    fraction = Fraction(str(test_share))
    if not 0 <= fraction <= 1:
        raise ValueError(f"test_share must be between 0 and 1, got {test_share}")

    def get_cutoffs(sizes: ClassSizes) -> dict[int, list[int]]:
        n_test = math.ceil(sum(sizes.values()) * fraction)
        return {
            label: [quota]
            for label, quota in _allocate_by_largest_remainder(sizes, n_test).items()
        }

    bucket = assign_stratified_buckets(df, draw("split", seed, key), get_cutoffs)
    return df.withColumn("split", when(bucket == 0, "test").otherwise("train"))


def build_undersampling_mask(
    df: DataFrame, seed: int = SEED, key: str = "visit_id"
) -> Column:
    """Return a boolean mask that selects as many rows from each class of ``df`` as the minority class has."""

    def get_cutoffs(sizes: ClassSizes) -> dict[int, list[int]]:
        return {label: [min(sizes.get(0, 0), sizes.get(1, 0))] for label in sizes}

    return (
        assign_stratified_buckets(df, draw("undersample", seed, key), get_cutoffs) == 0
    )


def undersample(df: DataFrame, seed: int = SEED, key: str = "visit_id") -> DataFrame:
    """Undersample the majority class to the size of the minority class."""
    return df.where(build_undersampling_mask(df, seed, key))


def assign_stratified_folds(
    df: DataFrame, n_folds: int, seed: int = SEED, key: str = "visit_id"
) -> DataFrame:
    """Add a 1-based ``fold_no``. Within a class, fold sizes differ by at most 1 and no fold is smaller than fold 1."""

    def get_cutoffs(sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            label: [size * fold // n_folds for fold in range(1, n_folds)]
            for label, size in sizes.items()
        }

    return df.withColumn(
        "fold_no",
        assign_stratified_buckets(df, draw("fold", seed, key), get_cutoffs) + 1,
    )


def assign_stratified_buckets(
    df: DataFrame,
    row_hash: Column,
    get_cutoffs: Callable[[ClassSizes], Mapping[int, Sequence[int]]],
) -> Column:
    """Return each row's 0-based bucket index, splitting each class in ``row_hash`` order.

    ``get_cutoffs`` takes the class sizes and returns, per class, the number of rows before each bucket boundary.
    """
    hashes = df.select("label", row_hash.alias("draw"))
    shift = RANDOM_BITS - BITS_PER_SCAN
    histogram = _compute_histogram(hashes, shift)
    sizes = {
        int(label): int(size)
        for label, size in histogram.groupby("label")["count"].sum().items()
    }
    cutoffs = [
        (label, rank)
        for label, ranks in get_cutoffs(sizes).items()
        for rank in ranks
        if rank < sizes[label]
    ]
    searches = [
        _Search(label, rank).narrow(histogram, shift) for label, rank in cutoffs
    ]

    while searches and shift > 0:
        exceeds_row_limit = max(search.rows for search in searches) > 2**BITS_PER_SCAN
        shift = max(shift - BITS_PER_SCAN, 0) if exceeds_row_limit else 0
        histogram = _compute_histogram(
            hashes.where(reduce(or_, (search.covers() for search in searches))), shift
        )
        searches = [search.narrow(histogram, shift) for search in searches]

    cutoff_flags = (
        ((col("label") == search.label) & (row_hash >= search.low)).cast("int")
        for search in searches
    )
    return reduce(add, cutoff_flags, lit(0))


@dataclass(frozen=True)
class _Search:
    """The hash range known to contain a class's target hash. ``rank`` counts the smaller hashes in the range."""

    label: int
    rank: int
    low: int = 0
    high: int = 2**RANDOM_BITS - 1
    rows: int = 0

    def covers(self) -> Column:
        return (col("label") == self.label) & col("draw").between(self.low, self.high)

    def narrow(self, histogram: pd.DataFrame, shift: int) -> "_Search":
        in_range = histogram["bucket"].between(self.low >> shift, self.high >> shift)
        buckets = histogram[in_range & (histogram["label"] == self.label)].sort_values(
            "bucket"
        )
        counts = buckets["count"].to_numpy()
        bucket_index = counts.cumsum().searchsorted(self.rank, side="right")
        low = int(buckets["bucket"].iloc[bucket_index]) << shift
        rank = self.rank - int(counts[:bucket_index].sum())
        return _Search(
            self.label, rank, low, low + 2**shift - 1, int(counts[bucket_index])
        )


def _compute_histogram(hashes: DataFrame, shift: int) -> pd.DataFrame:
    """Collect row counts by label and hash bucket, with at most ``2**BITS_PER_SCAN`` buckets per search range."""
    bucket = shiftright("draw", shift).alias("bucket")
    return hashes.groupBy("label", bucket).count().toArrow().to_pandas()


def _allocate_by_largest_remainder(sizes: ClassSizes, n_samples: int) -> dict[int, int]:
    """Allocate ``n_samples`` across classes in proportion to their sizes."""
    total = sum(sizes.values())
    quotas = {label: n_samples * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(n_samples * sizes[label] % total), label)
    )
    for label in by_remainder[: n_samples - sum(quotas.values())]:
        quotas[label] += 1
    return quotas
