import math

import numpy as np
import pytest

from callplan.operators import sampling
from callplan.queries import features
from tests.support import rows


def make_labelled_df(spark, num_missed, num_reached, num_partitions=3):
    ids_df = spark.range(0, num_missed + num_reached, numPartitions=num_partitions)
    return ids_df.selectExpr("id AS visit_id", f"int(id >= {num_missed}) AS label")


@pytest.mark.parametrize(
    ("sizes", "test_sizes"),
    [
        ((7424, 2576), (742, 258)),
        ((21, 9), (2, 1)),
        ((10, 1), (2, 0)),
        ((0, 11), (0, 2)),
        ((1, 0), (1, 0)),
    ],
)
def test_split_has_exact_sizes(spark, sizes, test_sizes):
    split_df = sampling.stratified_split(make_labelled_df(spark, *sizes))
    assert sampling.get_class_sizes(split_df.filter("split = 'test'")) == test_sizes
    assert split_df.count() == sum(sizes)


def test_split_handles_empty_input(spark):
    assert sampling.stratified_split(make_labelled_df(spark, 0, 0)).isEmpty()


def test_split_fraction_avoids_float_rounding_error(spark):
    assert (
        sampling.stratified_split(make_labelled_df(spark, 100, 0), 0.07)
        .filter("split = 'test'")
        .count()
        == 7
    )


@pytest.mark.parametrize("sizes", [(900, 100), (3, 40), (5, 5), (8, 0)])
def test_undersampling_balances_classes_exactly(spark, sizes):
    assert (
        sampling.get_class_sizes(sampling.undersample(make_labelled_df(spark, *sizes)))
        == (min(sizes),) * 2
    )


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    baseline = rows(sampling.stratified_split(make_labelled_df(spark, 700, 300)))
    assert (
        rows(
            sampling.stratified_split(
                make_labelled_df(spark, 700, 300, 1).orderBy("label").repartition(5)
            )
        )
        == baseline
    )
    assert (
        rows(sampling.stratified_split(make_labelled_df(spark, 700, 300), seed=2))
        != baseline
    )


def test_folds_are_independent_of_bits_per_scan(spark, monkeypatch):
    expected = rows(
        sampling.assign_stratified_folds(make_labelled_df(spark, 3000, 500), 3)
    )
    monkeypatch.setattr(sampling, "BITS_PER_SCAN", 2)
    assert (
        rows(sampling.assign_stratified_folds(make_labelled_df(spark, 3000, 500), 3))
        == expected
    )


def test_split_is_uniform_across_visit_ids(spark):
    test_rows = rows(
        sampling.stratified_split(make_labelled_df(spark, 100_000, 0)).filter(
            "split = 'test'"
        ),
        "visit_id",
    )
    ids = np.ravel(test_rows)
    for buckets in (ids // 10_000, ids % 10):
        assert np.abs(np.bincount(buckets) - 1000).max() < 4 * math.sqrt(900)


def test_folds_are_balanced_and_first_fold_is_never_larger(spark):
    fold_counts_df = (
        sampling.assign_stratified_folds(make_labelled_df(spark, 103, 7), 5)
        .groupBy("label", "fold_no")
        .count()
    )
    assert [size for _, _, size in rows(fold_counts_df)] == [
        20,
        21,
        20,
        21,
        21,
        1,
        1,
        2,
        1,
        2,
    ]


def test_sampling_queries_preserve_all_clean_calls(spark, awkward_dir):
    labels_df = features.label_encode(spark, awkward_dir)
    split_df = features.stratified_split(spark, awkward_dir)
    sample_df = features.undersample(spark, awkward_dir)
    assert (
        rows(split_df, "visit_id", "label")
        == rows(sample_df, "visit_id", "label")
        == rows(labels_df)
    )
    assert split_df.filter("split = 'test'").count() == math.ceil(
        labels_df.count() / 10
    )
    assert (
        sampling.get_class_sizes(sample_df.filter("kept"))
        == (min(sampling.get_class_sizes(labels_df)),) * 2
    )
