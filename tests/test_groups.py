"""Test that skew handling and distributed ordering match the unoptimized results while keeping partitions small."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, sort_array

from callplan.operators.components import connected_components
from callplan.operators.groups import Groups, fits_broadcast, left_join_lookup
from callplan.operators.ordering import with_row_number
from callplan.settings import BROADCAST_BYTES, TASK_ROWS
from tests.support import configured, rows

NUM_ROWS = 3000
SKEWED_KEY_EXPR = (
    "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 10 = 1 THEN NULL ELSE id DIV 8 END AS key"
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which 50% of the rows have key -1 and 10% have a null key."""
    return spark.range(0, NUM_ROWS, numPartitions=4).selectExpr(
        "id", SKEWED_KEY_EXPR, "pmod(hash(id), 1000) AS value"
    )


def get_max_partition_size(df) -> int:
    return max(df.rdd.glom().map(len).collect())


OPERATIONS = {
    "totals": lambda groups, df: groups.totals(df, n=count("*"), top=F.max("value")),
    "preceding": lambda groups, df: groups.preceding(
        df,
        [desc("value"), "id"],
        sums={"total": col("value")},
        maxima={"latest": col("id")},
    ),
    "join": lambda groups, df: groups.join(
        df, df.filter("key % 3 <> 0").groupBy("key").count()
    ),
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_hot_keys_are_split_across_partitions_without_changing_result(
    skewed, cramped, name
):
    groups = Groups.of(skewed, "key")
    skew_aware_df = OPERATIONS[name](groups, skewed)
    baseline_df = OPERATIONS[name](Groups(("key",)), skewed)
    assert len(groups.hot) == 2
    assert rows(skew_aware_df) == rows(baseline_df)
    assert (
        get_max_partition_size(skew_aware_df)
        < NUM_ROWS / 4
        < get_max_partition_size(baseline_df)
    )


@pytest.mark.parametrize("name", OPERATIONS)
def test_hot_keys_beyond_max_hot_keys_are_still_split(
    skewed, cramped, monkeypatch, name
):
    monkeypatch.setattr("callplan.operators.groups.MAX_HOT_KEYS", 0)
    skew_aware_df, baseline_df = (
        OPERATIONS[name](groups, skewed)
        for groups in (Groups.of(skewed, "key"), Groups(("key",)))
    )
    assert rows(skew_aware_df, *baseline_df.columns) == rows(baseline_df)
    assert (
        get_max_partition_size(skew_aware_df)
        < NUM_ROWS / 2
        <= get_max_partition_size(baseline_df)
    )


def test_broadcast_size_check_includes_nested_columns(spark):
    nested_df = spark.range(1).selectExpr(
        "array(named_struct('bytes', binary(repeat('x', 2000)))) AS values"
    )
    with configured(spark, {BROADCAST_BYTES.key: 1000}):
        assert not fits_broadcast(nested_df)


def test_skew_join_matches_keys_of_different_numeric_types(spark, skewed, cramped):
    lookup_df = spark.createDataFrame(
        [(-1, "hot"), (0, "cold")], "key int, name string"
    )
    assert rows(left_join_lookup(skewed, lookup_df, "key"), "id", "name") == rows(
        skewed.join(lookup_df, "key", "left"), "id", "name"
    )


def test_sampling_detects_hot_keys_per_grouping(spark):
    df = spark.range(300_000).selectExpr("id", SKEWED_KEY_EXPR)
    with configured(spark, {TASK_ROWS.key: 60_000}):
        by_key, by_id = Groups.several(df, ["key"], ["id"])
    assert (len(by_key.hot), len(by_id.hot)) == (1, 0)


def test_lookup_is_broadcast_only_below_size_threshold(spark, capsys):
    facts_df = spark.range(10)
    small_df, large_df = (
        spark.range(5).selectExpr("id", f"repeat('x', {length}) AS text")
        for length in (1, 500)
    )
    with configured(
        spark, {BROADCAST_BYTES.key: 1000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        for lookup_df, is_small in ((small_df, True), (large_df, False)):
            left_join_lookup(facts_df, lookup_df, "id").explain()
            assert (
                fits_broadcast(lookup_df)
                == is_small
                == ("Broadcast" in capsys.readouterr().out)
            )


def test_row_numbers_are_consecutive_across_range_partitions(skewed, cramped):
    numbered_df = with_row_number(skewed, [desc("value"), "id"], "place")
    sorted_rows = sorted(rows(skewed, "value", "id"), key=lambda row: (-row[0], row[1]))
    assert rows(numbered_df, "place", "id") == [
        (row_number, id_) for row_number, (_, id_) in enumerate(sorted_rows, start=1)
    ]


def test_connected_components_of_chain_and_star_graphs(spark, any_limits):
    node_ids = random.Random(0).sample(range(10_000), 200)
    chain = node_ids[:120]
    star = node_ids[120:198]
    pair = node_ids[198:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        pair,
        pair[::-1],
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint")
    )
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert rows(members_df, "nodes") == sorted(
        (sorted(component),) for component in (chain, star, pair)
    )
