import datetime
import math
import random
import zlib

import pytest

from callplan.llm import queries, sharding
from callplan.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_corpus,
    sort_rows,
)
from tests.support import rows


def assert_balanced(sharded_df, n_shards):
    layout_pdf = sharded_df.select("size", "shard", "slot").toPandas()
    shard_sizes = (
        layout_pdf.groupby("shard")["size"].sum().reindex(range(n_shards), fill_value=0)
    )
    assert layout_pdf.shard.between(0, n_shards - 1).all()
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= layout_pdf["size"].max()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in layout_pdf.groupby("shard").slot
    )


def test_sample_shards_are_balanced_and_checksums_match(
    spark, sample_dir, sample_documents
):
    layout_df = queries.shard_layout(spark, sample_dir)
    assert_balanced(layout_df, 40)
    assert rows(
        layout_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sorted(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in sample_documents
    )


def test_square_grid_is_sharded_into_quadrants(spark):
    grid_df = spark.range(400).selectExpr(
        "id AS doc_id", "'same' AS text", "id % 20 AS x", "id div 20 * 1000 AS y"
    )
    sharded_df = assign_shards(grid_df, ["x", "y"], target_bytes=100 * 20)
    quadrants = rows(sharded_df.selectExpr("shard", "x >= 10", "y >= 10000").distinct())
    assert [quadrant[0] for quadrant in quadrants] == [0, 1, 2, 3]


def test_skewed_keys_and_duplicates_are_split_regardless_of_input_partitioning(
    spark, cramped, monkeypatch
):
    monkeypatch.setattr(sharding, "HISTOGRAM_CELLS", 64)
    rng = random.Random(0)
    scores = [None, math.nan, math.inf, -1e308, 1e308, 0.5]
    days = [None, datetime.date(2020, 1, 1)]
    documents = [(doc_id, "copy", "hot", 0.5, days[1]) for doc_id in range(300)] + [
        (
            doc_id,
            "x" * rng.randrange(40),
            rng.choice(["a", "b", None]),
            rng.choice(scores),
            rng.choice(days),
        )
        for doc_id in range(300, 600)
    ]
    input_df = spark.createDataFrame(
        documents, "doc_id long, text string, source string, score double, day date"
    )
    single_partition_df, multi_partition_df = (
        assign_shards(input_df.repartition(n), ["source", "score", "day"], 7)
        for n in (1, 5)
    )
    assert_balanced(single_partition_df, 7)
    assert rows(single_partition_df, "doc_id", "shard", "slot") == rows(
        multi_partition_df, "doc_id", "shard", "slot"
    )


def test_edge_case_rows_round_trip_through_parquet(spark, odd, output):
    sharded_df = assign_shards(odd.withColumn("shard", odd.text), ["doc_id", "key"], 3)
    assert_conflicting_columns_preserved(sharded_df)
    write_shards(sharded_df, output)
    assert_balanced(spark.read.parquet(output), 3)
    assert rows(spark.read.parquet(output), "doc_id", "text") == sort_rows(
        EDGE_CASE_DOCUMENTS
    )


def test_handles_fewer_rows_than_shards(spark, empty):
    assert assign_shards(empty, ["doc_id"], 4).isEmpty()
    assert_balanced(assign_shards(make_corpus(spark, [(1, None)]), ["doc_id"], 4), 4)


def test_requires_at_least_one_dimension(empty):
    with pytest.raises(ValueError, match="dimension"):
        assign_shards(empty, [])
