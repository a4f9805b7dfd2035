"""Aggregations that use small mergeable sketches where shuffling the full log is not worth the cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    zeroifnull,
)

from callplan.functions.numbers import collection_literal, valid_duration_or_null
from callplan.operators.profiling import with_overall_row

# 2^15 registers give a standard error of 0.6%; small sets are counted almost exactly.
HLL_BITS = 15

# The rank error of a reported percentile is at most 1/10,000 of the row count.
PERCENTILE_ACCURACY = 10_000


def approx_contacts_per_rep(visits: DataFrame) -> DataFrame:
    """Estimate distinct contacts per rep, and overall by merging the per-rep HyperLogLog sketches."""
    per_rep = (
        visits.filter("rep IS NOT NULL AND contact_id IS NOT NULL")
        .groupBy("rep")
        .agg(
            count("*").alias("n_visits"),
            hll_sketch_agg("contact_id", HLL_BITS).alias("sketch"),
        )
    )
    sketches = with_overall_row(
        per_rep,
        "rep",
        n_visits=zeroifnull(F.sum("n_visits")),
        sketch=hll_union_agg("sketch"),
    )
    return sketches.withColumn("approx_contacts", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def approx_duration_quantiles(
    visits: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of dial, talk and total duration."""
    dial_sec = valid_duration_or_null(col("dial_sec"))
    talk_sec = valid_duration_or_null(col("talk_sec"))
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(seconds).alias("n_values"),
            percentile_approx(seconds, probabilities, PERCENTILE_ACCURACY).alias(
                "durations"
            ),
        )
        for measure, seconds in {
            "dial": dial_sec,
            "talk": talk_sec,
            "total": dial_sec + talk_sec,
        }.items()
    ]
    return (
        visits.agg(array(summaries).alias("summaries"))
        .select(inline("summaries"))
        .select(
            "*",
            posexplode(collection_literal(percentiles, "array<int>")).alias(
                "place", "pct"
            ),
        )
        .select(
            "measure",
            "pct",
            "n_values",
            get("durations", "place").alias("duration_sec"),
        )
    )


def find_frequent_contacts(visits: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find contacts who account for at least ``1 / inverse_support`` of the calls.

    The first pass finds at most ``2 * inverse_support`` candidates, with no false negatives. The second
    counts each candidate exactly and all other contacts as one group.
    """
    calls = visits.select("contact_id").filter("contact_id IS NOT NULL")
    candidates = calls.freqItems(["contact_id"], 1 / (2 * inverse_support)).toDF(
        "suspects"
    )
    candidates = candidates.select(explode("suspects").alias("suspect"))
    counts = (
        calls.join(broadcast(candidates), col("contact_id") == col("suspect"), "left")
        .groupBy(col("suspect").alias("contact_id"))
        .agg(count("*").alias("approx_visits"))
        .withColumn("n_total", F.sum("approx_visits").over(Window.partitionBy()))
    )
    return counts.filter(
        isnotnull("contact_id")
        & (col("approx_visits") * inverse_support >= col("n_total"))
    )
