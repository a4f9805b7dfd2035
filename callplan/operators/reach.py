"""Reach rate and call overlap reports on cleaned calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    try_divide,
    unix_date,
)

from callplan.functions.dates import SECONDS_PER_DAY, parse_second_of_day
from callplan.functions.numbers import valid_duration_or_null
from callplan.operators.groups import Groups


def reach_count_aggs() -> list[Column]:
    """Return the ``n_visits`` and ``n_reached`` aggregate expressions for cleaned calls."""
    return [count("*").alias("n_visits"), count_if("reached").alias("n_reached")]


def reach_rate() -> Column:
    return col("n_reached") / col("n_visits")


def aggregate_reach_by_weekday_hour(calls: DataFrame) -> DataFrame:
    """Compute the reach rate by specialty, weekday and hour, and its lift over the specialty's overall rate."""
    hour = floor(col("minute_of_day") / 60).cast("int").alias("hour_no")
    hourly_counts = calls.groupBy("specialty", "weekday", hour).agg(*reach_count_aggs())
    # Each window partition has at most 7 * 24 rows.
    specialty_window = Window.partitionBy("specialty")
    baseline_rate = F.sum("n_reached").over(specialty_window) / F.sum("n_visits").over(
        specialty_window
    )
    return hourly_counts.withColumns(
        {"reach_rate": reach_rate(), "lift": try_divide(reach_rate(), baseline_rate)}
    )


def reach_rate_cube(calls: DataFrame) -> DataFrame:
    """Build a cube of calls, distinct contacts and reach rate by rep, specialty and product. Null marks a subtotal."""
    dimensions = ["rep", "specialty", "product"]
    return (
        calls.groupBy(*dimensions, "contact_id")
        .agg(*reach_count_aggs())
        .cube(dimensions)
        .agg(
            F.sum("n_visits").alias("n_visits"),
            count_distinct("contact_id").alias("n_contacts"),
            F.sum("n_reached").alias("n_reached"),
        )
        .withColumn("reach_rate", reach_rate())
    )


def call_overlaps(calls: DataFrame, by_rep: Groups) -> DataFrame:
    """Count each rep's calls that last over a minute and those that start before an earlier call ends."""
    duration_sec = valid_duration_or_null(col("dial_sec")) + valid_duration_or_null(
        col("talk_sec")
    )
    start_sec = unix_date("visit_date").cast(
        "long"
    ) * SECONDS_PER_DAY + parse_second_of_day("time_raw")
    intervals = calls.select(
        "rep",
        "visit_id",
        (start_sec * 1000).alias("start_ms"),
        F.round(duration_sec * 1000).alias("length_ms"),
    ).filter("length_ms IS NOT NULL")
    end_ms = col("start_ms") + col("length_ms")
    intervals = by_rep.preceding(
        by_rep.pin(intervals),
        ["start_ms", "visit_id"],
        maxima={"busy_until_ms": end_ms},
    )
    return intervals.groupBy("rep").agg(
        count("*").alias("n_calls"),
        count_if(col("length_ms") > 60_000).alias("n_over_minute"),
        count_if(col("start_ms") < col("busy_until_ms")).alias("n_overlapping"),
    )
