"""Profile a raw call log. All rows are included, even those that validation would reject."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from callplan.functions import dates
from callplan.functions.numbers import nan_to_null
from callplan.functions.outcomes import REACHED_OUTCOME, is_reached
from callplan.operators.cleaning import filter_reached, is_missing, parse_dates
from callplan.operators.groups import Groups
from callplan.operators.ordering import with_row_number
from callplan.operators.slots import DEFAULT_SLOT_GRID, SlotGrid
from callplan.sources.scratch import materialize

DURATION_COLUMNS = ("dial_sec", "talk_sec")


def null_profile(frame: DataFrame) -> DataFrame:
    """Count the missing values in each column and flag the columns that have any."""
    counts = frame.agg(
        *(count_if(is_missing(frame, column)).alias(column) for column in frame.columns)
    )
    profile = counts.unpivot([], frame.columns, "column_name", "n_missing")
    return profile.withColumn("any_missing", col("n_missing") > 0)


def row_count(frame: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows as ``n_rows``, for the whole table or per group (e.g. per split)."""
    return frame.groupBy(*by).agg(count("*").alias("n_rows"))


def call_counts(visits: DataFrame, *keys: str) -> DataFrame:
    """Count total and reached calls grouped by ``keys``, excluding rows where any key is null."""
    return (
        visits.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
        .groupBy(*keys)
        .agg(count("*").alias("n_visits"), count_if(is_reached()).alias("n_reached"))
    )


def visits_per_contact(visits: DataFrame, key: str = "contact_name") -> DataFrame:
    """Count calls per contact and rank contacts by that count. Ties share a rank.

    Only the distinct counts are ranked and broadcast: there are fewer than sqrt(2n) for n calls.
    """
    counts = materialize(call_counts(visits, key))
    higher_counts_window = Window.orderBy(desc("n_visits")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("count").over(higher_counts_window), lit(0)) + 1
    ranks = (
        counts.groupBy("n_visits").count().select("n_visits", rank.alias("visit_rank"))
    )
    return counts.join(broadcast(ranks), "n_visits").select(
        key, "n_visits", "n_reached", "visit_rank"
    )


def contact_frequency_histogram(
    visits: DataFrame, key: str = "contact_name"
) -> DataFrame:
    """Count contacts by number of calls. The result has fewer than sqrt(2n) rows for n calls."""
    histogram = (
        call_counts(visits, key)
        .groupBy("n_visits")
        .agg(
            count("*").alias("n_contacts"),
            count_if(col("n_reached") == 0).alias("n_never_reached"),
        )
    )
    cumulative_window = Window.orderBy("n_visits")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_contacts = F.sum("n_contacts")
    return histogram.withColumn(
        "cumulative_share",
        n_contacts.over(cumulative_window) / n_contacts.over(total_window),
    )


def count_single_visit_contacts(per_contact: DataFrame) -> DataFrame:
    """Count all contacts and those called only once, given per-contact call counts."""
    return per_contact.agg(
        count("*").alias("n_contact_names"),
        count_if(col("n_visits") == 1).alias("n_single_visit_names"),
    )


def successes_per_contact(
    visits: DataFrame, key: str = "contact_name", positive: str = REACHED_OUTCOME
) -> DataFrame:
    """Count reached calls per contact, omitting contacts who were never reached."""
    reached = filter_reached(visits, positive=positive).filter(isnotnull(key))
    return reached.groupBy(key).agg(count("*").alias("n_reached"))


def visits_per_rep(visits: DataFrame, rep: str = "rep") -> DataFrame:
    """Count calls per rep and number the reps in order of their first call in the log."""
    counts = (
        visits.filter(isnotnull(rep))
        .groupBy(rep)
        .agg(F.min("visit_id").alias("first_visit_id"), count("*").alias("n_visits"))
    )
    numbered = with_row_number(counts, ["first_visit_id"], "appearance")
    return numbered.select(rep, "appearance", "first_visit_id", "n_visits")


def distinct_reps(visits: DataFrame, rep: str = "rep") -> DataFrame:
    """Return the distinct reps with their order of first appearance and the total rep count."""
    reps = visits_per_rep(visits, rep)
    return reps.select(rep, "appearance", row_count(reps).scalar().alias("n_reps"))


def visits_per_weekday(visits: DataFrame) -> DataFrame:
    """Count total and reached calls for all seven days of the week (Monday is 0)."""
    with_weekday = parse_dates(visits).withColumn("weekday_no", weekday("visit_date"))
    weekdays = visits.sparkSession.range(len(dates.WEEKDAYS)).select(
        col("id").cast("int").alias("weekday_no")
    )
    counts = weekdays.join(
        call_counts(with_weekday, "weekday_no"), "weekday_no", "left"
    ).fillna(0)
    return counts.select(
        "weekday_no",
        dates.weekday_name_from_number("weekday_no").alias("weekday"),
        "n_visits",
        "n_reached",
        try_divide("n_reached", "n_visits").alias("reach_rate"),
    )


def max_durations(
    visits: DataFrame, columns: Sequence[str] = DURATION_COLUMNS
) -> DataFrame:
    """Return the maximum of each duration column, ignoring NaN."""
    return visits.agg(
        *(F.max(nan_to_null(col(column))).alias(f"max_{column}") for column in columns)
    )


def max_rep_load(
    visits: DataFrame, capacity: int = DEFAULT_SLOT_GRID.size, rep: str = "rep"
) -> DataFrame:
    """Return the highest call count of any rep and the number of reps over ``capacity``."""
    return call_counts(visits, rep).agg(
        F.max("n_visits").alias("max_rep_visits"),
        count_if(col("n_visits") > capacity).alias("n_reps_over"),
    )


def get_working_day_bounds(visits: DataFrame, *by: str) -> DataFrame:
    """Return the earliest and latest minute of day among calls with a rep and a parseable time."""
    with_minute = visits.withColumn("minute", dates.minute_of_day("time_raw"))
    return (
        with_minute.filter("rep IS NOT NULL AND minute IS NOT NULL")
        .groupBy(*by)
        .agg(
            count("*").alias("n_visits"),
            F.min("minute").alias("earliest_minute"),
            F.max("minute").alias("latest_minute"),
        )
    )


def get_working_hours(visits: DataFrame) -> DataFrame:
    """Return the working day bounds per rep and across all reps."""
    return with_overall_row(
        get_working_day_bounds(visits, "rep"),
        "rep",
        n_visits=zeroifnull(F.sum("n_visits")),
        earliest_minute=F.min("earliest_minute"),
        latest_minute=F.max("latest_minute"),
    )


def with_overall_row(per_key: DataFrame, key: str, **aggs: Column) -> DataFrame:
    """Add a grand total row with ``scope`` 'all' and a null key. Unlike a rollup, emit it even for empty input."""
    overall = per_key.agg(*(expr.alias(name) for name, expr in aggs.items()))
    return per_key.select(lit(key).alias("scope"), key, *aggs).unionByName(
        overall.withColumn("scope", lit("all")), allowMissingColumns=True
    )


def infer_slot_grid(
    visits: DataFrame, per_day: int = DEFAULT_SLOT_GRID.per_day
) -> SlotGrid | None:
    """Return a slot grid spanning the observed working day, or None if no call has a rep and a parseable time."""
    bounds = get_working_day_bounds(visits).first()
    return (
        SlotGrid(bounds.earliest_minute, bounds.latest_minute, per_day)
        if bounds.n_visits
        else None
    )


def size_week(visits: DataFrame, grid: SlotGrid = DEFAULT_SLOT_GRID) -> DataFrame:
    """Return one row with the maximum durations, working day bounds, maximum rep load and candidate count."""
    minute = when(isnotnull("rep"), dates.minute_of_day("time_raw"))
    per_rep = (
        visits.withColumn("minute", minute)
        .groupBy("rep")
        .agg(
            *(
                F.max(nan_to_null(col(column))).alias(column)
                for column in DURATION_COLUMNS
            ),
            F.min("minute").alias("earliest"),
            F.max("minute").alias("latest"),
            count("*").alias("n_visits"),
        )
    )
    return per_rep.selectExpr(
        *(f"max({column}) AS max_{column}" for column in DURATION_COLUMNS),
        "min(earliest) AS earliest_minute",
        "max(latest) AS latest_minute",
        "max(n_visits) FILTER (WHERE rep IS NOT NULL) AS max_rep_visits",
        f"count_if(rep IS NOT NULL AND n_visits > {grid.size}) AS n_reps_over",
        f"zeroifnull(sum(n_visits)) * {grid.size} AS n_candidates",
    )


def summarize_call_log(
    visits: DataFrame, per_rep: DataFrame, per_contact: DataFrame
) -> DataFrame:
    """Return one row of summary counts, reusing the precomputed per-rep and per-contact counts."""
    is_incomplete = reduce(
        or_,
        (is_missing(visits, column) for column in visits.columns if column != "note"),
    )
    totals = visits.agg(
        count("*").alias("n_visits"),
        count_if(is_incomplete).alias("n_incomplete"),
        count_if(is_reached()).alias("n_reached"),
        count_if(dates.is_dotted_date("date_raw")).alias("n_dotted_dates"),
    )
    rep_count = per_rep.agg(count("*").alias("n_reps"))
    return _merge_summaries(
        totals, rep_count, count_single_visit_contacts(per_contact)
    ).select(
        "n_visits",
        "n_incomplete",
        "n_reached",
        "n_reps",
        "n_contact_names",
        "n_single_visit_names",
        "n_dotted_dates",
    )


def namesake_contacts(visits: DataFrame) -> DataFrame:
    """Find contact ID and name pairs that do not map one-to-one, with the success rate by each key."""
    pairs = materialize(call_counts(visits, "contact_id", "contact_name"))
    by_name, by_id = Groups.several(pairs, ["contact_name"], ["contact_id"])
    n_pairs = count("*")
    n_calls = F.sum("n_visits")
    n_reached = F.sum("n_reached")
    pairs = by_name.totals(
        pairs, ids_for_name=n_pairs, name_calls=n_calls, name_reached=n_reached
    )
    pairs = by_id.totals(
        by_id.pin(pairs), names_for_id=n_pairs, id_calls=n_calls, id_reached=n_reached
    )
    return pairs.filter("ids_for_name > 1 OR names_for_id > 1").selectExpr(
        "contact_id",
        "contact_name",
        "n_visits",
        "ids_for_name",
        "names_for_id",
        "name_reached / name_calls AS rate_by_name",
        "id_reached / id_calls AS rate_by_id",
    )


def _merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))
