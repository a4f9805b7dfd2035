"""Add contact and rep history features to cleaned calls.

Most contacts are called once or twice, too rarely to fit a per-contact weight, so the models represent
a contact with two features: how often they were called and how often they were reached. History is
keyed by contact name, while schedules are keyed by contact id.

The operators take a ``Groups`` that defines the grouping key. Prefer building it from the raw log,
which scans only one column and skips validation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    try_divide,
)

from callplan.operators.cleaning import clean_visits
from callplan.operators.groups import Groups, left_join_lookup
from callplan.operators.reach import reach_count_aggs, reach_rate

HISTORY_KEY = "contact_name"

# Log columns that no feature, model or schedule uses after cleaning.
POST_CLEAN_DROP_COLUMNS = (
    "date_raw",
    "time_raw",
    "visit_date",
    "outcome",
    "dial_sec",
    "talk_sec",
    "note",
    "logged_at",
)


def enrich_log(visits: DataFrame, key: str = HISTORY_KEY) -> DataFrame:
    """Clean a raw log, keep the ids, categories, time and ``reached`` flag, and add contact history."""
    return with_contact_stats(
        clean_visits(visits).drop(*POST_CLEAN_DROP_COLUMNS), Groups.of(visits, key)
    )


def count_encode(calls: DataFrame, by_contact: Groups) -> DataFrame:
    """Add ``n_visits``, the number of calls to the same contact."""
    return by_contact.totals(calls, n_visits=count("*"))


def with_contact_stats(calls: DataFrame, by_contact: Groups) -> DataFrame:
    """Add ``n_visits``, ``n_reached`` and ``success_rate`` over all calls to the same contact.

    The rate includes the call's own outcome. Use ``with_fitted_contact_stats`` or
    ``compute_prior_history`` to avoid target leakage.
    """
    with_counts = by_contact.totals(
        calls, n_visits=count("*"), n_reached=count_if("reached")
    )
    return with_counts.withColumn("success_rate", reach_rate())


def with_fitted_contact_stats(
    calls: DataFrame,
    by_contact: Groups,
    fitting: Column,
    unknown_rate: Column | None = None,
) -> DataFrame:
    """Add the ``with_contact_stats`` columns, computed only from the training rows selected by ``fitting``.

    Contacts with no training rows get ``unknown_rate``, which defaults to the overall training success rate.
    """
    if unknown_rate is None:
        unknown_rate = (
            calls.filter(fitting).agg(avg(col("reached").cast("double"))).scalar()
        )
    with_counts = by_contact.totals(
        calls, n_visits=count_if(fitting), n_reached=count_if(fitting & col("reached"))
    )
    return with_counts.withColumn(
        "success_rate", coalesce(try_divide("n_reached", "n_visits"), unknown_rate)
    )


def compute_prior_history(calls: DataFrame, by_contact: Groups) -> DataFrame:
    """Return point-in-time contact history for each ``visit_id``, using only earlier calls."""
    running_stats = by_contact.preceding(
        by_contact.pin(
            calls.select(
                "visit_id", *by_contact.keys, "visit_date", "time_raw", "reached"
            )
        ),
        ["visit_date", "time_raw", "visit_id"],
        sums={"prior_visits": lit(1), "prior_reached": col("reached").cast("int")},
        maxima={"previous_date": col("visit_date")},
    )
    return running_stats.select(
        "visit_id",
        "prior_visits",
        "prior_reached",
        try_divide("prior_reached", "prior_visits").alias("prior_rate"),
        datediff("visit_date", "previous_date").alias("days_since_last"),
    )


def extended_features(calls: DataFrame, by_rep: Groups) -> DataFrame:
    """Add the month, the rep's call count, and the rep's overall and leave-one-out success rates."""
    return by_rep.totals(
        calls, rep_visits=count("*"), rep_reached=count_if("reached")
    ).selectExpr(
        *calls.columns,
        "month(visit_date) AS month_no",
        "rep_visits",
        "rep_reached / rep_visits AS rep_success_rate",
        "try_divide(rep_reached - int(reached), rep_visits - 1) AS rep_rate_without_self",
    )


def aggregate_contact_history(calls: DataFrame, key: str = HISTORY_KEY) -> DataFrame:
    """Aggregate calls to one row per contact, for scoring rows that are not in the log."""
    return calls.groupBy(key).agg(*reach_count_aggs())


def attach_history(
    frame: DataFrame,
    history: DataFrame,
    key: str = HISTORY_KEY,
    small: bool | None = None,
) -> DataFrame:
    """Add the ``with_contact_stats`` columns from a stored history table; all are 0 for unknown contacts."""
    joined = left_join_lookup(frame, history, key, small=small).withColumn(
        "success_rate", reach_rate()
    )
    return joined.fillna(0, subset=["n_visits", "n_reached", "success_rate"])
