"""Streaming aggregations over the call log. Partial aggregation reduces a hot key to one row per partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from callplan.functions.outcomes import is_reached
from callplan.operators import changes
from callplan.operators.cleaning import clean_visits, is_valid_call, parse_dates
from callplan.operators.history import aggregate_contact_history
from callplan.operators.reach import reach_count_aggs, reach_rate
from callplan.sources.keyed import DELETED_COLUMN, KeyedTable
from callplan.sources.scratch import materialize
from callplan.sources.store import Store, Version
from callplan.streaming.runner import upsert_stream_to_table, run_stream

# The columns that determine a visit's contribution to its contact's history.
CONTRIBUTION_COLUMNS = ("contact_name", "is_clean", "reached")


def track_daily_reach(
    visits: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``daily_reach``: counts of total, successful and late-logged calls per rep and call date."""
    dated_visits = parse_dates(visits).filter(
        "rep IS NOT NULL AND visit_date IS NOT NULL"
    )
    n_late = count_if(col("logged_at").cast("date") > col("visit_date")).alias("n_late")
    totals = (
        dated_visits.withColumn("reached", is_reached())
        .groupBy("rep", "visit_date")
        .agg(*reach_count_aggs(), n_late)
    )
    return upsert_stream_to_table(
        totals, output, "daily_reach", ("rep", "visit_date"), interval
    )


def track_contact_stats(
    visits: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``contact_stats``: the history features and latest call date per contact name."""
    totals = (
        clean_visits(visits)
        .groupBy("contact_name")
        .agg(*reach_count_aggs(), F.max("visit_date").alias("last_visit_date"))
        .select(
            "contact_name",
            "n_visits",
            "n_reached",
            reach_rate().alias("success_rate"),
            "last_visit_date",
        )
    )
    return upsert_stream_to_table(
        totals, output, "contact_stats", ("contact_name",), interval
    )


def track_corrected_contact_stats(
    visits: DataFrame, edits: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``contact_stats`` incrementally from a static call log and a stream of edits.

    A ledger stores each visit's latest contribution. An applied edit retracts that contribution and adds
    the new one, and both tables are published in one version. Each micro-batch reads only the affected buckets.
    """
    store = Store(visits.sparkSession, output)
    ledger = KeyedTable(store, "ledger", ("visit_id",))
    stats = KeyedTable(store, "contact_stats", ("contact_name",))
    if store.is_empty():
        with store.publish() as version:
            ledger.upsert(
                version,
                changes.visits_to_ledger(
                    _with_contribution(visits), CONTRIBUTION_COLUMNS
                ),
            )
            stats.upsert(version, aggregate_contact_history(clean_visits(visits)))

    def apply_batch(version: Version, batch: DataFrame) -> None:
        latest_edits = materialize(
            changes.get_latest_edits(_with_contribution(batch), CONTRIBUTION_COLUMNS)
        )
        newer_edits = materialize(
            changes.filter_newer_edits(ledger.read(around=latest_edits), latest_edits)
        )
        ledger.upsert(version, newer_edits.drop("previous"))
        stats.upsert(version, _apply_edits_to_stats(stats, newer_edits))

    run_stream(edits, store, apply_batch, interval)
    return stats.read().withColumn("success_rate", reach_rate())


def _with_contribution(df: DataFrame) -> DataFrame:
    return df.withColumns({"is_clean": is_valid_call(), "reached": is_reached()})


def _apply_edits_to_stats(stats: KeyedTable, edits: DataFrame) -> DataFrame:
    """Return updated totals for the affected contacts, marking those with no remaining calls as deleted."""

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        active_visits = df.filter("is_clean AND NOT withdrawn")
        return active_visits.selectExpr(
            "contact_name", f"{sign} AS visits", f"{sign} * int(reached) AS reached"
        )

    deltas = (
        to_deltas(edits, 1)
        .unionByName(to_deltas(edits.select("previous.*"), -1))
        .groupBy("contact_name")
        .agg(F.sum("visits").alias("visits"), F.sum("reached").alias("reached"))
    )
    current_stats = stats.read(around=deltas).join(deltas, "contact_name", "left_semi")
    totals = deltas.join(current_stats, "contact_name", "left").selectExpr(
        "contact_name",
        "coalesce(n_visits, 0) + visits AS n_visits",
        "coalesce(n_reached, 0) + reached AS n_reached",
    )
    return totals.withColumn(DELETED_COLUMN, col("n_visits") == 0)
