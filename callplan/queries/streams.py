"""Streaming queries that process all available input and return a result table. Reuse ``output`` to resume."""

from pyspark.sql import DataFrame, SparkSession

from callplan.operators.history import aggregate_contact_history
from callplan.queries import common_sql as sql
from callplan.queries.inputs import (
    load_champion_model,
    load_clean_calls,
    resolve_output_folder,
    read_raw_visits,
)
from callplan.sources.tables import read_table_stream
from callplan.streaming import bookings, calls, workbooks


def stream_ingest_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of calls from each workbook's latest valid upload."""
    return workbooks.track_workbooks(
        read_table_stream(spark, data_dir, "workbooks"),
        resolve_output_folder(spark, output),
    )


def stream_daily_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily call and success counts per rep, attributing late-arriving records to their call date."""
    return calls.track_daily_reach(
        read_table_stream(spark, data_dir, "visits"),
        resolve_output_folder(spark, output),
    )


STREAM_DAILY_REACH_SQL = f"""
    WITH {sql.calls()}
    SELECT rep, visit_date, count(*) AS n_visits, count(*) FILTER (reached) AS n_reached,
        count(*) FILTER (logged_at::DATE > visit_date) AS n_late
    FROM parsed WHERE rep IS NOT NULL AND visit_date IS NOT NULL GROUP BY rep, visit_date"""


def stream_contact_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each contact's history features as calls are logged."""
    return calls.track_contact_stats(
        read_table_stream(spark, data_dir, "visits"),
        resolve_output_folder(spark, output),
    )


STREAM_CONTACT_STATS_SQL = f"""
    WITH {sql.calls()}
    SELECT contact_name, n_visits, n_reached, success_rate, max(visit_date) AS last_visit_date
    FROM enriched GROUP BY ALL"""


def stream_corrected_contact_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update contact history as changes arrive, retracting the contributions of a call's earlier versions."""
    changes_df = read_table_stream(spark, data_dir, "visit_changes")
    return calls.track_corrected_contact_stats(
        read_raw_visits(spark, data_dir),
        changes_df,
        resolve_output_folder(spark, output),
    )


STREAM_CORRECTED_CONTACT_STATS_SQL = f"""
    WITH {sql.EDITED_VISITS_CTES}, {sql.calls("edited")}
    SELECT DISTINCT contact_name, n_visits, n_reached, success_rate FROM enriched"""


def stream_score_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each incoming booking, with success probabilities for the booked slot and the week's best slot."""
    return bookings.score_bookings(
        read_table_stream(spark, data_dir, "bookings"),
        aggregate_contact_history(load_clean_calls(spark, data_dir)),
        load_champion_model(spark, data_dir),
        resolve_output_folder(spark, output),
    )


STREAM_SCORE_BOOKINGS_SQL = f"""
    WITH {sql.score_ctes()}, {sql.slots()},
    booked AS (
        SELECT booking_id, gain, coalesce(champion, 0) + coalesce(w['intercept'], 0)
            + coalesce(w['specialty=' || specialty], 0) + coalesce(w['product=' || product], 0)
            + coalesce(w['n_visits'] * n_visits, 0)
            + coalesce(floor(w['success_rate'] * n_reached / n_visits)::BIGINT, 0) AS base
        FROM bookings JOIN slots USING (slot_no) LEFT JOIN rep_weights USING (rep)
        LEFT JOIN (SELECT DISTINCT contact_name, n_visits, n_reached FROM enriched) USING (contact_name), cards
        WHERE model_name = 'champion' AND rep || contact_name || specialty || product IS NOT NULL)
    SELECT booking_id, base + gain AS score, {sql.sigmoid("base + gain")} AS p_success,
        {sql.sigmoid("base + (SELECT max(gain) FROM slots)")} AS best_p_success
    FROM booked"""


def stream_seat_conflicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an alert for each rep slot booked for multiple contacts, including the earliest booking's ID."""
    return bookings.track_slot_conflicts(
        read_table_stream(spark, data_dir, "bookings"),
        resolve_output_folder(spark, output),
    )


STREAM_SEAT_CONFLICTS_SQL = """
    SELECT rep, slot_no, count(*) AS n_bookings, count(DISTINCT contact_id) AS n_contacts,
        first(booking_id ORDER BY booked_at, booking_id) AS first_booking_id
    FROM bookings WHERE rep IS NOT NULL AND contact_id IS NOT NULL AND slot_no BETWEEN 0 AND 1399
    GROUP BY rep, slot_no HAVING n_contacts >= 2"""
