"""Streaming jobs that score incoming bookings and detect slot conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from callplan.models.additive import AdditiveModel
from callplan.operators.bookings import (
    booking_order,
    occupies_seat,
    is_scorable,
    invalid_input_columns,
)
from callplan.operators.groups import fits_broadcast
from callplan.operators.history import HISTORY_KEY, attach_history
from callplan.operators.slots import REP_SLOT_KEY, DEFAULT_SLOT_GRID, SlotGrid
from callplan.sources.scratch import materialize
from callplan.sources.store import Store, Version
from callplan.streaming.runner import upsert_stream_to_table, run_stream


def score_bookings(
    bookings: DataFrame,
    history: DataFrame,
    model: AdditiveModel,
    output: str,
    grid: SlotGrid = DEFAULT_SLOT_GRID,
    interval: str | None = None,
) -> DataFrame:
    """Append each booking's success probability for its booked slot and the best slot to ``scores``.

    Bookings that cannot be scored are appended to ``quarantine`` with the names of their invalid columns.
    """
    store = Store(bookings.sparkSession, output)
    history = materialize(history)
    can_broadcast = fits_broadcast(history)
    best_gain = max(model.slot_gains(grid))

    def score_batch(version: Version, batch: DataFrame) -> None:
        scorable = batch.filter(is_scorable(grid))
        if can_broadcast:
            enriched = attach_history(scorable, history, small=True)
        else:
            # Semi-join on the batch's contacts first, so the full history is scanned but not shuffled.
            batch_history = history.join(
                scorable.select(HISTORY_KEY).distinct(), HISTORY_KEY, "left_semi"
            )
            enriched = attach_history(scorable, materialize(batch_history))
        best_p = model.probability(col("base_score") + best_gain).alias(
            "best_p_success"
        )
        scores = model.with_slot_score(model.with_base_score(enriched), grid)
        rejected = batch.filter(~is_scorable(grid)).withColumn(
            "bad_columns", invalid_input_columns(grid)
        )
        version.write_all(
            {
                "scores": scores.select("booking_id", "score", "p_success", best_p),
                "quarantine": rejected,
            }
        )

    run_stream(bookings, store, score_batch, interval)
    return store.read_appended("scores")


def track_slot_conflicts(
    bookings: DataFrame,
    output: str,
    grid: SlotGrid = DEFAULT_SLOT_GRID,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``alerts``: one row per rep and slot booked for two or more distinct contacts.

    Contacts are deduplicated before counting, so the aggregation state needs no set of contacts per slot.
    """
    valid_bookings = bookings.filter(occupies_seat(grid))
    slot_bookings = valid_bookings.select(
        *REP_SLOT_KEY, booking_order().alias("booking")
    )
    distinct_contacts = valid_bookings.select(
        *REP_SLOT_KEY, "contact_id"
    ).dropDuplicates()
    alerts = (
        slot_bookings.unionByName(distinct_contacts, allowMissingColumns=True)
        .groupBy(*REP_SLOT_KEY)
        .agg(
            count("booking").alias("n_bookings"),
            count("contact_id").alias("n_contacts"),
            F.min("booking")["booking_id"].alias("first_booking_id"),
        )
        .filter("n_contacts >= 2")
    )
    return upsert_stream_to_table(alerts, output, "alerts", REP_SLOT_KEY, interval)
