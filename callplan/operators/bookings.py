"""Validate manually booked calls against the scheduling rules and prepare them for scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exists,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from callplan.operators.encoding import SCALED_FEATURES, FeatureSpace, with_slot_time
from callplan.operators.groups import Groups
from callplan.operators.history import attach_history
from callplan.operators.slots import REP_SLOT_KEY, DEFAULT_SLOT_GRID, SlotGrid
from callplan.sources.scratch import materialize

MODEL_INPUTS = ("rep", "contact_name", "specialty", "product")


def occupies_seat(grid: SlotGrid = DEFAULT_SLOT_GRID) -> Column:
    """Return whether a booking has a rep, a contact and a valid slot."""
    return isnotnull("rep") & isnotnull("contact_id") & grid.contains(col("slot_no"))


def invalid_input_columns(grid: SlotGrid = DEFAULT_SLOT_GRID) -> Column:
    """Return the names of the null or invalid columns that prevent a booking from being scored."""
    null_checks = [when(isnull(column), column) for column in MODEL_INPUTS]
    return array_compact(
        array(*null_checks, when(~grid.contains(col("slot_no")), "slot_no"))
    )


def is_scorable(grid: SlotGrid = DEFAULT_SLOT_GRID) -> Column:
    """Return whether a booking has no ``invalid_input_columns``."""
    is_complete = expr(" AND ".join(f"{column} IS NOT NULL" for column in MODEL_INPUTS))
    return is_complete & grid.contains(col("slot_no"))


def booking_order() -> Column:
    """Return a sort key that orders bookings by booking time, then id."""
    return struct("booked_at", "booking_id")


def audit_bookings(
    bookings: DataFrame, visits: DataFrame, grid: SlotGrid = DEFAULT_SLOT_GRID
) -> DataFrame:
    """Flag bookings whose rep slot or contact was already booked, or whose rep has never called the contact."""
    pair_key = ("rep", "contact_id")
    valid = bookings.filter(occupies_seat(grid)).select(
        "booking_id", "booked_at", "contact_id", *REP_SLOT_KEY
    )
    by_rep_slot, by_contact, by_pair = Groups.several(
        valid, REP_SLOT_KEY, ["contact_id"], pair_key
    )

    with_earliest = by_rep_slot.totals(valid, first_in_seat=F.min(booking_order()))
    with_earliest = by_contact.totals(
        by_contact.pin(with_earliest), first_for_contact=F.min(booking_order())
    )
    known_pairs = (
        visits.select(*pair_key).distinct().withColumn("acquainted", lit(True))
    )
    flags = by_pair.join(by_pair.pin(with_earliest), known_pairs).selectExpr(
        "booking_id",
        "true AS is_valid",
        "booking_id <> first_in_seat.booking_id AS seat_clash",
        "booking_id <> first_for_contact.booking_id AS contact_repeat",
        "acquainted IS NULL AS no_history",
    )
    invalid = bookings.filter(~occupies_seat(grid)).selectExpr(
        "booking_id", "false AS is_valid"
    )
    return flags.unionByName(invalid, allowMissingColumns=True)


def bookings_to_calls(
    bookings: DataFrame, history: DataFrame, grid: SlotGrid = DEFAULT_SLOT_GRID
) -> DataFrame:
    """Add slot time and contact history so that bookings have the same model inputs as logged calls."""
    return with_slot_time(grid.describe(materialize(attach_history(bookings, history))))


def with_status(
    results: DataFrame,
    is_unseen: Column,
    *output_columns: str,
    grid: SlotGrid = DEFAULT_SLOT_GRID,
) -> DataFrame:
    """Return each booking's ``status`` ('incomplete', 'unseen' or 'ok') and ``output_columns`` (null unless 'ok')."""
    status = (
        when(~is_scorable(grid), "incomplete").when(is_unseen, "unseen").otherwise("ok")
    )
    masked_outputs = (
        when(col("status") == "ok", col(name)).alias(name) for name in output_columns
    )
    return results.withColumn("status", status).select(
        "booking_id", "status", *masked_outputs
    )


def encode_bookings(
    bookings: DataFrame, history: DataFrame, feature_space: FeatureSpace
) -> DataFrame:
    """Encode and scale bookings using the feature space fitted on the call log."""
    encoded = feature_space.apply(bookings_to_calls(bookings, history))
    return with_status(
        encoded, exists("hot_positions", isnull), "hot_positions", *SCALED_FEATURES
    )
