"""Greedy assignment over an explicit list of offers with arbitrary scores.

An offer is guaranteed to be accepted if no better offer remains for its rep slot (seat) or its contact.
Window functions accept the offers that rank first for both keys and drop those that conflict with them.
A rep slot belongs to one rep, so each rep's remaining offers form a block that a task scans in priority
order. If an offer ranks first for only one key, the other key is guaranteed to be taken once that offer is
processed, so its lower-ranked offers can be pruned. Only offers that depend on a contact shared with
another block remain unresolved.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    floor,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from callplan.assignment.passes import mark_frontier, priority_key, resolve_assignments
from callplan.functions.arrays import to_lists
from callplan.operators.groups import Groups, left_join_lookup
from callplan.operators.slots import REP_SLOT_KEY
from callplan.sources.scratch import materialize

OFFER_COLUMNS = ("contact_id", "visit_id", "rep", "slot_no", "score")

# A block holds the top offers for a range of one rep's slots, which bounds its size. Lower-ranked
# offers are not sent to Python workers: they remain unresolved and move up in later passes.
BLOCK_DEPTH = 64
BLOCK_SLOTS = 2048


def filter_valid_offers(offers: DataFrame) -> DataFrame:
    """Select the offer columns, drop rows with nulls and deduplicate."""
    return offers.select(*OFFER_COLUMNS).dropna().distinct()


def offer_priority(offers: DataFrame) -> Column:
    """Return an ascending sort key for the order in which the greedy algorithm considers offers."""
    integral = isinstance(offers.schema["score"].dataType, IntegralType)
    return priority_key(col("score"), "visit_id", "slot_no", integral=integral)


def seat_block(owner_col: str = "rep") -> Column:
    """Return an offer's block ID, a hash of ``owner_col`` and the slot range."""
    return xxhash64(owner_col, floor(col("slot_no") / BLOCK_SLOTS))


def greedy_assign(offers: DataFrame) -> DataFrame:
    """Return the offers accepted by the greedy algorithm."""
    return _assign(materialize(filter_valid_offers(offers)))


def explain_rejections(offers: DataFrame) -> DataFrame:
    """Return each rejected offer's conflicts (contact or rep slot) and the first accepted offer that blocked it."""
    valid_offers = materialize(filter_valid_offers(offers))
    accepted = materialize(_assign(valid_offers))
    priority = offer_priority(valid_offers)
    joined = left_join_lookup(
        valid_offers,
        accepted.select("contact_id", priority.alias("contact_holder")),
        "contact_id",
    )
    joined = left_join_lookup(
        joined,
        accepted.select(*REP_SLOT_KEY, priority.alias("seat_holder")),
        *REP_SLOT_KEY,
    )
    blocker = least("contact_holder", "seat_holder")
    return joined.filter(blocker < priority).select(
        "visit_id",
        "slot_no",
        (col("contact_holder") < priority).eqNullSafe(True).alias("contact_taken"),
        (col("seat_holder") < priority).eqNullSafe(True).alias("seat_taken"),
        blocker["visit_id"].alias("blocker_visit_id"),
        blocker["slot_no"].alias("blocker_slot_no"),
    )


def _assign(valid_offers: DataFrame) -> DataFrame:
    return resolve_assignments(
        valid_offers, REP_SLOT_KEY, _prune_offers, _resolve_blocks, _select_frontier
    )


def _prune_offers(offers: DataFrame, by_contact: Groups, by_seat: Groups) -> DataFrame:
    priority = offer_priority(offers)
    is_top_offer = col("depth") < BLOCK_DEPTH
    block_id = when(is_top_offer, seat_block()).otherwise(
        xxhash64("visit_id", "slot_no")
    )
    ranked = by_seat.preceding(
        offers, [desc("score"), "visit_id"], {"depth": lit(1)}
    ).withColumn("block", block_id)
    ranked = by_contact.totals(
        by_contact.pin(ranked),
        best=F.min(struct(priority.alias("turn"), "block", "depth")),
    )
    ranked = ranked.withColumn("settled", col("best.depth") == 0)
    ranked = ranked.filter(~col("settled") | (priority == col("best.turn")))
    best_in_other_blocks = F.min(when(col("block") != col("best.block"), priority))
    ranked = by_contact.totals(
        by_contact.pin(ranked), best_elsewhere=best_in_other_blocks
    )

    beats_other_blocks = isnull("best_elsewhere") | (priority < col("best_elsewhere"))
    is_slot_taken = bool_or("settled").over(Window.partitionBy("block", *REP_SLOT_KEY))
    blocks = ranked.filter(is_top_offer).select(
        *OFFER_COLUMNS, "block", "settled", beats_other_blocks.alias("in_view")
    )
    contested = (
        blocks.repartition("block")
        .withColumn("seat_taken", is_slot_taken)
        .filter("NOT seat_taken")
    )
    pruned = _walk(contested).union(
        ranked.filter(col("settled") | ~is_top_offer).select(*OFFER_COLUMNS, "settled")
    )
    for groups in (by_contact, by_seat):
        pruned = (
            groups.totals(groups.pin(pruned), taken=bool_or("settled"))
            .filter("settled OR NOT taken")
            .drop("taken")
        )
    return pruned


def _select_frontier(offers: DataFrame, size: int) -> DataFrame:
    """Select the top ``size`` offers per block, which can be resolved independently of the rest."""
    return (
        mark_frontier(offers, [desc("score"), "visit_id", "slot_no"], size)
        .filter("in_front")
        .drop("in_front")
    )


def _resolve_blocks(offers: DataFrame) -> DataFrame:
    return (
        _walk(offers.repartition("block").withColumn("in_view", lit(True)))
        .filter("settled")
        .drop("settled")
    )


def _walk(offers: DataFrame) -> DataFrame:
    """Scan each ``block`` in priority order, dropping rejected offers and marking accepted ones ``settled``.

    A block holds the top offers for its rep slots and must be in a single partition.
    ``in_view`` is true if all better offers for the same contact are in the same block.
    """
    schema = f"{offers.select(*OFFER_COLUMNS).schema.toDDL()}, settled boolean"
    return (
        offers.select(*OFFER_COLUMNS, "block", "in_view")
        .sortWithinPartitions("block", desc("score"), "visit_id", "slot_no")
        .mapInArrow(_assign_sorted_blocks, schema)
    )


def _assign_sorted_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Track whether each contact and rep slot seen so far in the block is guaranteed to be taken.
    current_block = None
    contact_taken = {}
    slot_taken = {}
    for batch in batches:
        rows = zip(*to_lists(batch, "block", "contact_id", *REP_SLOT_KEY, "in_view"))
        keep_indices, settled_flags = [], []
        for index, (block, contact, rep, slot_no, beats_other_blocks) in enumerate(
            rows
        ):
            if block != current_block:
                current_block = block
                contact_taken = {}
                slot_taken = {}
            rep_slot = rep, slot_no
            if contact_taken.get(contact) or slot_taken.get(rep_slot):
                continue
            is_best_for_contact = beats_other_blocks and contact not in contact_taken
            is_best_for_slot = rep_slot not in slot_taken
            contact_taken[contact], slot_taken[rep_slot] = (
                is_best_for_slot,
                is_best_for_contact,
            )
            keep_indices.append(index)
            settled_flags.append(is_best_for_contact and is_best_for_slot)
        remaining = batch.select(OFFER_COLUMNS).take(pa.array(keep_indices, pa.int64()))
        yield remaining.append_column("settled", pa.array(settled_flags, pa.bool_()))
