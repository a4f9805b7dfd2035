"""Conflict-free assignment with a near-optimal total score, using Bertsekas's auction algorithm.

Rep slots bid for contacts. Each rep's auction runs to completion in a single task, and a contact with
bids from several reps goes to the highest bidder. The prices also give an upper bound on the optimal
total, so iteration stops once the target quality is guaranteed rather than after a fixed number of passes.
"""

import itertools
import logging
from collections import defaultdict, deque

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from callplan.assignment.greedy import (
    BLOCK_DEPTH,
    OFFER_COLUMNS,
    greedy_assign,
    seat_block,
    filter_valid_offers,
)
from callplan.assignment.passes import AssignmentError
from callplan.assignment.teams import team_blocks
from callplan.functions.arrays import to_lists
from callplan.operators.groups import Groups, left_join_lookup, group_across_partitions
from callplan.operators.slots import REP_SLOT_KEY
from callplan.sources.scratch import materialize

logger = logging.getLogger(__name__)

# This many per-rep passes usually suffice. Later passes group reps by team and use longer shortlists.
PASSES_BY_REP = 3

# Up to this size Spark also applies the window limit before the shuffle, which protects against skewed rep slots.
LONG_SHORTLIST_SIZE = 1000


def assign_near_optimal(offers: DataFrame, quality: float = 0.98) -> DataFrame:
    """Select positive-score offers whose total is at least ``quality`` times the optimum."""
    if not 0 < quality < 1:
        raise ValueError(f"quality must lie strictly between 0 and 1, got {quality}")
    valid_offers = materialize(filter_valid_offers(offers).filter("score > 0"))
    by_contact, by_rep_slot = Groups.several(valid_offers, ["contact_id"], REP_SLOT_KEY)

    # Each bid is raised by this fraction of its score, which uses half of the allowed optimality gap.
    markup = (1 - quality) / 2
    teams = None
    shortlist_size = BLOCK_DEPTH
    previous_checksum = None
    shortlists = _build_shortlists(
        valid_offers.withColumns({"price": lit(0.0), "held": lit(False)}),
        shortlist_size,
    )
    for iteration in itertools.count():
        if iteration == PASSES_BY_REP:
            teams = team_blocks(valid_offers, by_contact)
            shortlist_size = LONG_SHORTLIST_SIZE
        winning_bids = by_contact.pin(_sell(shortlists, teams, markup))
        priced_offers = by_contact.join(valid_offers, winning_bids).selectExpr(
            *OFFER_COLUMNS,
            "coalesce(sale.price, 0) AS price",
            "visit_id <=> sale.visit_id AND slot_no <=> sale.slot_no AS held",
        )
        shortlists = materialize(_build_shortlists(priced_offers, shortlist_size))
        quality_bound, checksum = _measure_progress(shortlists)
        logger.info(
            "auction pass %d reached at least %.1f%% of the best total",
            iteration + 1,
            100 * quality_bound,
        )
        if quality_bound >= quality:
            break
        if checksum == previous_checksum and iteration > PASSES_BY_REP:
            raise AssignmentError(
                f"the auction is stuck at {quality_bound:.1%} of the best total"
            )
        previous_checksum = checksum

    # The auction may leave a few rep slots unassigned, so fill them greedily.
    accepted = shortlists.filter("held").select(*OFFER_COLUMNS)
    remaining = valid_offers
    for groups in (by_contact, by_rep_slot):
        assigned_keys = accepted.select(*groups.keys, lit(True).alias("taken"))
        remaining = (
            groups.join(remaining, assigned_keys).filter("taken IS NULL").drop("taken")
        )
    return accepted.unionByName(greedy_assign(remaining))


def _sell(shortlists: DataFrame, teams: DataFrame | None, markup: float) -> DataFrame:
    """Run one auction per rep or team, and return each contact's highest bid as ``sale``."""
    with_block = (
        shortlists.withColumn("block", col("rep"))
        if teams is None
        else left_join_lookup(shortlists, teams, "rep")
    )
    blocks = group_across_partitions(
        with_block.withColumn("block", seat_block("block")), "block"
    )
    schema = f"{shortlists.select(*OFFER_COLUMNS).schema.toDDL()}, price double"
    bids = blocks.applyInArrow(lambda block: _run_block_auction(block, markup), schema)
    return bids.groupBy("contact_id").agg(
        F.max(struct("price", "visit_id", "slot_no")).alias("sale")
    )


def _measure_progress(shortlists: DataFrame) -> tuple[float, int]:
    """Return a lower bound on solution quality and a checksum of the winning bids.

    Quality is the held offers' total score divided by an upper bound on the optimum: the sum of all
    prices plus each rep slot's best profit.
    """
    upper_bound_expr = "sum(if(held, price, 0) + if(depth = 1, best_profit, 0))"
    quality_expr = (
        f"coalesce(try_divide(sum(if(held, double(score), 0)), {upper_bound_expr}), 1)"
    )
    return shortlists.selectExpr(
        quality_expr, "bit_xor(if(held, xxhash64(visit_id, slot_no, price), 0))"
    ).first()


def _build_shortlists(priced_offers: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` offers per rep slot, by profit at the current prices.

    ``reserve`` is an upper bound on the profit of any excluded offer. If a rep slot's best profit falls
    below it, the slot stops bidding until the next pass rebuilds its shortlist from all offers.
    """
    slot_window = Window.partitionBy(*REP_SLOT_KEY)
    profit = col("score") - col("price")
    rank = row_number().over(
        slot_window.orderBy(
            desc("held"), profit.desc(), xxhash64("visit_id", "slot_no")
        )
    )
    top_offers = (
        priced_offers.filter(col("held") | (profit > 0))
        .withColumn("depth", rank)
        .filter(col("depth") <= size)
    )
    return top_offers.withColumns(
        {
            "best_profit": greatest(F.max(profit).over(slot_window), lit(0.0)),
            "reserve": F.max(when(col("depth") == size, profit).otherwise(0.0)).over(
                slot_window
            ),
        }
    )


def _run_block_auction(block: pa.Table, markup: float) -> pa.Table:
    """Run a block's auction until no unassigned rep slot can bid, and return the held offers with prices."""
    block = block.sort_by([("slot_no", "ascending"), ("visit_id", "ascending")])
    contacts, scores, prices, reserves, is_held = to_lists(
        block, "contact_id", "score", "price", "reserve", "held"
    )
    rep_slots = list(zip(*to_lists(block, *REP_SLOT_KEY)))
    prices = dict(zip(contacts, prices))
    reserves = dict(zip(rep_slots, reserves))
    offers_by_slot = defaultdict(list)
    for offer, rep_slot in enumerate(rep_slots):
        offers_by_slot[rep_slot].append(offer)

    winners = {
        contact: offer for offer, contact in enumerate(contacts) if is_held[offer]
    }
    assigned_slots = {rep_slots[offer] for offer in winners.values()}
    pending_slots = deque(
        rep_slot for rep_slot in offers_by_slot if rep_slot not in assigned_slots
    )
    while pending_slots:
        rep_slot = pending_slots.popleft()
        ranked = sorted(
            (
                (scores[offer] - prices[contacts[offer]], offer)
                for offer in offers_by_slot[rep_slot]
            ),
            reverse=True,
        )
        profit, offer = ranked[0]
        if profit <= 0 or profit < reserves[rep_slot]:
            continue
        second_best_profit = max(
            ranked[1][0] if len(ranked) > 1 else 0, reserves[rep_slot]
        )
        contact = contacts[offer]
        prices[contact] += profit - second_best_profit + markup * scores[offer]
        if contact in winners:
            pending_slots.append(rep_slots[winners[contact]])
        winners[contact] = offer

    winning_offers = block.select(OFFER_COLUMNS).take(
        pa.array(winners.values(), pa.int64())
    )
    return winning_offers.append_column(
        "price", pa.array([prices[contact] for contact in winners], pa.float64())
    )
