"""Greedy assignment for models that rank the slots differently for each call.

The call-by-slot score matrix is only computed inside tasks. Reps who share many contacts form a block,
and each block assigns its own slots. A contact with offers from several blocks keeps the best one, and
the rejected blocks retry with that offer as a threshold. A contact's offer can only improve, so the
passes converge to the greedy result (Gale-Shapley deferred acceptance).
"""

import heapq
import logging
from collections import Counter, defaultdict, deque
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, struct, xxhash64

from callplan.assignment.passes import AssignmentError, priority_key
from callplan.assignment.teams import team_blocks
from callplan.functions.arrays import to_lists, to_matrix
from callplan.operators.groups import (
    Groups,
    fits_broadcast,
    left_join_lookup,
    group_across_partitions,
)
from callplan.settings import TASK_ROWS
from callplan.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Profiles in each task's LRU score cache, at 8 bytes per slot each. Evicted profiles are rescored.
CACHED_PROFILES = 8192

PICK_COLUMNS = ("contact_id", "visit_id", "rep", "block")

# Sentinel values for a contact with no competing offer.
NO_RIVAL_DEFAULTS = {"rival_score": -np.inf, "rival_visit_id": 0}

# Sentinel values for a call with no slot carried over from the previous pass.
UNASSIGNED_DEFAULTS = {"own_slot": -1, "own_score": 0.0}

SlotScorer = Callable[[np.ndarray], np.ndarray]


def assign_dense(calls: DataFrame, scorer: SlotScorer, n_slots: int) -> DataFrame:
    """Return the accepted calls, each with its ``slot_no`` and ``score``.

    ``scorer`` maps a call's ``profile``, an array of doubles, to a finite score for each of the ``n_slots`` slots.
    """
    calls = materialize(calls)
    by_contact = Groups.of(calls, "contact_id")
    blocks = team_blocks(calls, by_contact)
    max_load = blocks.agg(F.max("load")).first()[0] or 0
    can_broadcast = fits_broadcast(blocks)

    default_cols = {
        name: lit(value)
        for name, value in (NO_RIVAL_DEFAULTS | UNASSIGNED_DEFAULTS).items()
    }
    rows = left_join_lookup(calls, blocks, "rep", small=can_broadcast).withColumns(
        default_cols
    )
    schema = f"{rows.select(*PICK_COLUMNS).schema.toDDL()}, slot_no int, score double"
    priority = priority_key(col("score"), "visit_id", integral=False)
    carried_over, seen_checksums = None, set()
    while True:
        rows = _prune_oversized_reps(rows, scorer, n_slots, max_load)
        proposals = group_across_partitions(rows, "block").applyInArrow(
            lambda block: _assign_block(block, scorer, n_slots), schema
        )
        if carried_over is not None:
            proposals = proposals.unionByName(carried_over)
        proposals = by_contact.totals(by_contact.pin(proposals), best=F.min(priority))
        proposals = materialize(
            proposals.withColumn("kept", priority == col("best")).drop("best")
        )
        held = proposals.filter("kept").drop("kept")
        rejected_blocks = (
            proposals.filter("NOT kept")
            .groupBy("block")
            .agg(F.min(priority).alias("first_refused"))
        )
        n_rejected, checksum = proposals.selectExpr(
            "count_if(NOT kept)", "bit_xor(xxhash64(visit_id, slot_no))"
        ).first()
        logger.info("contacts turned down %d calls in this pass", n_rejected)
        if n_rejected == 0:
            return held.drop("block")
        if checksum in seen_checksums:
            raise AssignmentError(
                f"the assignment is stuck with {n_rejected} calls turned down"
            )
        seen_checksums.add(checksum)

        carried_over = held.join(rejected_blocks, "block", "left_anti")
        retry_calls = left_join_lookup(
            calls, blocks.join(rejected_blocks, "block"), "rep", small=can_broadcast
        )
        rows = _with_rivals(
            retry_calls.filter("block IS NOT NULL"),
            held.withColumn("turn", priority),
            by_contact,
        )


def _with_rivals(rows: DataFrame, held: DataFrame, by_contact: Groups) -> DataFrame:
    """Add each call's competing offer from another block, or the slot it retains from the previous pass.

    A proposal that ranks above its block's first rejected one would not change, so it is not rescored.
    """
    held_offers = held.select(
        "contact_id",
        struct("block", "score", "visit_id", "slot_no", "turn").alias("holder"),
    )
    joined = by_contact.join(rows, held_offers).selectExpr(
        *rows.drop("first_refused").columns,
        "if(holder.block <> block, holder.score, NULL) AS rival_score",
        "holder.visit_id AS rival_visit_id",
        "if(holder.visit_id = visit_id AND holder.turn < first_refused, holder.slot_no, NULL) AS own_slot",
        "holder.score AS own_score",
    )
    return joined.fillna(NO_RIVAL_DEFAULTS | UNASSIGNED_DEFAULTS)


def _prune_oversized_reps(
    rows: DataFrame, scorer: SlotScorer, n_slots: int, max_load: int
) -> DataFrame:
    """Prune reps too large for a block by repeatedly hash-bucketing their contacts and keeping those assigned.

    A contact that gets no slot within its bucket cannot get one against all of the rep's contacts.
    """
    max_block_rows = TASK_ROWS.of(rows.sparkSession)
    if max_load <= max_block_rows:
        return rows
    columns = rows.columns

    def filter_assigned(bucket: pa.Table) -> pa.Table:
        return bucket.select(columns).filter(
            pc.is_in(
                bucket["contact_id"],
                _assign_block(bucket, scorer, n_slots)["contact_id"],
            )
        )

    oversized = rows.filter(col("load") > max_block_rows)
    load_per_bucket = max_block_rows
    while load_per_bucket < max_load:
        bucketed = oversized.withColumn(
            "heat", pmod(xxhash64("contact_id"), ceil(col("load") / load_per_bucket))
        )
        oversized = group_across_partitions(bucketed, "rep", "heat").applyInArrow(
            filter_assigned, rows.schema
        )
        load_per_bucket *= max(max_block_rows // (2 * n_slots), 2)
    return rows.filter(col("load") <= max_block_rows).unionByName(oversized)


def _assign_block(block: pa.Table, scorer: SlotScorer, n_slots: int) -> pa.Table:
    """Run greedy assignment on one block, considering only candidates that beat their contact's competing offer.

    Calls with the same rep and profile share a queue, with one heap entry for their best available slot.
    An entry whose slot has since been taken is lazily recomputed when popped, unless the rep is fully
    booked or all contacts in the queue are already assigned.
    """
    block = block.sort_by("visit_id")
    reps, contacts, visits = to_lists(block, "rep", "contact_id", "visit_id")
    rival_scores, rival_visits = to_lists(block, *NO_RIVAL_DEFAULTS)
    slot_penalties = defaultdict(lambda: np.zeros(n_slots))
    heap, assignments, n_assigned = [], {}, Counter()
    for row, (slot, score) in enumerate(zip(*to_lists(block, *UNASSIGNED_DEFAULTS))):
        if slot >= 0:
            assignments[contacts[row]] = row, slot, score
            slot_penalties[reps[row]][slot] = -np.inf
            n_assigned[reps[row]] += 1

    queues = defaultdict(deque)
    for row, profile in enumerate(to_matrix(block["profile"])):
        if contacts[row] not in assignments:
            queues[reps[row], profile.tobytes()].append(row)
    score_profile = lru_cache(CACHED_PROFILES)(
        lambda profile: scorer(np.frombuffer(profile))
    )

    def push_offer(rep: str, profile: bytes) -> None:
        queue = queues[rep, profile]
        while queue and contacts[queue[0]] in assignments:
            queue.popleft()
        if queue and n_assigned[rep] < n_slots:
            scores = score_profile(profile) + slot_penalties[rep]
            slot = int(scores.argmax())
            if not slot_penalties[rep][slot]:
                heapq.heappush(
                    heap, (-scores.item(slot), visits[queue[0]], slot, rep, profile)
                )

    for rep, profile in queues:
        push_offer(rep, profile)
    while heap:
        cost, visit, slot, rep, profile = heapq.heappop(heap)
        if not slot_penalties[rep][slot]:
            row = queues[rep, profile].popleft()
            is_outbid = (-rival_scores[row], rival_visits[row]) < (cost, visit)
            if not is_outbid and contacts[row] not in assignments:
                assignments[contacts[row]] = row, slot, -cost
                slot_penalties[rep][slot] = -np.inf
                n_assigned[rep] += 1
        push_offer(rep, profile)

    records = np.array(
        list(assignments.values()),
        [("row", np.int64), ("slot_no", np.int32), ("score", np.float64)],
    )
    assigned_calls = block.select(PICK_COLUMNS).take(records["row"])
    return assigned_calls.append_column("slot_no", [records["slot_no"]]).append_column(
        "score", [records["score"]]
    )
