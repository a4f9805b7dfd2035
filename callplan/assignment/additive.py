"""Greedy assignment for additive scores: a call's ``base_score`` plus a slot's gain.

All calls rank the slots in the same order, so each rep's contacts form a queue: the k-th contact assigned
to a rep gets that rep's k-th best slot. The only remaining decision is which rep gets a shared contact.

A contact's queue position lies between the number of settled contacts ahead of it and the total
number of contacts ahead of it. This gives upper and lower bounds on the rep's offer. A pair is pruned
when its upper bound is below a competing rep's lower bound, which tightens the bounds for the rest of
the queue. Each pass runs two windows over one row per (rep, contact) pair, without expanding by slot.
"""

import heapq
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    min_by,
    row_number,
    struct,
    transform,
    when,
)

from callplan.assignment.passes import mark_frontier, priority_key, resolve_assignments
from callplan.functions.arrays import to_lists
from callplan.functions.numbers import collection_literal
from callplan.operators.groups import (
    Groups,
    fits_broadcast,
    left_join_lookup,
    group_across_partitions,
)
from callplan.sources.scratch import materialize


class RepSlots:
    """Each rep's open slots, sorted by gain descending.

    ``gains`` holds each slot's gain by slot number. ``closed`` optionally has one row per ``rep``
    with the ``closed_slots`` that the rep cannot use.
    """

    def __init__(self, gains: Sequence[int], closed: DataFrame | None = None):
        self._size = len(gains)
        self._gains = collection_literal(list(gains), "array<bigint>")
        self._best_first = collection_literal(
            sorted(range(len(gains)), key=lambda slot: -gains[slot]), "array<int>"
        )
        self._per_rep = None
        if closed is not None:
            open_slots = array_except(self._best_first, "closed_slots").alias(
                "open_slots"
            )
            self._per_rep = materialize(closed.select("rep", open_slots))
            self._small = fits_broadcast(self._per_rep)

    def attach(self, df: DataFrame, by_rep: Groups = Groups(("rep",))) -> DataFrame:
        """Add the ``open_slots`` column. The array is large, so drop it before the next shuffle."""
        if self._per_rep is None:
            return df.withColumn("open_slots", self._best_first)
        if self._small:
            df = left_join_lookup(df, self._per_rep, "rep", small=True)
        else:
            df = by_rep.join(by_rep.pin(df), self._per_rep)
        return df.withColumn("open_slots", coalesce("open_slots", self._best_first))

    def slot(self, position: Column) -> Column:
        """Return the slot for a zero-based queue ``position``, or null if the rep has no slots left."""
        return get("open_slots", least(position, lit(self._size)).cast("int"))

    def gain(self, slot_no: Column) -> Column:
        return get(self._gains, slot_no)


def select_best_visit_per_pair(scored_calls: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the visit with the highest ``base_score`` per rep and contact; no other visit can be assigned."""
    best_visit = min_by(
        struct("visit_id", "base_score", *extra_cols),
        priority_key(col("base_score"), "visit_id"),
    )
    return (
        scored_calls.groupBy("rep", "contact_id")
        .agg(best_visit.alias("best"))
        .select("rep", "contact_id", "best.*")
    )


def assign_additive(pairs: DataFrame, seats: RepSlots) -> DataFrame:
    """Return the accepted pairs, each with its ``slot_no`` and ``score``.

    ``pairs`` is the materialized output of ``select_best_visit_per_pair``.
    """
    null_bounds = dict.fromkeys(
        ["best_offer", "likely_offer", "worst_offer"], lit(None).cast("long")
    )
    initial = pairs.withColumns({"ahead": lit(0).cast("long"), **null_bounds})
    queues = resolve_assignments(
        initial,
        ["rep"],
        partial(_prune_outbid_pairs, seats=seats),
        partial(_resolve_blocks, seats=seats),
        _select_frontier,
    )
    # A pass never settles more contacts for a rep than the rep has slots, so the window partitions are small.
    position = row_number().over(Window.partitionBy("rep").orderBy(*_queue_order())) - 1
    assigned = seats.attach(queues.withColumn("ahead", position))
    assigned = assigned.select(
        *pairs.columns, seats.slot(col("ahead")).alias("slot_no")
    ).filter("slot_no IS NOT NULL")
    return assigned.withColumn("score", col("base_score") + seats.gain(col("slot_no")))


def _queue_order() -> list[Column]:
    return [desc("base_score"), col("visit_id")]


def _prune_outbid_pairs(
    pairs: DataFrame, by_contact: Groups, by_rep: Groups, seats: RepSlots
) -> DataFrame:
    """Drop outbid pairs and recompute the offer bounds. ``ahead`` counts the preceding settled contacts."""
    lower_bound = col("worst_offer")
    upper_bound = col("best_offer")
    guaranteed_priority = F.min(
        when(lower_bound.isNotNull(), priority_key(lower_bound, "visit_id"))
    )
    remaining = by_contact.totals(pairs, assured=guaranteed_priority).filter(
        isnull("assured") | (priority_key(upper_bound, "visit_id") <= col("assured"))
    )
    remaining = by_contact.totals(by_contact.pin(remaining), n_reps=count("*"))

    is_settled = col("n_reps") == 1
    contested = (~is_settled).cast("int")
    sum_exprs = {
        "newly_ahead": 1 - contested,
        "maybe_ahead": contested,
        "likely_ahead": contested / col("n_reps"),
    }
    queued = seats.attach(
        by_rep.preceding(by_rep.pin(remaining), _queue_order(), sum_exprs), by_rep
    )

    def score_at(position: Column) -> Column:
        return col("base_score") + seats.gain(seats.slot(position))

    min_position = col("ahead") + col("newly_ahead")
    bounds = {
        "ahead": min_position,
        "best_offer": score_at(min_position),
        "likely_offer": score_at(min_position + floor("likely_ahead")),
        "worst_offer": score_at(min_position + col("maybe_ahead")),
    }
    return (
        queued.withColumns(bounds)
        .select(*pairs.columns, is_settled.alias("settled"))
        .filter(upper_bound.isNotNull())
    )


def _select_frontier(pairs: DataFrame, size: int) -> DataFrame:
    """Select the pairs of the contacts with the highest estimated offers, plus boundary rows flagged ``beyond``.

    Sequential assignment must stop at a boundary row. These are the next pair of each queue in the
    frontier, and the best pair across all other queues.
    """
    prioritized = Groups.of(pairs, "contact_id").totals(
        pairs, due=F.max("likely_offer")
    )
    marked = mark_frontier(
        materialize(prioritized), [desc("due"), desc("likely_offer"), "visit_id"], size
    )
    priority = when(~col("in_front"), priority_key(col("base_score"), "visit_id"))
    queues = marked.groupBy("block", "rep").agg(
        bool_or("in_front").alias("plays"),
        min_by(struct(*pairs.columns), priority).alias("next"),
    )
    boundaries = (
        queues.filter("next IS NOT NULL")
        .groupBy("block", "plays", when(col("plays"), col("rep")))
        .agg(
            min_by("next", priority_key(col("next.best_offer"), "next.visit_id")).alias(
                "next"
            )
        )
    )
    frontier = marked.filter("in_front").select(
        *pairs.columns, lit(False).alias("beyond")
    )
    return frontier.union(boundaries.select("next.*", lit(True)))


def _resolve_blocks(pairs: DataFrame, seats: RepSlots) -> DataFrame:
    """Resolve the remaining pairs in each block by merging its rep queues in priority order.

    The first row of each queue stores the ``gains`` of the slots that the queue can fill.
    """
    rep_window = Window.partitionBy("rep")
    is_head = row_number().over(rep_window.orderBy(*_queue_order())) == 1
    n_reachable = (
        F.max("ahead").over(rep_window) - col("ahead") + count("*").over(rep_window)
    )
    queued = seats.attach(
        pairs.withColumn("reach", when(is_head, n_reachable).otherwise(0))
    )
    gains = transform(
        expr("slice(open_slots, int(ahead) + 1, int(reach))"), seats.gain
    ).alias("gains")
    schema = pairs.drop("block", "beyond").schema
    blocks = group_across_partitions(queued.select(*pairs.columns, gains), "block")
    return blocks.applyInArrow(
        lambda block: _assign_from_queues(block).select(schema.names), schema
    )


def _assign_from_queues(pairs: pa.Table) -> pa.Table:
    """Assign contacts greedily, using a heap that holds each rep's next contact and slot."""
    pairs = pairs.sort_by(
        [("rep", "ascending"), ("base_score", "descending"), ("visit_id", "ascending")]
    )
    columns = "rep", "contact_id", "visit_id", "base_score", "ahead", "gains"
    reps, contacts, visits, base_scores, ahead_counts, gains = to_lists(pairs, *columns)
    is_boundary = (
        pairs["beyond"].to_numpy()
        if "beyond" in pairs.column_names
        else [False] * len(pairs)
    )
    heap, winners = [], {}

    def push_offer(head: int, row: int, n_assigned: int) -> None:
        if row < len(reps) and reps[row] == reps[head]:
            position = ahead_counts[row] - ahead_counts[head] + n_assigned
            if position < len(gains[head]):
                heapq.heappush(
                    heap,
                    (
                        -base_scores[row] - gains[head].item(position),
                        visits[row],
                        head,
                        row,
                        n_assigned,
                    ),
                )

    for row in range(len(reps)):
        push_offer(row, row, 0)
    while heap:
        _, _, head, row, n_assigned = heapq.heappop(heap)
        if is_boundary[row]:
            break
        accepted = winners.setdefault(contacts[row], row) == row
        push_offer(head, row + 1, n_assigned + accepted)
    return pairs.take(pa.array(winners.values(), pa.int64()))
