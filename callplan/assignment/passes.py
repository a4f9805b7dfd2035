"""Driver loop shared by the exact assignment algorithms: accept guaranteed matches, then iterate on the rest."""

import itertools
import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from callplan.operators.components import label_nodes, components_by_shared_key
from callplan.operators.groups import Groups, left_join_lookup
from callplan.settings import TASK_ROWS
from callplan.sources.scratch import materialize

logger = logging.getLogger(__name__)

# A pass that leaves more than this fraction of its rows unresolved has stalled on long conflict chains.
STALL_RATIO = 0.5

# Passes converge slowly on such chains, so a task may resolve this multiple of the usual row limit.
CHAIN_ALLOWANCE = 5

BlockResolver = Callable[[DataFrame], DataFrame]
FrontierSelector = Callable[[DataFrame, int], DataFrame]


class AssignmentError(RuntimeError):
    """Raised when an assignment is incomplete or violates a constraint, and must not be used."""


def resolve_assignments(
    candidates: DataFrame,
    owner_keys: Sequence[str],
    prune: Callable[[DataFrame, Groups, Groups], DataFrame],
    resolve_blocks: BlockResolver,
    select_frontier: FrontierSelector,
) -> DataFrame:
    """Match contacts to ``owner_keys`` (reps or rep slots) and return the accepted rows.

    ``prune`` runs one parallel pass. It receives the unresolved rows with their groups by contact and by
    owner, drops those guaranteed to be rejected, and marks those guaranteed to be accepted as ``settled``.
    Typically fewer than 10% remain unresolved, so the first pass dominates the cost.

    ``resolve_blocks`` resolves rows sequentially within each ``block``. It receives the last few unresolved
    rows and, after a stalled pass, the connected components of the unresolved rows. If a component is too
    large for a task, ``select_frontier`` limits it to the given number of highest-priority rows. A component
    of any size or shape therefore shrinks by about one task's worth of rows per pass.
    """
    row_limit = TASK_ROWS.of(candidates.sparkSession)
    settled_dfs = []
    previous_count = float("inf")
    n_stalls = 0
    for iteration in itertools.count(1):
        pruned = materialize(
            prune(candidates, *Groups.several(candidates, ["contact_id"], owner_keys))
        )
        settled_dfs.append(pruned.filter("settled").drop("settled"))
        candidates = pruned.filter("NOT settled").drop("settled")
        n_unresolved = candidates.count()
        logger.info("assignment pass %d left %d rows open", iteration, n_unresolved)
        if n_unresolved == 0:
            break
        if n_unresolved <= row_limit:
            settled_dfs.append(resolve_blocks(candidates.withColumn("block", lit(0))))
            break
        if n_unresolved >= previous_count:
            raise AssignmentError(
                f"the assignment is stuck with {n_unresolved} open candidates"
            )
        if n_unresolved > STALL_RATIO * previous_count:
            n_stalls += 1
            edges = candidates.withColumn("node", xxhash64(*owner_keys))
            # Components can only split, so old labels stay valid. Recomputing is expensive, so back off exponentially.
            if n_stalls.bit_count() == 1:
                labels = components_by_shared_key(edges, "node", "contact_id")
            small, large = _split_components_by_size(
                label_nodes(edges, "node", labels).drop("node"),
                n_unresolved // row_limit + 1,
                row_limit,
            )
            settled_dfs.append(materialize(resolve_blocks(small)))
            if large is None:
                break
            candidates = _drop_competing_rows(
                large.drop("block"),
                resolve_blocks(select_frontier(large, CHAIN_ALLOWANCE * row_limit)),
                owner_keys,
            )
        previous_count = n_unresolved
    return reduce(DataFrame.unionByName, settled_dfs)


def _split_components_by_size(
    df: DataFrame, n_blocks: int, row_limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the components that fit in a task, bucketed into blocks, and any oversized ones, one per block."""
    oversized = materialize(
        df.groupBy("component")
        .count()
        .filter(col("count") > CHAIN_ALLOWANCE * row_limit)
    )
    with_counts = left_join_lookup(df, oversized, "component").withColumnRenamed(
        "component", "block"
    )
    small = (
        with_counts.filter("count IS NULL")
        .withColumn("block", pmod("block", lit(n_blocks)))
        .drop("count")
    )
    return small, (
        None
        if oversized.isEmpty()
        else with_counts.filter("count IS NOT NULL").drop("count")
    )


def _drop_competing_rows(
    df: DataFrame, winners: DataFrame, owner_keys: Sequence[str]
) -> DataFrame:
    """Drop all other rows for each winner's contact, so that the next pass settles it."""
    candidate_key = struct("visit_id", *owner_keys)
    joined = left_join_lookup(
        df,
        materialize(winners.select("contact_id", candidate_key.alias("winner"))),
        "contact_id",
    )
    return joined.filter(isnull("winner") | (candidate_key == col("winner"))).select(
        df.columns
    )


def mark_frontier(df: DataFrame, order: Sequence[Column | str], size: int) -> DataFrame:
    """Add an ``in_front`` flag for the first ``size`` rows of each ``block``. Supports blocks of any size."""
    ranked = Groups.of(df, "block").preceding(df, order, {"place": lit(1)})
    return ranked.select(*df.columns, (col("place") < size).alias("in_front"))


def priority_key(score: Column, *tie_breakers: str, integral: bool = True) -> Column:
    """Return a sort key that is smaller for better candidates. Unlike negation, ``~`` cannot overflow."""
    return struct(
        (bitwise_not(score) if integral else -score).alias("rank"), *tie_breakers
    )


def check_conflict_free(schedule: DataFrame, rep_slot_keys: Sequence[str]) -> None:
    """Raise ``AssignmentError`` unless every contact and every rep slot occurs at most once."""
    n_calls, n_contacts, n_rep_slots = schedule.agg(
        count("*"), count_distinct("contact_id"), count_distinct(*rep_slot_keys)
    ).first()
    if not n_calls == n_contacts == n_rep_slots:
        raise AssignmentError(
            f"the schedule has {n_calls} calls for {n_contacts} contacts in {n_rep_slots} seats"
        )
