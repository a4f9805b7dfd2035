"""Rank and summarize all (call, slot) candidates under a linear model, before conflict resolution."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from callplan.assignment.additive import select_best_visit_per_pair
from callplan.assignment.ranking import rank_in_slots
from callplan.models.additive import AdditiveModel
from callplan.operators.ordering import with_row_number
from callplan.operators.slots import DEFAULT_SLOT_GRID, SlotGrid
from callplan.sources.scratch import materialize

# Number of base scores evaluated against all slots at once, sized so the resulting matrix fits in the CPU cache.
SCORES_PER_CHUNK = 32


def rank_candidates(
    enriched: DataFrame, model: AdditiveModel, grid: SlotGrid
) -> DataFrame:
    """Rank every (call, slot) candidate in the order the greedy algorithm considers them."""
    scored_calls = materialize(
        model.with_base_score(enriched).select("visit_id", "base_score")
    )
    if scored_calls.filter("visit_id IS NULL OR base_score IS NULL").isEmpty():
        ranked = model.with_slot_score(
            rank_in_slots(scored_calls, model.slot_gains(grid)), grid
        )
    else:
        # Nulls cannot be packed into numeric sort keys, so fall back to a row-based sort.
        candidates = model.with_slot_score(grid.expand(scored_calls), grid).select(
            "visit_id", "slot_no", "score"
        )
        ranked = with_row_number(
            candidates, [desc("score"), "visit_id", "slot_no"], "candidate_rank"
        )
    p_success = model.probability(col("score")).alias("p_success")
    return ranked.select("visit_id", "slot_no", "score", p_success, "candidate_rank")


def best_reps_per_contact(
    enriched: DataFrame,
    model: AdditiveModel,
    grid: SlotGrid = DEFAULT_SLOT_GRID,
    top_n: int = 3,
) -> DataFrame:
    """Return the ``top_n`` reps per contact, each with their best visit, scored in the week's best slot."""
    gains = model.slot_gains(grid)
    choice_no = row_number().over(
        Window.partitionBy("contact_id").orderBy(desc("base_score"), "visit_id")
    )
    # Spark also applies the window limit before the shuffle, so contacts with many reps do not cause skew.
    ranked = select_best_visit_per_pair(
        model.with_base_score(enriched), "product"
    ).withColumn("choice_no", choice_no)
    return ranked.filter(col("choice_no") <= top_n).select(
        "contact_id",
        "choice_no",
        "rep",
        "visit_id",
        "product",
        lit(gains.index(max(gains))).alias("slot_no"),
        (col("base_score") + max(gains)).alias("score"),
    )


def slot_score_summary(
    enriched: DataFrame, model: AdditiveModel, grid: SlotGrid = DEFAULT_SLOT_GRID
) -> DataFrame:
    """Compute per-slot score statistics across all calls.

    Calls are first counted by base score. Each task then aggregates its scores for all slots at
    once and emits one partial aggregate per slot for each batch.
    """
    aggregate_batches = partial(
        _sum_by_slot, gains=np.array(model.slot_gains(grid)), unit=model.unit
    )
    schema = "slot_no int, n_candidates bigint, n_predicted bigint, best_score bigint, total_p double"
    partial_sums = (
        model.with_base_score(enriched)
        .groupBy("base_score")
        .count()
        .mapInArrow(aggregate_batches, schema)
    )
    return (
        grid.describe(partial_sums)
        .groupBy("slot_no", "slot_weekday", "slot_minute")
        .agg(
            F.sum("n_candidates").alias("n_candidates"),
            F.sum("n_predicted").alias("n_predicted"),
            F.max("best_score").alias("best_score"),
            (F.sum("total_p") / F.sum("n_candidates")).alias("mean_p"),
        )
    )


def _sum_by_slot(
    batches: Iterator[pa.RecordBatch], gains: np.ndarray, unit: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        base_scores, counts = (
            column.to_numpy() for column in batch.sort_by("base_score").columns
        )
        cum_counts = np.concatenate([[0], counts.cumsum()])
        total_p = np.zeros(len(gains))
        for start in range(0, len(base_scores), SCORES_PER_CHUNK):
            chunk = slice(start, start + SCORES_PER_CHUNK)
            with np.errstate(over="ignore"):
                total_p += counts[chunk] @ (
                    1 / (1 + np.exp(base_scores[chunk, None] / -unit - gains / unit))
                )
        yield pa.record_batch(
            {
                "slot_no": np.arange(len(gains), dtype=np.int32),
                "n_candidates": np.full(len(gains), cum_counts[-1]),
                "n_predicted": cum_counts[-1]
                - cum_counts[base_scores.searchsorted(-gains, side="right")],
                "best_score": base_scores[-1] + gains,
                "total_p": total_p,
            }
        )
