"""Test candidate ranking against an in-memory sort of every (call, slot) pair."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from callplan.assignment.candidates import rank_candidates
from callplan.models.additive import AdditiveModel
from callplan.operators.slots import SlotGrid
from tests.support import rows

GAINS = [3, 0, 3, -2, 1, 10**12, 0]


class StubScorecard(AdditiveModel):
    unit = 1_000_000

    def with_base_score(self, calls):
        return calls

    def slot_gains(self, grid):
        return GAINS


def collect_ranked_candidates(spark, calls):
    calls_df = spark.createDataFrame(calls, "visit_id bigint, base_score bigint")
    candidates_df = rank_candidates(calls_df, StubScorecard(), SlotGrid(per_day=1))
    return rows(candidates_df, "candidate_rank", "score", "visit_id", "slot_no")


def reference_ranking(calls):
    candidates = [
        (base_score + gain, visit, slot)
        for visit, base_score in calls
        for slot, gain in enumerate(GAINS)
    ]
    candidates.sort(key=lambda c: (-c[0], c[1] is not None, c[1], c[2]))
    return [(rank, *candidate) for rank, candidate in enumerate(candidates, 1)]


def test_ranking_handles_ties_duplicates_and_extreme_ids(spark, any_limits):
    calls = [
        tuple(call)
        for call in np.random.default_rng(0)
        .integers([-40, -5], [40, 5], (200, 2))
        .tolist()
    ]
    calls += (
        [(7, 2)] * 150
        + [(visit, 0) for visit in range(100, 400)]
        + [(2**63 - 1, 0), (-(2**63), -(2**62))]
    )
    assert collect_ranked_candidates(spark, calls) == reference_ranking(calls)


@pytest.mark.parametrize("calls", [[], [(1, 5)], [(1, 5), (None, 5)]])
def test_ranking_handles_small_inputs_and_null_ids(spark, calls):
    assert collect_ranked_candidates(spark, calls) == reference_ranking(calls)


def test_full_candidate_table_is_not_materialized(spark, monkeypatch):
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    assert len(
        collect_ranked_candidates(spark, [(visit, visit % 3) for visit in range(30)])
    ) == 30 * len(GAINS)
    assert max(row_counts) == 30
