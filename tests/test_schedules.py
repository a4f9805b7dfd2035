"""Test published schedules against exhaustive scoring of every (call, slot) pair."""

import random
from fractions import Fraction
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

from callplan.assignment.greedy import OFFER_COLUMNS
from callplan.assignment.passes import AssignmentError
from callplan.assignment.schedules import Planner, refine_start_times
from callplan.functions.numbers import floor_ratio
from callplan.models.scorecard import Scorecard
from callplan.operators.encoding import with_slot_time
from callplan.operators.history import enrich_log
from callplan.operators.slots import DEFAULT_SLOT_GRID, SlotGrid
from callplan.plans import scheduling
from callplan.queries import schedules
from callplan.queries.inputs import (
    load_champion_model,
    load_enriched_calls,
    read_raw_visits,
    load_model_weights,
)
from callplan.sources.store import Store
from callplan.sources.tables import read_table
from tests.support import reference_greedy_assign, rows

SMALL_SLOT_GRID = SlotGrid(per_day=2)


def assert_is_greedy(schedule, calls, model, grid, keys=("visit_id",)):
    """Assert no conflicts, probabilities matching the model, and each candidate blocked by an equal or better call."""
    candidates = model.predict(with_slot_time(grid.describe(grid.expand(calls))))
    join_keys = [*keys, "contact_id", "rep", "slot_no", "slot_weekday", "slot_minute"]
    candidates, schedule = (
        candidates.select(*join_keys, "p_success").toArrow().to_pandas(),
        schedule.toPandas(),
    )
    assert (
        schedule.contact_id.is_unique
        and not schedule.duplicated(["rep", "slot_no"]).any()
    )

    matched = schedule.merge(candidates, on=join_keys)
    assert len(matched) == len(schedule)
    assert np.allclose(matched.p_success_x, matched.p_success_y, rtol=0, atol=1e-9)
    blocking_probs = [
        candidates[conflict_keys].merge(schedule, how="left").p_success
        for conflict_keys in (["contact_id"], ["rep", "slot_no"])
    ]
    assert (np.fmax(*blocking_probs) >= candidates.p_success - 1e-9).all()


@pytest.mark.parametrize("model_name", ["champion", "challenger"])
def test_stored_model_schedule_matches_greedy_reference(spark, awkward_dir, model_name):
    model = Scorecard.from_tables(*load_model_weights(spark, awkward_dir), model_name)
    calls_df = load_enriched_calls(spark, awkward_dir)
    candidates_df = model.with_slot_score(
        SMALL_SLOT_GRID.expand(model.with_base_score(calls_df)), SMALL_SLOT_GRID
    )
    schedule_df = Planner(calls_df, model).week(SMALL_SLOT_GRID)
    assert rows(schedule_df, *OFFER_COLUMNS) == reference_greedy_assign(
        rows(candidates_df, *OFFER_COLUMNS)
    )


def test_cycle_matches_sequential_weekly_planning(spark, awkward_dir):
    grid = SlotGrid(per_day=1)
    model = load_champion_model(spark, awkward_dir)
    calls_df = load_enriched_calls(spark, awkward_dir)
    remaining = rows(
        model.with_slot_score(grid.expand(model.with_base_score(calls_df)), grid),
        *OFFER_COLUMNS,
    )
    cycle = rows(Planner(calls_df, model).cycle(3, grid), "week_no", *OFFER_COLUMNS)
    for week_no in (1, 2, 3):
        expected = reference_greedy_assign(remaining)
        assert (
            expected and [call[1:] for call in cycle if call[0] == week_no] == expected
        )
        scheduled_contacts = {call[0] for call in expected}
        remaining = [
            candidate
            for candidate in remaining
            if candidate[0] not in scheduled_contacts
        ]


def test_schedule_with_conflict_is_not_published(spark, awkward_dir, output):
    schedule_df = schedules.scorecard_schedule(spark, awkward_dir, output)
    with pytest.raises(AssignmentError), Store(spark, output).publish() as version:
        scheduling.write_schedule(version, schedule_df.union(schedule_df.limit(1)))
    assert rows(Store(spark, output).read("schedule")) == rows(schedule_df)


def test_replan_is_idempotent(spark, awkward_dir, output):
    inputs = (
        read_raw_visits(spark, awkward_dir),
        read_table(spark, awkward_dir, "visit_changes"),
        load_champion_model(spark, awkward_dir),
    )
    assert not scheduling.replan(*inputs, output).isEmpty()
    assert scheduling.replan(*inputs, output).isEmpty()


@pytest.mark.parametrize("model_name", ["champion", "challenger"])
def test_refined_start_time_maximizes_score_within_slot(spark, awkward_dir, model_name):
    model = Scorecard.from_tables(*load_model_weights(spark, awkward_dir), model_name)
    scored_slots_df = model.with_slot_score(
        DEFAULT_SLOT_GRID.slots(spark).withColumn("base_score", lit(7)),
        DEFAULT_SLOT_GRID,
    )
    half_slot_sec = float(DEFAULT_SLOT_GRID.spacing * 30)
    weight_per_sec = model.weight("minute_of_day") / 60
    for call in refine_start_times(scored_slots_df, model).collect():
        planned_sec = call.slot_minute * 60
        search_range = range(
            max(int(planned_sec) - 200, 480 * 60),
            min(int(planned_sec) + 200, 1163 * 60) + 1,
        )
        valid_starts = [
            second
            for second in search_range
            if planned_sec - half_slot_sec <= second <= planned_sec + half_slot_sec - 60
        ]
        best_start = max(valid_starts, key=lambda second: second * weight_per_sec)
        assert (
            call.start_time
            == f"{best_start // 3600:02}:{best_start // 60 % 60:02}:{best_start % 60:02}"
        )
        assert (
            0
            <= call.score_gain
            == pytest.approx((best_start - planned_sec) * weight_per_sec, abs=1)
        )


def test_refinement_preserves_assignments_and_increases_expected_successes(
    spark, awkward_dir
):
    refined_df = schedules.refine_within_slots(spark, awkward_dir)
    schedule_df = schedules.scorecard_schedule(spark, awkward_dir)
    assert rows(refined_df, *OFFER_COLUMNS) == rows(schedule_df, *OFFER_COLUMNS)
    assert refined_df.selectExpr("sum(refined_p_success) > sum(p_success)").first()[0]


@pytest.mark.parametrize("weight", [0, 4_700_000, -4_700_001, 2**60])
def test_floor_ratio_matches_integer_floor_division(spark, weight):
    counts = [
        (0, 1),
        (1, 3),
        (2, 3),
        (7, 7),
        (3 * 10**12 - 1, 3 * 10**12),
        (10**17 + 1, 10**18 + 7),
    ]
    df = spark.createDataFrame(counts, "reached bigint, visits bigint")
    actual = df.select(floor_ratio(weight, df.reached, df.visits)).collect()
    assert [row[0] for row in actual] == [
        weight * reached // visits for reached, visits in counts
    ]


def test_grid_includes_day_start_and_end(spark):
    assert DEFAULT_SLOT_GRID.times()[200:202] == [
        ("Tuesday", 480),
        ("Tuesday", 480 + Fraction(683, 199)),
    ]
    assert rows(DEFAULT_SLOT_GRID.slots(spark))[-1] == (1399, "Sunday", 1163.0)
    assert rows(SlotGrid(600, 600).slots(spark).select("slot_minute").distinct()) == [
        (600.0,)
    ]


@pytest.mark.parametrize(
    "grid",
    [
        DEFAULT_SLOT_GRID,
        SlotGrid(480, 600, 5),
        SlotGrid(540, 540, 3),
        SlotGrid(per_day=1),
    ],
)
def test_slots_between_returns_slots_in_inclusive_range(spark, grid):
    intervals = list(
        combinations_with_replacement([0, 479, 480, 481, 510, 540, 541, 1163, 1164], 2)
    )
    intervals_df = spark.createDataFrame(intervals, "start int, end int")
    tuesday_slots = {
        slot_no: minute
        for slot_no, (day, minute) in enumerate(grid.times())
        if day == "Tuesday"
    }
    for start, end, actual in intervals_df.withColumn(
        "found", grid.slots_between(lit(1), intervals_df.start, intervals_df.end)
    ).collect():
        assert actual == [
            slot_no
            for slot_no, minute in tuesday_slots.items()
            if start <= minute <= end
        ]
