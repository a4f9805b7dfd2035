"""Build weekly call schedules from a linear model, along with schedule variants and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    flatten,
    floor,
    greatest,
    least,
    lit,
    row_number,
    weekday,
)

from callplan.assignment.additive import (
    RepSlots,
    assign_additive,
    select_best_visit_per_pair,
)
from callplan.functions.dates import format_clock_time
from callplan.functions.numbers import floor_ratio
from callplan.models.additive import AdditiveModel
from callplan.models.scorecard import Scorecard
from callplan.operators.bookings import occupies_seat
from callplan.operators.cleaning import clean_visits, fill_missing
from callplan.operators.groups import left_join_lookup
from callplan.operators.ordering import with_row_number
from callplan.operators.profiling import DURATION_COLUMNS
from callplan.operators.slots import DEFAULT_SLOT_GRID, SlotGrid
from callplan.sources.scratch import materialize

# Call sheet columns taken from the logged visit that a planned call follows up on.
SHEET_CONTACT_COLUMNS = ("contact_name", "specialty", "product")
SHEET_VISIT_COLUMNS = (
    "visit_id",
    "visit_date",
    "weekday",
    "minute_of_day",
    "outcome",
    *DURATION_COLUMNS,
    "note",
)


class Planner:
    """Schedules at most one call per contact in an enriched log, with a rep who has called them before."""

    def __init__(
        self, enriched: DataFrame, model: AdditiveModel, keep: Sequence[str] = ()
    ):
        """``keep`` lists extra columns of the selected visit to include in the schedules."""
        self.model = model
        self.pairs = materialize(
            select_best_visit_per_pair(model.with_base_score(enriched), *keep)
        )

    def week(
        self, grid: SlotGrid = DEFAULT_SLOT_GRID, closed: DataFrame | None = None
    ) -> DataFrame:
        """Build a greedy weekly schedule. ``closed`` optionally lists the ``closed_slots`` to skip per ``rep``."""
        return self._describe(
            assign_additive(self.pairs, RepSlots(self.model.slot_gains(grid), closed)),
            grid,
        )

    def around_bookings(
        self, bookings: DataFrame, grid: SlotGrid = DEFAULT_SLOT_GRID
    ) -> DataFrame:
        """Build a schedule that excludes contacts and rep slots that are already booked."""
        valid_bookings = bookings.filter(occupies_seat(grid))
        closed = valid_bookings.groupBy("rep").agg(
            collect_set("slot_no").alias("closed_slots")
        )
        booked = materialize(
            valid_bookings.select("contact_id", lit(True).alias("booked")).distinct()
        )
        unbooked = (
            left_join_lookup(self.pairs, booked, "contact_id")
            .filter("booked IS NULL")
            .drop("booked")
        )
        return self._describe(
            assign_additive(
                materialize(unbooked), RepSlots(self.model.slot_gains(grid), closed)
            ),
            grid,
        )

    def cycle(self, weeks: int, grid: SlotGrid = DEFAULT_SLOT_GRID) -> DataFrame:
        """Build a multi-week schedule numbered by ``week_no``; unassigned contacts roll over to the next week.

        Runs a single assignment over the slots of all weeks. The penalty for each successive week exceeds
        the score range, so the greedy algorithm finishes one week before starting the next.
        """
        gains = self.model.slot_gains(grid)
        base_score_range = (
            self.pairs.agg(F.max("base_score") - F.min("base_score")).first()[0] or 0
        )
        week_penalty = base_score_range + max(gains) - min(gains) + 1
        rep_slots = RepSlots(
            [gain - week * week_penalty for week in range(weeks) for gain in gains]
        )
        week = floor(col("slot_no") / grid.size)
        schedule = assign_additive(self.pairs, rep_slots).withColumns(
            {
                "week_no": week.cast("int") + 1,
                "slot_no": col("slot_no") % grid.size,
                "score": col("score") + week * week_penalty,
            }
        )
        return self._describe(schedule, grid)

    def coverage(
        self, schedule: DataFrame, grid: SlotGrid = DEFAULT_SLOT_GRID
    ) -> DataFrame:
        """Report whether each contact was scheduled and the score lost relative to their best candidate."""
        best_score = F.max("base_score") + max(self.model.slot_gains(grid))
        contacts = self.pairs.groupBy("contact_id").agg(
            count("*").alias("n_reps"), best_score.alias("best_score")
        )
        return contacts.join(
            schedule.select("contact_id", "score"), "contact_id", "left"
        ).selectExpr(
            *contacts.columns,
            "score IS NOT NULL AS scheduled",
            "best_score - score AS score_lost",
        )

    def gain_by_rep(
        self,
        schedule: DataFrame,
        p_baseline: Column,
        grid: SlotGrid = DEFAULT_SLOT_GRID,
    ) -> DataFrame:
        """Report each rep's load and expected successes, with the sum of ``p_baseline`` over the same calls."""
        reps = self.pairs.groupBy("rep").agg(count("*").alias("n_contacts"))
        call_totals = schedule.groupBy("rep").agg(
            count("*").alias("n_calls"),
            F.sum("p_success").alias("expected_reached"),
            F.sum(p_baseline).alias("expected_at_old_times"),
        )
        return (
            reps.join(call_totals, "rep", "left")
            .fillna(0)
            .withColumn("free_slots", grid.size - col("n_calls"))
            .select(
                "rep",
                "n_contacts",
                "n_calls",
                "free_slots",
                "expected_reached",
                "expected_at_old_times",
            )
        )

    def _describe(self, schedule: DataFrame, grid: SlotGrid) -> DataFrame:
        return grid.describe(schedule).withColumn(
            "p_success", self.model.probability(col("score"))
        )


def call_sheets(
    schedule: DataFrame, visits: DataFrame, grid: SlotGrid = DEFAULT_SLOT_GRID
) -> DataFrame:
    """Build the reps' call sheets: each planned call with its time of day and visit details from the raw log.

    ``call_no`` numbers the calls per rep and day, and ``plan_rank`` ranks all calls by descending score. The
    schedule must include ``n_visits`` and ``success_rate``.
    """
    seconds_per_slot = grid.spacing * 60
    offset_seconds = floor_ratio(
        seconds_per_slot.numerator,
        col("slot_no") % grid.per_day,
        lit(seconds_per_slot.denominator),
    )
    details = fill_missing(clean_visits(visits), DURATION_COLUMNS).select(
        *SHEET_CONTACT_COLUMNS, *SHEET_VISIT_COLUMNS
    )
    ranked = with_row_number(
        materialize(schedule), [desc("score"), "visit_id"], "plan_rank"
    )
    return ranked.join(details, "visit_id").select(
        "contact_id",
        "rep",
        "slot_weekday",
        row_number()
        .over(Window.partitionBy("rep", "slot_weekday").orderBy("slot_no"))
        .alias("call_no"),
        format_clock_time(offset_seconds + grid.first_minute * 60).alias("call_time"),
        "slot_no",
        "slot_minute",
        *details.columns,
        "n_visits",
        "success_rate",
        "score",
        "p_success",
        "plan_rank",
    )


def find_off_duty_slots(
    calls: DataFrame, grid: SlotGrid = DEFAULT_SLOT_GRID
) -> DataFrame:
    """Return each rep's ``closed_slots``: the slots outside their observed calling hours for each weekday."""
    hours = calls.groupBy("rep", weekday("visit_date").alias("day")).agg(
        F.min("minute_of_day").alias("start"), F.max("minute_of_day").alias("end")
    )
    on_duty_slots = flatten(
        collect_list(grid.slots_between(col("day"), col("start"), col("end")))
    )
    return hours.groupBy("rep").agg(
        array_except(grid.all_slots(), on_duty_slots).alias("closed_slots")
    )


def refine_start_times(
    schedule: DataFrame,
    scorecard: Scorecard,
    grid: SlotGrid = DEFAULT_SLOT_GRID,
    call_seconds: int = 60,
) -> DataFrame:
    """Move each call's start time to the highest-scoring whole second in its slot.

    A slot spans the part of the working day that is closer to it than to any other slot. A call lasting
    ``call_seconds`` must end within that interval, so a rep's calls cannot overlap. The score is linear
    in time, so the optimal start is at an endpoint. Calls are not moved if time of day has zero weight.
    """
    minute_weight = scorecard.weight("minute_of_day")
    planned_start = col("slot_minute") * 60
    half_slot = float(grid.spacing * 30)
    earliest = greatest(ceil(planned_start - half_slot), lit(grid.first_minute * 60))
    latest = least(
        floor(planned_start + half_slot) - call_seconds, lit(grid.last_minute * 60)
    )
    if call_seconds > half_slot - 1:
        raise ValueError(
            f"a call of {call_seconds} s does not fit between its planned start and the slot's end"
        )

    start_second = (
        earliest
        if minute_weight < 0
        else latest if minute_weight > 0 else floor(planned_start)
    )
    day_weight = scorecard.category_weight("weekday", "slot_weekday")
    score = (
        col("base_score")
        + day_weight
        + floor_ratio(minute_weight, start_second, lit(60))
    )
    refined = schedule.withColumns(
        {
            "start_time": format_clock_time(start_second),
            "start_minute": start_second / 60,
            "refined_score": score,
        }
    )
    return refined.withColumns(
        {
            "score_gain": col("refined_score") - col("score"),
            "refined_p_success": scorecard.probability(col("refined_score")),
        }
    )


def diff_schedules(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the contacts whose call was 'added', 'dropped', 'reassigned' to another rep or 'moved' in time."""

    def select_with_prefix(schedule: DataFrame, prefix: str) -> DataFrame:
        return schedule.selectExpr(
            "contact_id", f"rep AS {prefix}_rep", f"slot_no AS {prefix}_slot_no"
        )

    change_kind = """CASE WHEN old_rep IS NULL THEN 'added' WHEN new_rep IS NULL THEN 'dropped'
        WHEN old_rep <> new_rep THEN 'reassigned' WHEN old_slot_no <> new_slot_no THEN 'moved' END AS change_kind"""
    return (
        select_with_prefix(old, "old")
        .join(select_with_prefix(new, "new"), "contact_id", "full")
        .selectExpr(
            "contact_id",
            change_kind,
            "old_rep",
            "old_slot_no",
            "new_rep",
            "new_slot_no",
        )
        .filter("change_kind IS NOT NULL")
    )
