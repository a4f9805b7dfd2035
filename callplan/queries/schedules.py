"""Weekly scheduling queries: at most one call per contact and per rep slot, from a rep who has called them before."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callplan.assignment.schedules import (
    Planner,
    find_off_duty_slots,
    refine_start_times,
)
from callplan.operators import bookings, components
from callplan.operators.slots import DEFAULT_SLOT_GRID
from callplan.plans import scheduling
from callplan.queries import common_sql as sql
from callplan.queries.inputs import (
    load_champion_model,
    load_clean_calls,
    load_enriched_calls,
    resolve_output_folder,
    read_raw_visits,
)
from callplan.sources.tables import read_table

PLANNED_CALL_COLUMNS = ("visit_id", "rep", "slot_no", "score")

VALID_BOOKINGS_CTE = """
    valid AS (
        SELECT * FROM bookings WHERE rep IS NOT NULL AND contact_id IS NOT NULL AND slot_no BETWEEN 0 AND 1399)"""


def workbooks_to_call_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: ingest workbooks, profile the data, train a model and publish the schedule."""
    return scheduling.plan_from_workbooks(
        read_table(spark, data_dir, "workbooks"), resolve_output_folder(spark, output)
    )


def weekly_schedule(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a call success model on the call log and publish the weekly schedule."""
    return scheduling.plan_from_log(
        read_raw_visits(spark, data_dir), resolve_output_folder(spark, output)
    )


def network_schedule(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the weekly schedule with the neural network, which lets the best call time vary by contact."""
    return scheduling.plan_with_network(
        read_raw_visits(spark, data_dir), resolve_output_folder(spark, output)
    )


def scorecard_schedule(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the weekly schedule using the stored champion model, without retraining."""
    model = load_champion_model(spark, data_dir)
    return scheduling.plan_with_scorecard(
        read_raw_visits(spark, data_dir), model, resolve_output_folder(spark, output)
    )


SCORECARD_SCHEDULE_SQL = f"""
    WITH RECURSIVE {sql.schedule_ctes()}
    SELECT contact_id, visit_id, rep, product, slot_no, slot_weekday, slot_minute, score, p_success
    FROM schedule"""


def observed_day_call_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the weekly schedule within the working hours observed in the log and publish the reps' call sheets."""
    model = load_champion_model(spark, data_dir)
    return scheduling.plan_call_sheets(
        read_raw_visits(spark, data_dir), model, resolve_output_folder(spark, output)
    )


OBSERVED_DAY_CALL_SHEETS_SQL = f"""
    WITH RECURSIVE {sql.schedule_ctes(working_day=sql.OBSERVED_DAY_BOUNDS)}
    SELECT contact_id, rep, slot_weekday,
        row_number() OVER (PARTITION BY rep, slot_weekday ORDER BY slot_no) AS call_no,
        (TIME '00:00:00' + to_seconds(ticks * 60 // 199))::VARCHAR AS call_time, slot_no, slot_minute,
        contact_name, specialty, product, visit_id, visit_date, weekday, minute_of_day, outcome,
        if(NOT isnan(dial_sec), dial_sec, 0) AS dial_sec, if(NOT isnan(talk_sec), talk_sec, 0) AS talk_sec, note,
        n_visits, success_rate, score, p_success, row_number() OVER (ORDER BY score DESC, visit_id) AS plan_rank
    FROM schedule JOIN enriched USING (visit_id, rep, contact_id, product)"""


def minute_grid_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly schedule with one-minute slots so that busy reps can call more contacts."""
    grid = DEFAULT_SLOT_GRID.every_minute()
    weekday_no = grid.weekday_no(col("slot_no")).alias("weekday_no")
    schedule_df = _build_planner(spark, data_dir).week(grid)
    return schedule_df.select(
        "contact_id",
        "visit_id",
        "rep",
        weekday_no,
        col("slot_minute").cast("int"),
        "score",
    )


MINUTE_GRID_SCHEDULE_SQL = f"""
    WITH RECURSIVE {sql.schedule_ctes(per_day=684)}
    SELECT contact_id, visit_id, rep, slot_no // 684 AS weekday_no, slot_minute::INT AS slot_minute, score
    FROM schedule"""


def rep_hours_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly schedule within each rep's observed working days and hours."""
    schedule_df = _build_planner(spark, data_dir).week(
        closed=find_off_duty_slots(load_clean_calls(spark, data_dir))
    )
    return schedule_df.select("contact_id", *PLANNED_CALL_COLUMNS)


WITHIN_REP_HOURS = """(
    SELECT slot_minute BETWEEN min(minute_of_day) AND max(minute_of_day)
    FROM clean WHERE clean.rep = reps.rep AND weekday = slot_weekday)"""

REP_HOURS_SCHEDULE_SQL = f"""
    WITH RECURSIVE {sql.schedule_ctes(seat_is_open=WITHIN_REP_HOURS)}
    SELECT contact_id, visit_id, rep, slot_no, score FROM schedule"""


def schedule_around_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly schedule, excluding manually booked rep slots and contacts."""
    schedule_df = _build_planner(spark, data_dir).around_bookings(
        read_table(spark, data_dir, "bookings")
    )
    return schedule_df.select("contact_id", *PLANNED_CALL_COLUMNS)


SLOT_IS_UNBOOKED = "NOT EXISTS (FROM valid WHERE valid.rep = reps.rep AND valid.slot_no = slots.slot_no)"
CONTACT_IS_UNBOOKED = "contact_id NOT IN (SELECT contact_id FROM valid)"

SCHEDULE_AROUND_BOOKINGS_SQL = f"""
    WITH RECURSIVE {VALID_BOOKINGS_CTE}, {sql.schedule_ctes(seat_is_open=SLOT_IS_UNBOOKED, may_call=CONTACT_IS_UNBOOKED)}
    SELECT contact_id, visit_id, rep, slot_no, score FROM schedule"""


def multi_week_schedule(
    spark: SparkSession, data_dir: str, weeks: int = 4
) -> DataFrame:
    """Build a multi-week schedule in which unassigned contacts roll over to the next week."""
    return (
        _build_planner(spark, data_dir)
        .cycle(weeks)
        .select("contact_id", "week_no", *PLANNED_CALL_COLUMNS)
    )


MULTI_WEEK_SCHEDULE_SQL = f"""
    WITH RECURSIVE {sql.schedule_ctes(weeks=4)}
    SELECT contact_id, week_no::INT AS week_no, visit_id, rep, slot_no, score FROM schedule"""


def refine_within_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best start time for each scheduled call within its slot and report the improvement."""
    model = load_champion_model(spark, data_dir)
    refined_df = refine_start_times(
        Planner(load_enriched_calls(spark, data_dir), model).week(), model
    )
    return refined_df.drop("base_score")


def replan_after_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the schedule after applying call log corrections and return only the calls that changed."""
    visits_df = read_raw_visits(spark, data_dir)
    changes_df = read_table(spark, data_dir, "visit_changes")
    return scheduling.replan(
        visits_df,
        changes_df,
        load_champion_model(spark, data_dir),
        resolve_output_folder(spark, output),
    )


REPLAN_AFTER_CHANGES_SQL = f"""
    WITH before AS (WITH RECURSIVE {sql.schedule_ctes()} FROM schedule),
    after AS (WITH RECURSIVE {sql.EDITED_VISITS_CTES}, {sql.schedule_ctes(log="edited")} FROM schedule)
    SELECT contact_id,
        CASE WHEN before.rep IS NULL THEN 'added' WHEN after.rep IS NULL THEN 'dropped'
             WHEN before.rep <> after.rep THEN 'reassigned' ELSE 'moved' END AS change_kind,
        before.rep AS old_rep, before.slot_no AS old_slot_no, after.rep AS new_rep, after.slot_no AS new_slot_no
    FROM before FULL JOIN after USING (contact_id)
    WHERE (before.rep, before.slot_no) IS DISTINCT FROM (after.rep, after.slot_no)"""


def contact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each contact is scheduled and the score lost relative to their best slot."""
    planner = _build_planner(spark, data_dir)
    return planner.coverage(planner.week())


CONTACT_COVERAGE_SQL = f"""
    WITH RECURSIVE {sql.schedule_ctes()},
    contacts AS (
        SELECT contact_id, count(DISTINCT rep) AS n_reps, max(base) + (SELECT max(gain) FROM slots) AS best_score
        FROM rated GROUP BY contact_id)
    SELECT contacts.*, score IS NOT NULL AS scheduled, best_score - score AS score_lost
    FROM contacts LEFT JOIN schedule USING (contact_id)"""


def schedule_gain_by_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rep's workload and expected successes at the scheduled versus the original call times."""
    model = load_champion_model(spark, data_dir)
    planner = Planner(
        load_enriched_calls(spark, data_dir), model, keep=["weekday", "minute_of_day"]
    )
    return planner.gain_by_rep(
        planner.week(), model.probability(col("base_score") + model.logged_gain())
    )


SCHEDULE_GAIN_BY_REP_SQL = f"""
    WITH RECURSIVE {sql.schedule_ctes()}
    SELECT rep, count(*) AS n_contacts, count(slot_no) AS n_calls, 1400 - n_calls AS free_slots,
        coalesce(sum(p_success), 0) AS expected_reached,
        coalesce(sum(schedule.p_logged), 0) AS expected_at_old_times
    FROM pairs LEFT JOIN schedule USING (rep, contact_id) GROUP BY rep"""


def scheduling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of reps linked by shared contacts; each can be scheduled independently."""
    return components.scheduling_groups(load_clean_calls(spark, data_dir))


SCHEDULING_GROUPS_SQL = f"""
    WITH RECURSIVE {sql.calls()},
    pairs AS (SELECT DISTINCT rep, contact_id FROM clean),
    links AS (SELECT DISTINCT a.rep, b.rep AS other FROM pairs a JOIN pairs b USING (contact_id)),
    chains AS (FROM links UNION SELECT chains.rep, links.other FROM chains JOIN links ON chains.other = links.rep),
    members AS (SELECT rep, min(other) AS group_rep, count(*) AS n_reps FROM chains GROUP BY rep)
    SELECT * FROM members JOIN (
        SELECT group_rep, count(DISTINCT contact_id) AS n_contacts
        FROM members JOIN pairs USING (rep) GROUP BY group_rep) USING (group_rep)"""


def audit_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate manual bookings against the scheduling constraints."""
    return bookings.audit_bookings(
        read_table(spark, data_dir, "bookings"), read_raw_visits(spark, data_dir)
    )


AUDIT_BOOKINGS_SQL = f"""
    WITH {VALID_BOOKINGS_CTE},
    flags AS (
        SELECT booking_id,
            row_number() OVER (PARTITION BY rep, slot_no ORDER BY booked_at, booking_id) > 1 AS seat_clash,
            row_number() OVER (PARTITION BY contact_id ORDER BY booked_at, booking_id) > 1 AS contact_repeat,
            NOT EXISTS (FROM visits WHERE visits.rep = valid.rep AND visits.contact_id = valid.contact_id)
                AS no_history
        FROM valid)
    SELECT booking_id, seat_clash IS NOT NULL AS is_valid, seat_clash, contact_repeat, no_history
    FROM bookings LEFT JOIN flags USING (booking_id)"""


def _build_planner(spark: SparkSession, data_dir: str) -> Planner:
    return Planner(
        load_enriched_calls(spark, data_dir), load_champion_model(spark, data_dir)
    )
