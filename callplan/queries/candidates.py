"""Queries that build the weekly slot grid, score candidate calls and assign them to slots."""

from pyspark.sql import DataFrame, SparkSession

from callplan.assignment import auction, candidates, greedy
from callplan.operators.encoding import with_slot_time, select_features
from callplan.operators.profiling import infer_slot_grid
from callplan.operators.slots import DEFAULT_SLOT_GRID, SlotGrid
from callplan.plans import scheduling
from callplan.queries import common_sql as sql
from callplan.queries.inputs import (
    load_champion_model,
    load_enriched_calls,
    resolve_output_folder,
    read_raw_visits,
)
from callplan.sources.tables import read_table


def slot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 200 evenly spaced slots per day over the log's working hours, or no rows if those cannot be inferred."""
    grid = infer_slot_grid(read_raw_visits(spark, data_dir))
    return grid.slots(spark) if grid else DEFAULT_SLOT_GRID.slots(spark).filter("false")


SLOT_GRID_SQL = f"""
    WITH {sql.calls()},
    bounds AS ({sql.OBSERVED_DAY_BOUNDS})
    SELECT range::INT AS slot_no, {sql.weekday_name("range // 200")} AS slot_weekday,
        lo + (hi - lo) * (range % 200) / 199 AS slot_minute
    FROM bounds, range(1400) WHERE lo IS NOT NULL"""


def linspace_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 200 evenly spaced call times of one day, from the log's earliest minute to its latest."""
    monday_slots = slot_grid(spark, data_dir).filter("slot_weekday = 'Monday'")
    return monday_slots.selectExpr("slot_no AS time_no", "slot_minute")


LINSPACE_SLOTS_SQL = (
    f"SELECT slot_no AS time_no, slot_minute FROM ({SLOT_GRID_SQL}) WHERE slot_no < 200"
)


def expand_candidates(
    spark: SparkSession, data_dir: str, slots_per_day: int = 4
) -> DataFrame:
    """Cross join clean calls with a coarse slot grid and return the model features for external scoring."""
    grid = SlotGrid(per_day=slots_per_day)
    expanded = grid.describe(grid.expand(load_enriched_calls(spark, data_dir)))
    return select_features(with_slot_time(expanded), "visit_id", "slot_no")


EXPAND_CANDIDATES_SQL = f"""
    WITH {sql.calls()}
    SELECT visit_id, range::INT AS slot_no, rep, specialty, product, {sql.weekday_name("range // 4")} AS weekday,
        480 + 683 * (range % 4) / 3 AS minute_of_day, n_visits, success_rate
    FROM enriched, range(28)"""


def rank_candidates(
    spark: SparkSession, data_dir: str, slots_per_day: int = 4
) -> DataFrame:
    """Score every clean call in every slot of a coarse grid and rank the candidates globally by descending score."""
    grid = SlotGrid(per_day=slots_per_day)
    return candidates.rank_candidates(
        load_enriched_calls(spark, data_dir), load_champion_model(spark, data_dir), grid
    )


RANK_CANDIDATES_SQL = f"""
    WITH {sql.score_ctes()}, {sql.slots(4)}
    SELECT visit_id, slot_no, base + gain AS score, {sql.sigmoid("base + gain")} AS p_success,
        row_number() OVER (ORDER BY base + gain DESC, visit_id, slot_no) AS candidate_rank
    FROM rated, slots"""


def slot_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scores of all clean calls for each of the 1,400 weekly slots."""
    return candidates.slot_score_summary(
        load_enriched_calls(spark, data_dir), load_champion_model(spark, data_dir)
    )


SLOT_SCORE_SUMMARY_SQL = f"""
    WITH {sql.score_ctes()}, {sql.slots()}
    SELECT slot_no, any_value(slot_weekday) AS slot_weekday, any_value(slot_minute) AS slot_minute,
        count(*) AS n_candidates, count(*) FILTER (base + gain > 0) AS n_predicted,
        max(base + gain) AS best_score, avg({sql.sigmoid("base + gain")}) AS mean_p
    FROM rated, slots GROUP BY slot_no"""


def best_reps_per_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-scoring reps per contact, with product and slot, ignoring scheduling conflicts."""
    return candidates.best_reps_per_contact(
        load_enriched_calls(spark, data_dir), load_champion_model(spark, data_dir)
    )


BEST_REPS_PER_CONTACT_SQL = f"""
    WITH {sql.score_ctes()}, {sql.slots()},
    pairs AS (
        SELECT * FROM rated, (SELECT slot_no, gain FROM slots ORDER BY gain DESC, slot_no LIMIT 1)
        QUALIFY row_number() OVER (PARTITION BY contact_id, rep ORDER BY base DESC, visit_id) = 1)
    SELECT contact_id, (row_number() OVER (PARTITION BY contact_id ORDER BY base DESC, visit_id))::INT AS choice_no,
        rep, visit_id, product, slot_no, base + gain AS score
    FROM pairs QUALIFY choice_no <= 3"""


def greedy_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept offers by descending score, skipping any whose contact or (rep, slot) pair is already assigned."""
    return greedy.greedy_assign(read_table(spark, data_dir, "slot_offers"))


GREEDY_ASSIGN_SQL = f"WITH RECURSIVE {sql.matching_ctes()} SELECT contact_id, visit_id, rep, slot_no, score FROM accepted"


def write_schedule(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Greedily assign the week's offers, write the schedule partitioned by weekday, and read it back."""
    return scheduling.plan_from_offers(
        read_table(spark, data_dir, "slot_offers"), resolve_output_folder(spark, output)
    )


WRITE_SCHEDULE_SQL = f"""
    WITH RECURSIVE {sql.matching_ctes("slot_no BETWEEN 0 AND 1399")}
    SELECT contact_id, visit_id, rep, slot_no, {sql.weekday_name("slot_no // 200")} AS slot_weekday,
        480 + 683 * (slot_no % 200) / 199 AS slot_minute, score
    FROM accepted"""


def explain_rejected_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer rejected by greedy assignment with the accepted offer that blocked it."""
    return greedy.explain_rejections(read_table(spark, data_dir, "slot_offers"))


EXPLAIN_REJECTED_OFFERS_SQL = f"""
    WITH RECURSIVE {sql.matching_ctes()},
    blocked AS (
        SELECT o AS refused, a AS blocker FROM offers o JOIN accepted a ON o.contact_id = a.contact_id
        UNION ALL
        SELECT o, a FROM offers o JOIN accepted a ON o.rep = a.rep AND o.slot_no = a.slot_no)
    SELECT refused.visit_id AS visit_id, refused.slot_no AS slot_no,
        bool_or(refused.contact_id = blocker.contact_id) AS contact_taken,
        bool_or(refused.rep = blocker.rep AND refused.slot_no = blocker.slot_no) AS seat_taken,
        arg_min(blocker.visit_id, blocker.turn) AS blocker_visit_id,
        arg_min(blocker.slot_no, blocker.turn) AS blocker_slot_no
    FROM blocked WHERE blocker.turn < refused.turn GROUP BY ALL"""


def near_optimal_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select conflict-free offers whose total value is guaranteed to be at least 98% of the optimum."""
    return auction.assign_near_optimal(read_table(spark, data_dir, "slot_offers"))
