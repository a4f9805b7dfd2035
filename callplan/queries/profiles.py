"""Queries that profile the call log: row counts, missing values, contacts, reps, hours and success rates."""

from pyspark.sql import DataFrame, SparkSession

from callplan.operators import profiling, reach, sketches
from callplan.plans import intake
from callplan.queries import common_sql as sql
from callplan.queries.inputs import (
    load_clean_calls,
    load_grouped_calls,
    resolve_output_folder,
    read_raw_visits,
)

PER_NAME_CTE = """
    per_name AS (
        SELECT contact_name, count(*) AS n_visits, count(*) FILTER (outcome = 'Ulasildi') AS n_reached
        FROM visits WHERE contact_name IS NOT NULL GROUP BY contact_name)"""

PER_REP_CTE = """
    per_rep AS (
        SELECT rep, row_number() OVER (ORDER BY min(visit_id)) AS appearance,
            min(visit_id) AS first_visit_id, count(*) AS n_visits
        FROM visits WHERE rep IS NOT NULL GROUP BY rep)"""


def profile_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the log's profile tables and return its summary counts."""
    return intake.profile_log(
        read_raw_visits(spark, data_dir), resolve_output_folder(spark, output)
    )


PROFILE_VISITS_SQL = f"""
    WITH {PER_NAME_CTE},
    complete AS (
        SELECT * FROM visits WHERE COLUMNS(* EXCLUDE (note)) IS NOT NULL AND NOT (isnan(dial_sec) OR isnan(talk_sec)))
    SELECT count(*) AS n_visits, count(*) - (SELECT count(*) FROM complete) AS n_incomplete,
        count(*) FILTER (outcome = 'Ulasildi') AS n_reached, count(DISTINCT rep) AS n_reps,
        count(DISTINCT contact_name) AS n_contact_names,
        (SELECT count(*) FROM per_name WHERE n_visits = 1) AS n_single_visit_names,
        count(*) FILTER ({sql.IS_DOTTED_DATE}) AS n_dotted_dates
    FROM visits"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the log."""
    return profiling.null_profile(read_raw_visits(spark, data_dir))


NULL_PROFILE_SQL = f"""
    WITH gaps AS (SELECT count(*) - count(COLUMNS(*)) FROM {sql.VISITS_NAN_AS_NULL})
    SELECT *, n_missing > 0 AS any_missing FROM (UNPIVOT gaps ON COLUMNS(*) INTO NAME column_name VALUE n_missing)"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the log."""
    return profiling.row_count(read_raw_visits(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM visits"


def visits_per_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and successful calls per contact name, ranked by total calls."""
    return profiling.visits_per_contact(read_raw_visits(spark, data_dir))


VISITS_PER_CONTACT_SQL = f"""
    WITH {PER_NAME_CTE} SELECT *, rank() OVER (ORDER BY n_visits DESC) AS visit_rank FROM per_name"""


def single_visit_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct contact names and those that were called only once."""
    return profiling.count_single_visit_contacts(
        profiling.call_counts(read_raw_visits(spark, data_dir), "contact_name")
    )


SINGLE_VISIT_CONTACTS_SQL = f"""
    WITH {PER_NAME_CTE}
    SELECT count(*) AS n_contact_names, count(*) FILTER (n_visits = 1) AS n_single_visit_names FROM per_name"""


def successes_per_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful calls per contact name, omitting names with none."""
    return profiling.successes_per_contact(read_raw_visits(spark, data_dir))


SUCCESSES_PER_CONTACT_SQL = f"WITH {PER_NAME_CTE} SELECT contact_name, n_reached FROM per_name WHERE n_reached > 0"


def contact_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of calls per contact name, showing how sparse the contact history is."""
    return profiling.contact_frequency_histogram(read_raw_visits(spark, data_dir))


CONTACT_FREQUENCY_SPECTRUM_SQL = f"""
    WITH {PER_NAME_CTE}
    SELECT n_visits, count(*) AS n_contacts, count(*) FILTER (n_reached = 0) AS n_never_reached,
        sum(count(*)) OVER (ORDER BY n_visits) / sum(count(*)) OVER () AS cumulative_share
    FROM per_name GROUP BY n_visits"""


def namesake_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts whose history is merged or split because names and IDs do not map one-to-one."""
    return profiling.namesake_contacts(read_raw_visits(spark, data_dir))


NAMESAKE_CONTACTS_SQL = """
    WITH pairs AS (
        SELECT contact_id, contact_name, count(*) AS n_visits, count(*) FILTER (outcome = 'Ulasildi') AS hits
        FROM visits WHERE contact_id IS NOT NULL AND contact_name IS NOT NULL GROUP BY ALL)
    SELECT contact_id, contact_name, n_visits,
        count(*) OVER by_name AS ids_for_name, count(*) OVER by_id AS names_for_id,
        sum(hits) OVER by_name / sum(n_visits) OVER by_name AS rate_by_name,
        sum(hits) OVER by_id / sum(n_visits) OVER by_id AS rate_by_id
    FROM pairs WINDOW by_name AS (PARTITION BY contact_name), by_id AS (PARTITION BY contact_id)
    QUALIFY ids_for_name > 1 OR names_for_id > 1"""


def frequent_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter contacts, such as switchboards, that account for at least 0.1% of calls."""
    return sketches.find_frequent_contacts(read_raw_visits(spark, data_dir))


FREQUENT_CONTACTS_SQL = """
    SELECT contact_id, count(*) AS approx_visits, (sum(count(*)) OVER ())::BIGINT AS n_total
    FROM visits WHERE contact_id IS NOT NULL GROUP BY contact_id QUALIFY approx_visits * 1000 >= n_total"""


def visits_per_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per rep, numbering the reps in order of first appearance."""
    return profiling.visits_per_rep(read_raw_visits(spark, data_dir))


VISITS_PER_REP_SQL = f"WITH {PER_REP_CTE} SELECT * FROM per_rep"


def distinct_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct reps with their order of first appearance and the total rep count."""
    return profiling.distinct_reps(read_raw_visits(spark, data_dir))


DISTINCT_REPS_SQL = f"WITH {PER_REP_CTE} SELECT rep, appearance, count(*) OVER () AS n_reps FROM per_rep"


def max_rep_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest call count of any rep and the number of reps exceeding the weekly slot capacity."""
    return profiling.max_rep_load(read_raw_visits(spark, data_dir))


MAX_REP_LOAD_SQL = f"""
    WITH {PER_REP_CTE}
    SELECT max(n_visits) AS max_rep_visits, count(*) FILTER (n_visits > 1400) AS n_reps_over FROM per_rep"""


def approx_contacts_per_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct contact count per rep to identify reps exceeding the weekly slot capacity."""
    return sketches.approx_contacts_per_rep(read_raw_visits(spark, data_dir))


def visits_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call counts and reach rate by weekday."""
    return profiling.visits_per_weekday(read_raw_visits(spark, data_dir))


VISITS_PER_WEEKDAY_SQL = f"""
    WITH {sql.calls()}
    SELECT range::INT AS weekday_no, {sql.weekday_name("range")} AS weekday, count(visit_id) AS n_visits,
        count(*) FILTER (reached) AS n_reached, n_reached / nullif(n_visits, 0) AS reach_rate
    FROM range(7) LEFT JOIN parsed ON isodow(visit_date) = range + 1 GROUP BY range"""


def successes_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the successful calls on each weekday."""
    return visits_per_weekday(spark, data_dir).select(
        "weekday_no", "weekday", "n_reached"
    )


SUCCESSES_PER_WEEKDAY_SQL = (
    f"SELECT weekday_no, weekday, n_reached FROM ({VISITS_PER_WEEKDAY_SQL})"
)


def working_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest call minute per rep and overall."""
    return profiling.get_working_hours(read_raw_visits(spark, data_dir))


WORKING_HOURS_SQL = f"""
    WITH {sql.calls()}
    SELECT if(grouping(rep) = 1, 'all', 'rep') AS scope, rep, count(*) AS n_visits,
        min(minute_of_day) AS earliest_minute, max(minute_of_day) AS latest_minute
    FROM parsed WHERE rep IS NOT NULL AND minute_of_day IS NOT NULL GROUP BY ROLLUP (rep)"""


def max_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum dial and talk durations."""
    return profiling.max_durations(read_raw_visits(spark, data_dir))


MAX_DURATIONS_SQL = f"SELECT max(dial_sec) AS max_dial_sec, max(talk_sec) AS max_talk_sec FROM {sql.VISITS_NAN_AS_NULL}"


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate call duration percentiles, so slots can be sized for a typical call rather than the longest."""
    return sketches.approx_duration_quantiles(read_raw_visits(spark, data_dir))


def size_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capacity metrics that determine the granularity and span of the weekly slot grid."""
    return profiling.size_week(read_raw_visits(spark, data_dir))


SIZE_WEEK_SQL = f"""
    SELECT max_dial_sec, max_talk_sec, earliest_minute, latest_minute, max_rep_visits, n_reps_over,
        n_rows * 1400 AS n_candidates
    FROM ({MAX_DURATIONS_SQL}) POSITIONAL JOIN ({MAX_REP_LOAD_SQL}) POSITIONAL JOIN ({ROW_COUNT_SQL})
        POSITIONAL JOIN (SELECT * FROM ({WORKING_HOURS_SQL}) WHERE scope = 'all')"""


def reach_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach rate and lift by specialty, weekday and hour."""
    return reach.aggregate_reach_by_weekday_hour(load_clean_calls(spark, data_dir))


REACH_BY_WEEKDAY_HOUR_SQL = f"""
    WITH {sql.calls()},
    cells AS (
        SELECT specialty, weekday, minute_of_day // 60 AS hour_no, count(*) AS n_visits,
            count(*) FILTER (reached) AS n_reached, n_reached / n_visits AS reach_rate
        FROM clean GROUP BY specialty, weekday, hour_no)
    SELECT *, reach_rate / nullif(sum(n_reached) OVER whole / sum(n_visits) OVER whole, 0) AS lift
    FROM cells WINDOW whole AS (PARTITION BY specialty)"""


def reach_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call counts, distinct contacts and reach rate by rep, specialty and product, with all subtotals."""
    return reach.reach_rate_cube(load_clean_calls(spark, data_dir))


REACH_RATE_CUBE_SQL = f"""
    WITH {sql.calls()}
    SELECT rep, specialty, product, count(*) AS n_visits, count(DISTINCT contact_id) AS n_contacts,
        count(*) FILTER (reached) AS n_reached, n_reached / n_visits AS reach_rate
    FROM clean GROUP BY CUBE (rep, specialty, product) HAVING count(*) > 0"""


def call_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per rep, the calls longer than a minute and the calls that overlap an earlier one."""
    return reach.call_overlaps(*load_grouped_calls(spark, data_dir, "rep"))


CALL_OVERLAPS_SQL = f"""
    WITH {sql.calls()},
    timed AS (
        SELECT rep, visit_id, epoch_ms(visit_date + try_cast(time_raw AS TIME)) AS start_ms,
            round((dial_sec + talk_sec) * 1000) AS length_ms
        FROM clean WHERE isfinite(dial_sec) AND isfinite(talk_sec) AND dial_sec >= 0 AND talk_sec >= 0),
    queued AS (
        SELECT *, max(start_ms + length_ms) OVER (PARTITION BY rep ORDER BY start_ms, visit_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
        FROM timed)
    SELECT rep, count(*) AS n_calls, count(*) FILTER (length_ms > 60000) AS n_over_minute,
        count(*) FILTER (start_ms < busy_until) AS n_overlapping
    FROM queued GROUP BY rep"""
