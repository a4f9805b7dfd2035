"""Queries that ingest, validate, repair and update the call log."""

from pyspark.sql import DataFrame, SparkSession

from callplan.functions import dates
from callplan.operators import cleaning
from callplan.plans import intake
from callplan.queries import common_sql as sql
from callplan.queries.inputs import resolve_output_folder, read_raw_visits
from callplan.sources.tables import read_table
from callplan.sources.workbooks import Workbooks


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the call sheets of all uploaded workbooks into one typed table, quarantining invalid files."""
    return intake.ingest_workbooks(
        read_table(spark, data_dir, "workbooks"), resolve_output_folder(spark, output)
    )


def audit_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded workbook's load status, including any failure reason, and its row count."""
    audit = Workbooks.decode(read_table(spark, data_dir, "workbooks")).audit()
    return audit.select("workbook_id", "file_name", "status", "n_rows")


def clean_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the valid calls with their date, weekday, minute and outcome flag, and quarantine the rest."""
    return intake.validate_log(
        read_raw_visits(spark, data_dir), resolve_output_folder(spark, output)
    )


CLEAN_VISITS_SQL = f"""
    WITH {sql.calls()}
    SELECT visit_id, rep, contact_id, contact_name, specialty, product, visit_date, weekday, minute_of_day, reached
    FROM clean"""


def rejected_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid calls and the columns that failed validation, for correction at the source."""
    rejected = cleaning.rejected(read_raw_visits(spark, data_dir))
    return rejected.select("visit_id", "rep", "date_raw", "time_raw", "bad_columns")


REJECTED_VISITS_SQL = f"""
    WITH {sql.calls()}
    SELECT visit_id, rep, date_raw, time_raw, list_where(
        ['rep', 'contact_id', 'contact_name', 'specialty', 'product', 'date_raw', 'time_raw', 'outcome'],
        [rep IS NULL, contact_id IS NULL, contact_name IS NULL, specialty IS NULL, product IS NULL,
         visit_date IS NULL, minute_of_day IS NULL, outcome IS NULL]) AS bad_columns
    FROM parsed ANTI JOIN clean USING (visit_id)"""


def repair_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's date and weekday under both repair rules: set the day to 28, or clamp it to the month."""
    repaired = cleaning.repair_dates(read_raw_visits(spark, data_dir))
    return repaired.select(
        "visit_id",
        "kind",
        "date_day28",
        "date_clamped",
        "weekday_day28",
        "weekday_clamped",
    )


REPAIR_DATES_SQL = f"""
    WITH {sql.calls()}
    SELECT visit_id,
        CASE WHEN visit_date IS NULL THEN 'bad' WHEN {sql.IS_DOTTED_DATE} THEN 'dotted' ELSE 'iso' END AS kind,
        visit_date AS date_day28,
        CASE WHEN kind = 'dotted'
             THEN least(visit_date - 28 + greatest(split_part(date_raw, '.', 1)::INT, 1), last_day(visit_date))
             ELSE visit_date END AS date_clamped,
        dayname(visit_date) AS weekday_day28, dayname(date_clamped) AS weekday_clamped
    FROM parsed"""


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each call's date string, returning null for unparseable values."""
    return cleaning.parse_dates(read_raw_visits(spark, data_dir)).select(
        "visit_id", "date_raw", "visit_date"
    )


PARSE_DATES_SQL = (
    f"WITH {sql.calls()} SELECT visit_id, date_raw, visit_date FROM parsed"
)


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday name for each call."""
    parsed = cleaning.parse_dates(read_raw_visits(spark, data_dir))
    return parsed.select("visit_id", dates.weekday_name("visit_date").alias("weekday"))


WEEKDAY_NAME_SQL = (
    f"WITH {sql.calls()} SELECT visit_id, dayname(visit_date) AS weekday FROM parsed"
)


def minute_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each call's time string into minutes since midnight."""
    minute_col = dates.minute_of_day("time_raw").alias("minute_of_day")
    return read_raw_visits(spark, data_dir).select("visit_id", "time_raw", minute_col)


MINUTE_OF_DAY_SQL = (
    f"WITH {sql.calls()} SELECT visit_id, time_raw, minute_of_day FROM parsed"
)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing durations with zero, leaving other columns unchanged."""
    filled = cleaning.fill_missing(
        read_raw_visits(spark, data_dir), ["dial_sec", "talk_sec"]
    )
    return filled.select(
        "visit_id", "contact_id", "outcome", "dial_sec", "talk_sec", "n_filled"
    )


FILL_MISSING_SQL = f"""
    SELECT visit_id, contact_id, outcome, coalesce(v.dial_sec, 0) AS dial_sec, coalesce(v.talk_sec, 0) AS talk_sec,
        (v.dial_sec IS NULL)::INT + (v.talk_sec IS NULL)::INT AS n_filled
    FROM {sql.VISITS_NAN_AS_NULL} AS v"""


def filter_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls that reached their contact."""
    reached = cleaning.filter_reached(read_raw_visits(spark, data_dir))
    return reached.select(
        "visit_id",
        "rep",
        "contact_id",
        "contact_name",
        "product",
        "date_raw",
        "time_raw",
    )


FILTER_REACHED_SQL = """
    SELECT visit_id, rep, contact_id, contact_name, product, date_raw, time_raw
    FROM visits WHERE outcome = 'Ulasildi'"""


def merge_visit_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored call log and return the result."""
    changes = read_table(spark, data_dir, "visit_changes")
    return intake.merge_changes(
        read_raw_visits(spark, data_dir), changes, resolve_output_folder(spark, output)
    )


MERGE_VISIT_CHANGES_SQL = f"WITH {sql.EDITED_VISITS_CTES} SELECT * FROM edited"
