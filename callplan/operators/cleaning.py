"""Validate a raw call log and derive its date and time columns. Text is never trimmed or case-folded."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    isnan,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from callplan.functions import dates
from callplan.functions.outcomes import REACHED_OUTCOME, is_reached

# A valid call has no nulls in these columns, and a parseable date and time.
REQUIRED_COLUMNS = (
    "rep",
    "contact_id",
    "contact_name",
    "specialty",
    "product",
    "outcome",
)


def is_valid_call() -> Column:
    """Return whether a raw call is valid for modelling. The result is never null."""
    is_complete = expr(
        " AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS)
    )
    return is_complete & dates.is_clock_time("time_raw") & dates.is_date("date_raw")


def clean_visits(
    visits: DataFrame, rule: dates.RepairRule = "day28", positive: str = REACHED_OUTCOME
) -> DataFrame:
    """Keep valid calls and add ``visit_date``, ``minute_of_day``, ``reached`` and ``weekday``."""
    derived = {
        "visit_date": dates.parse_date("date_raw", rule),
        "minute_of_day": dates.parse_minute_of_day("time_raw"),
        "reached": is_reached(positive=positive),
    }
    return (
        visits.filter(is_valid_call())
        .withColumns(derived)
        .withColumn("weekday", dates.weekday_name("visit_date"))
    )


def rejected(visits: DataFrame) -> DataFrame:
    """Return the calls that ``clean_visits`` drops, listing invalid columns in ``bad_columns`` in schema order."""
    is_invalid = {column: isnull(column) for column in REQUIRED_COLUMNS}
    is_invalid["date_raw"] = ~dates.is_date("date_raw")
    is_invalid["time_raw"] = ~dates.is_clock_time("time_raw")
    invalid_names = [
        when(is_invalid[column], column)
        for column in visits.columns
        if column in is_invalid
    ]
    return visits.filter(~is_valid_call()).withColumn(
        "bad_columns", array_compact(array(invalid_names))
    )


def repair_dates(visits: DataFrame, column: str = "date_raw") -> DataFrame:
    """Add the date format as ``kind``, plus the parsed date and weekday under each repair rule."""
    repaired = {
        "kind": dates.classify_date_format(column),
        "date_day28": dates.try_parse_date(column, "day28"),
        "date_clamped": dates.try_parse_date(column, "clamp"),
    }
    weekdays = {
        f"weekday_{rule}": dates.weekday_name(f"date_{rule}")
        for rule in ("day28", "clamped")
    }
    return visits.withColumns(repaired).withColumns(weekdays)


def parse_dates(
    visits: DataFrame,
    column: str = "date_raw",
    rule: dates.RepairRule = "day28",
    strict: bool = False,
) -> DataFrame:
    """Add ``visit_date``. Unparseable values become null, or fail the job if ``strict`` is set."""
    date = dates.try_parse_date(column, rule)
    if strict:
        error = raise_error(concat(lit(f"unreadable date in {column}: "), column))
        date = when(isnotnull(column), coalesce(date, error))
    return visits.withColumn("visit_date", date)


def is_missing(frame: DataFrame, column: str) -> Column:
    """Return whether a value is null or, in a floating-point column, NaN."""
    if dict(frame.dtypes)[column] in ("double", "float"):
        return isnull(column) | isnan(column)
    return isnull(column)


def fill_missing(
    frame: DataFrame, columns: Sequence[str], value: float = 0
) -> DataFrame:
    """Fill missing numeric values in ``columns`` and count the replacements per row in ``n_filled``."""
    n_filled = reduce(
        add, (is_missing(frame, column).cast("int") for column in columns)
    )
    return frame.withColumn("n_filled", n_filled).fillna(value, subset=list(columns))


def filter_reached(
    visits: DataFrame, outcome_column: str = "outcome", positive: str = REACHED_OUTCOME
) -> DataFrame:
    """Keep rows whose outcome exactly matches ``positive``, without validating other columns."""
    return visits.filter(col(outcome_column) == positive)
