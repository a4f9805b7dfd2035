"""Parse the date and time strings in a call log. Malformed values never raise an error."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, format_string, get, weekday, when

from callplan.functions.numbers import collection_literal

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SECONDS_PER_DAY = 86_400

# Accepted formats: YYYY-MM-DD, D.M.YYYY and HH:MM:SS. Anchored with \z, as "$" allows a trailing newline.
# Year 0000 is rejected in both date formats because it is not a calendar year and Python does not support it.
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
DOTTED_DATE_PATTERN = r"\A\d\d?\.(0?[1-9]|1[0-2])\.(?!0000)\d{4}\z"
CLOCK_TIME_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

# The highest day number that is valid in every month.
SAFE_DAY = 28

RepairRule = Literal["day28", "clamp"]


def is_iso_date(column: str) -> Column:
    """Check whether the string is a valid YYYY-MM-DD date."""
    return expr(
        f"{_regex_match_sql(column, ISO_DATE_PATTERN)} AND try_cast(`{column}` AS date) IS NOT NULL"
    )


def is_dotted_date(column: str) -> Column:
    """Check whether the string matches D.M.YYYY with a valid month. The day is not validated."""
    return expr(_regex_match_sql(column, DOTTED_DATE_PATTERN))


def is_date(column: str) -> Column:
    return is_iso_date(column) | is_dotted_date(column)


def classify_date_format(column: str) -> Column:
    """Classify a date string as 'iso', 'dotted' or 'bad'."""
    return (
        when(is_iso_date(column), "iso")
        .when(is_dotted_date(column), "dotted")
        .otherwise("bad")
    )


def parse_date(column: str, rule: RepairRule = "day28") -> Column:
    """Parse a date string already validated by ``is_date``.

    Dotted dates are entered manually and often have an invalid day. 'day28' sets every dotted date
    to the 28th of its month; 'clamp' clamps the day to the month's valid range.
    """
    day, month, year = (f"split_part(`{column}`, '.', {part})" for part in (1, 2, 3))
    month_start = f"try_cast({year} || '-' || {month} AS date)"
    repairs = {
        "day28": f"date_add({month_start}, {SAFE_DAY - 1})",
        "clamp": f"least(date_add({month_start}, greatest(try_cast({day} AS tinyint), 1) - 1), last_day({month_start}))",
    }
    if rule not in repairs:
        raise ValueError(f"unknown date repair rule {rule!r}; use 'day28' or 'clamp'")
    return expr(
        f"if(contains(`{column}`, '.'), {repairs[rule]}, try_cast(`{column}` AS date))"
    )


def try_parse_date(column: str, rule: RepairRule = "day28") -> Column:
    """Apply ``parse_date``, returning null for malformed input."""
    return when(is_date(column), parse_date(column, rule))


def weekday_name_from_number(weekday_no: Column | str) -> Column:
    """Return the English name for a weekday number from 0 (Monday) to 6 (Sunday)."""
    return get(collection_literal(WEEKDAYS, "array<string>"), weekday_no)


def weekday_name(date: Column | str) -> Column:
    return weekday_name_from_number(weekday(date))


def is_clock_time(column: str) -> Column:
    """Check whether the string is a valid HH:MM:SS time of day."""
    return expr(_regex_match_sql(column, CLOCK_TIME_PATTERN))


def parse_minute_of_day(column: str) -> Column:
    """Parse a string already validated by ``is_clock_time`` into whole minutes since midnight."""
    return expr(
        f"{_parse_two_digits_sql(column, 1)} * 60 + {_parse_two_digits_sql(column, 4)}"
    )


def minute_of_day(column: str) -> Column:
    """Apply ``parse_minute_of_day``, returning null for malformed input."""
    return when(is_clock_time(column), parse_minute_of_day(column))


def parse_second_of_day(column: str) -> Column:
    """Parse a string already validated by ``is_clock_time`` into seconds since midnight."""
    return parse_minute_of_day(column) * 60 + expr(_parse_two_digits_sql(column, 7))


def format_clock_time(seconds: Column) -> Column:
    """Format whole seconds since midnight as HH:MM:SS."""
    parts = floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60
    return when(seconds.isNotNull(), format_string("%02d:%02d:%02d", *parts))


def _regex_match_sql(column: str, pattern: str) -> str:
    return f"`{column}` IS NOT NULL AND `{column}` RLIKE r'{pattern}'"


def _parse_two_digits_sql(column: str, start: int) -> str:
    return f"try_cast(substring(`{column}`, {start}, 2) AS int)"
