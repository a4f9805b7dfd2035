"""Arithmetic shared by features, models and reports."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import call_function, exp, from_json, isnan, lit, pmod, when

MAX_LONG = 2**63 - 1


def collection_literal(value: Any, data_type: str) -> Column:
    """Build an array or map literal, avoiding the per-element JVM calls that ``lit`` makes."""
    return from_json(lit(json.dumps(value)), data_type)


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def floor_ratio(weight: int, numerator: Column, denominator: Column) -> Column:
    """Compute ``floor(weight * numerator / denominator)`` exactly, for counts with a positive denominator.

    Doubles can be off by one near an integer boundary. Falls back to slower decimal arithmetic when
    the product could overflow 64 bits.
    """

    def floor_divide(product: Column) -> Column:
        return call_function("div", product - pmod(product, denominator), denominator)

    fits_in_long = numerator <= MAX_LONG // (2 * abs(weight) + 1)
    return when(fits_in_long, floor_divide(numerator.cast("long") * weight)).otherwise(
        floor_divide(numerator.cast("decimal(19,0)") * weight)
    )


def valid_duration_or_null(seconds: Column) -> Column:
    """Return the duration if it is finite and non-negative, otherwise null. Spark orders NaN above infinity."""
    return when((seconds >= 0) & (seconds < float("inf")), seconds)


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)
