"""Predicates for observed and predicted call success."""

from pyspark.sql import Column
from pyspark.sql.functions import col

# The outcome value logged when a call reaches its contact.
REACHED_OUTCOME = "Ulasildi"

DECISION_THRESHOLD = 0.5


def is_reached(
    outcome_column: str = "outcome", positive: str = REACHED_OUTCOME
) -> Column:
    """Check whether the outcome exactly matches ``positive``. Other spellings and nulls are false.

    Specifying the positive class explicitly keeps the label independent of the outcomes' sort order.
    """
    return col(outcome_column).eqNullSafe(positive)


def is_predicted_positive(probability_column: str = "p_success") -> Column:
    return col(probability_column) > DECISION_THRESHOLD
