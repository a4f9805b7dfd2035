"""A stored linear model with fixed-point weights (millionths of log-odds), so that scores and ties are exact."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_element_at, when, zeroifnull

from callplan.functions.numbers import collection_literal, floor_ratio
from callplan.models.additive import AdditiveModel
from callplan.operators.groups import fits_broadcast, left_join_lookup
from callplan.operators.slots import SlotGrid
from callplan.sources.scratch import materialize

MODEL_NAMES = ("champion", "challenger")

# Hand-written terms are inlined as query plan literals. Rep weights grow with the data, so they stay in a table.
MAX_TERMS = 10_000


@dataclass(frozen=True)
class Scorecard(AdditiveModel):
    """Weights for ``intercept``, the three numeric features, terms like ``product=P`` and reps; all default to 0."""

    unit: ClassVar[int] = 1_000_000

    name: str
    terms: Mapping[str, int]
    rep_weights: DataFrame

    @classmethod
    def from_tables(
        cls, terms: DataFrame, rep_weights: DataFrame, name: str = "champion"
    ) -> "Scorecard":
        """Load a scorecard from column ``name`` of the term and rep weight tables."""
        rows = terms.select("term", name).take(MAX_TERMS + 1)
        if len(rows) > MAX_TERMS:
            raise ValueError(f"a scorecard may have at most {MAX_TERMS} terms")
        return cls(name, dict(rows), rep_weights.select("rep", name))

    def with_base_score(self, calls: DataFrame) -> DataFrame:
        joined_df = _with_rep_weights(calls, self.rep_weights, self._reps_fit_broadcast)
        return joined_df.withColumn("base_score", self.base_score()).drop(self.name)

    def slot_gains(self, grid: SlotGrid) -> list[int]:
        minute_weight = self.weight("minute_of_day")
        return [
            self.weight(f"weekday={day}") + math.floor(minute_weight * minute)
            for day, minute in grid.times()
        ]

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add ``score``, ``p_success`` and ``predicted`` to enriched calls."""
        return _with_prediction(
            self.with_base_score(calls).withColumn(
                "score", col("base_score") + self.logged_gain()
            )
        )

    def base_score(self) -> Column:
        """Return an enriched call's time-independent score. Expects the rep weight in column ``name``."""
        n_visits = col("n_visits")
        success_term = when(
            n_visits > 0,
            floor_ratio(self.weight("success_rate"), col("n_reached"), n_visits),
        )
        return (
            zeroifnull(self.name)
            + self.weight("intercept")
            + self.category_weight("specialty")
            + self.category_weight("product")
            + n_visits * self.weight("n_visits")
            + success_term.otherwise(0)
        )

    def logged_gain(self) -> Column:
        """Return the score contribution of a call's logged weekday and minute of day."""
        return self.category_weight("weekday") + col("minute_of_day").cast(
            "long"
        ) * self.weight("minute_of_day")

    def weight(self, term: str) -> int:
        return self.terms.get(term, 0)

    def category_weight(self, feature: str, column: str | None = None) -> Column:
        """Look up the weight of the ``feature`` category in ``column``, which defaults to the feature name."""
        prefix = f"{feature}="
        weights = {
            term.removeprefix(prefix): self.terms[term]
            for term in self.terms
            if term.startswith(prefix)
        }
        return zeroifnull(
            try_element_at(
                collection_literal(weights, "map<string, bigint>"), column or feature
            )
        )

    @cached_property
    def _reps_fit_broadcast(self) -> bool:
        return fits_broadcast(self.rep_weights)


def predict_with_models(
    calls: DataFrame,
    terms: DataFrame,
    rep_weights: DataFrame,
    model_names: Sequence[str] = MODEL_NAMES,
) -> DataFrame:
    """Return one prediction per enriched call and ``model_name``, using a single pass and a single join."""
    scorecards = [
        Scorecard.from_tables(terms, rep_weights, name) for name in model_names
    ]
    joined_df = _with_rep_weights(calls, rep_weights, fits_broadcast(rep_weights))
    scored_df = joined_df.withColumns(
        {model.name: model.base_score() + model.logged_gain() for model in scorecards}
    )
    return _with_prediction(
        scored_df.unpivot(calls.columns, list(model_names), "model_name", "score")
    )


def _with_rep_weights(
    calls: DataFrame, rep_weights: DataFrame, broadcast: bool
) -> DataFrame:
    # Materialize for the shuffle join: it reads the calls several times, and their history is expensive to compute.
    return left_join_lookup(
        calls if broadcast else materialize(calls), rep_weights, "rep", small=broadcast
    )


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    score = col("score")
    return scored_df.withColumns(
        {"p_success": Scorecard.probability(score), "predicted": score > 0}
    )
