"""Learn an ordered list of threshold rules by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995).

Each rule is grown on two thirds of the examples, one condition at a time, and pruned on the held-out third.
The examples it covers are then removed, and the next rule is learned from the rest.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import product
from operator import and_

import numpy as np
import pandas as pd
from numpy.random import Generator
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

# Number of random grow/prune splits to try before concluding that a class has no more rules.
MAX_ATTEMPTS = 5


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds[Values: (Column, pd.Series)](self, values: Values) -> Values:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """Assigns the class ``label`` to rows that satisfy all conditions."""

    label: str
    conditions: tuple[Condition, ...]

    def covers(self, examples: pd.DataFrame) -> np.ndarray:
        return reduce(
            and_, (cond.holds(examples[cond.statistic]) for cond in self.conditions)
        ).to_numpy()

    def column(self) -> Column:
        return reduce(
            and_, (cond.holds(col(cond.statistic)) for cond in self.conditions)
        )

    def __str__(self) -> str:
        return f"{self.label}: " + " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none match."""
        case_expr = when(lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(rule.column(), str(rule))
        return case_expr

    def to_json(self) -> str:
        return json.dumps([asdict(rule) for rule in self.rules])

    @classmethod
    def from_json(cls, text: str) -> "DecisionList":
        def parse_rule(label: str, conditions: list[dict]) -> Rule:
            return Rule(label, tuple(Condition(**cond) for cond in conditions))

        return cls(tuple(parse_rule(**rule) for rule in json.loads(text)))


@dataclass(frozen=True)
class RuleLearner:
    """Learns rules that cover at least ``min_support`` positive examples with at least ``min_precision``.

    During growing and pruning, a false positive is weighted ``false_alarm_cost`` times a true positive.
    """

    min_precision: float = 0.8
    min_support: int = 3
    max_conditions: int = 4
    false_alarm_cost: float = 3.0
    seed: int = 0

    def learn(
        self, examples: pd.DataFrame, targets_by_class: Mapping[str, Sequence[float]]
    ) -> DecisionList:
        """Learn rules for each class in order. Targets are 1 for positive, 0 for negative and NaN for unlabeled."""
        rng, rules = np.random.default_rng(self.seed), []
        uncovered = np.ones(len(examples), bool)
        for label, targets in targets_by_class.items():
            targets = np.asarray(targets, float)
            while True:
                mask = uncovered & ~np.isnan(targets)
                positive = targets[mask] == 1
                attempts = (
                    self._attempt(label, examples[mask], positive, rng)
                    for _ in range(MAX_ATTEMPTS)
                )
                if (rule := next(filter(None, attempts), None)) is None:
                    break
                rules.append(rule)
                uncovered &= ~rule.covers(examples)
        return DecisionList(tuple(rules))

    def _attempt(
        self, label: str, examples: pd.DataFrame, positive: np.ndarray, rng: Generator
    ) -> Rule | None:
        held_out = np.zeros(len(examples), bool)
        for class_mask in (positive, ~positive):
            held_out[rng.permutation(np.flatnonzero(class_mask))[::3]] = True
        conditions = self._grow(examples[~held_out], positive[~held_out])
        if not conditions:
            return None

        def score_rule(rule: Rule) -> float:
            is_correct = positive[held_out & rule.covers(examples)]
            return is_correct.sum() - self.false_alarm_cost * (~is_correct).sum()

        pruned = max(
            (
                Rule(label, conditions[:length])
                for length in range(1, len(conditions) + 1)
            ),
            key=score_rule,
        )
        covered = pruned.covers(examples)
        held_out_targets = positive[covered & held_out]
        if positive[covered].sum() < self.min_support or not len(held_out_targets):
            return None
        return (
            pruned
            if min(held_out_targets.mean(), positive[covered].mean())
            >= self.min_precision
            else None
        )

    def _grow(
        self, examples: pd.DataFrame, positive: np.ndarray
    ) -> tuple[Condition, ...]:
        conditions = []
        while len(conditions) < self.max_conditions and 0 < positive.sum() < len(
            positive
        ):
            search_space = product(examples, (True, False))
            candidates = (
                _find_best_threshold(
                    examples[name], above, positive, self.false_alarm_cost
                )
                for name, above in search_space
            )
            gain, _, best_condition = max(
                candidates, key=lambda candidate: candidate[:2]
            )
            if gain <= 0:
                break
            conditions.append(best_condition)
            covered = best_condition.holds(
                examples[best_condition.statistic]
            ).to_numpy()
            examples, positive = examples[covered], positive[covered]
        return tuple(conditions)


def _find_best_threshold(
    feature: pd.Series, above: bool, positive: np.ndarray, false_alarm_cost: float
) -> tuple[float, float, Condition]:
    """Find the threshold with the highest FOIL gain. Return the gain, its normalized margin and the condition."""
    order = np.argsort(feature.to_numpy())[:: -1 if above else 1]
    values = feature.to_numpy(float)[order]
    true_positives = np.cumsum(positive[order])
    precision = np.maximum(true_positives, 1) / (
        true_positives + false_alarm_cost * np.cumsum(~positive[order])
    )
    gains = np.where(
        values[:-1] != values[1:],
        (true_positives * np.log2(precision / precision[-1]))[:-1],
        0,
    )
    best_index = int(np.argmax(gains))
    last_covered = values[best_index]
    first_uncovered = values[best_index + 1]
    margin = abs(last_covered - first_uncovered) / (np.ptp(values) or 1)
    return (
        gains[best_index],
        margin,
        Condition(feature.name, above, float((last_covered + first_uncovered) / 2)),
    )
