"""Base class for linear models whose score is the sum of a call component and a slot component."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get

from callplan.functions.numbers import collection_literal, sigmoid
from callplan.operators.slots import SlotGrid


class AdditiveModel(ABC):
    """A model that ranks slots identically for every call, so planning needs no cross join of calls and slots."""

    # Fixed-point scale: integer score points per unit of log-odds.
    unit: ClassVar[int]

    @abstractmethod
    def with_base_score(self, calls: DataFrame) -> DataFrame:
        """Add ``base_score``, the time-independent component of an enriched call's score."""

    @abstractmethod
    def slot_gains(self, grid: SlotGrid) -> list[int]:
        """Return each slot's score contribution, indexed by slot number."""

    @classmethod
    def probability(cls, score: Column) -> Column:
        """Convert a score to the probability of reaching the contact."""
        return sigmoid(score / cls.unit)

    def with_slot_score(self, df: DataFrame, grid: SlotGrid) -> DataFrame:
        """Add ``score`` and ``p_success`` to rows that have a ``base_score`` and a ``slot_no``."""
        gain = get(
            collection_literal(self.slot_gains(grid), "array<bigint>"), "slot_no"
        )
        scored_df = df.withColumn("score", col("base_score") + gain)
        return scored_df.withColumn("p_success", self.probability(col("score")))
