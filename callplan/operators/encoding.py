"""Encode enriched calls as model inputs: four one-hot blocks followed by three scaled numeric features.

Category levels are kept in a DataFrame because the rep block grows with the sales force.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    get,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from callplan.operators.groups import fits_broadcast, left_join_lookup
from callplan.operators.ordering import with_row_number
from callplan.session import run_in_parallel
from callplan.sources.store import Version
from callplan.sources.tables import create_local_df

CATEGORICAL_FEATURES = ("rep", "specialty", "product", "weekday")

# Maps each numeric feature to the name of its scaled column.
NUMERIC_FEATURES = {
    "minute_of_day": "minute_scaled",
    "n_visits": "visits_scaled",
    "success_rate": "rate_scaled",
}
SCALED_FEATURES = tuple(NUMERIC_FEATURES.values())

# Features that do not change when a call is moved to another slot.
TIME_INDEPENDENT_FEATURES = ("rep", "specialty", "product", "n_visits", "success_rate")


@dataclass(frozen=True)
class FeatureSet:
    """A model's input features: categorical columns to one-hot encode and numeric columns to scale."""

    categories: tuple[str, ...] = CATEGORICAL_FEATURES
    numbers: tuple[str, ...] = tuple(NUMERIC_FEATURES)

    @classmethod
    def load(cls, version: Version) -> "FeatureSet":
        return cls(*map(tuple, version.read("features").first()))

    def table(self, spark: SparkSession) -> DataFrame:
        columns = {"categories": [self.categories], "numbers": [self.numbers]}
        return create_local_df(
            spark, columns, "categories array<string>, numbers array<string>"
        )


def scaled_name(number: str) -> str:
    return NUMERIC_FEATURES.get(number, f"{number}_scaled")


def select_features(frame: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns`` followed by the seven model features."""
    return frame.select(*passthrough_columns, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES)


def with_slot_time(frame: DataFrame) -> DataFrame:
    """Set a planned call's ``weekday`` and ``minute_of_day`` features from its slot."""
    return frame.withColumns(
        {"weekday": col("slot_weekday"), "minute_of_day": col("slot_minute")}
    )


def with_label(calls: DataFrame) -> DataFrame:
    """Add ``label``: 1 for a call that reached its contact, else 0."""
    return calls.withColumn("label", col("reached").cast("int"))


@dataclass(frozen=True)
class CategoryLookup:
    """A stored or materialized lookup table with one ``value`` per ``feature`` and ``category``."""

    table: DataFrame
    value: str
    categories: tuple[str, ...] = CATEGORICAL_FEATURES

    def attach(
        self, frame: DataFrame, features: Sequence[str] | None = None
    ) -> DataFrame:
        """Add ``<feature>_<value>`` for the categorical ``features`` (default: all); unseen categories get null."""
        for feature in self.categories:
            if features is None or feature in features:
                frame = left_join_lookup(
                    frame, self._of(feature), feature, small=self._small[feature]
                )
        return frame

    def by_weekday(self) -> dict:
        """Collect the value for each weekday level (at most seven) into a dict."""
        return dict(self._of("weekday").collect())

    def _of(self, feature: str) -> DataFrame:
        rows = self.table.filter(col("feature") == feature)
        return rows.selectExpr(
            f"category AS {feature}", f"{self.value} AS {feature}_{self.value}"
        )

    @cached_property
    def _small(self) -> dict[str, bool]:
        if fits_broadcast(self.table):
            return dict.fromkeys(self.categories, True)
        return {
            feature: fits_broadcast(self._of(feature)) for feature in self.categories
        }


@dataclass(frozen=True)
class Levels:
    """The position of each category in the feature vector, ordered by feature and then by code point."""

    table: DataFrame
    features: FeatureSet = FeatureSet()

    @classmethod
    def fit(cls, calls: DataFrame, features: FeatureSet = FeatureSet()) -> "Levels":
        """Fit one level per observed category, with its ``position`` and ``n_visits``."""
        counts = (
            calls.select(
                posexplode(array(*features.categories)).alias("block", "category")
            )
            .groupBy("block", "category")
            .agg(F.count("*").alias("n_visits"))
        )
        indexed = with_row_number(counts, ["block", "category"], "position", first=0)
        feature = get(lit(list(features.categories)), "block").alias("feature")
        return cls(
            indexed.select(
                feature, "category", col("position").cast("int"), "n_visits"
            ),
            features,
        )

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The number of levels of each feature."""
        return dict.fromkeys(self.features.categories, 0) | dict(
            self.table.groupBy("feature").count().collect()
        )

    @property
    def count(self) -> int:
        return sum(self.sizes.values())

    @property
    def width(self) -> int:
        """The total length of the feature vector."""
        return self.count + len(self.features.numbers)

    def encode(self, frame: DataFrame) -> DataFrame:
        """Add ``hot_positions``, the row's one-hot indices, with null for each unseen category."""
        columns = [f"{feature}_position" for feature in self.features.categories]
        return (
            self._positions.attach(frame)
            .withColumn("hot_positions", array(columns))
            .drop(*columns)
        )

    def assemble(
        self, encoded: DataFrame, numeric_columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Add the sparse feature vector as ascending ``positions`` and their ``entries`` (scaled by default)."""
        numeric_indices = lit(list(range(self.count, self.width)))
        values = [
            col(name).cast("double")
            for name in numeric_columns or map(scaled_name, self.features.numbers)
        ]
        entries = [lit(1.0)] * len(self.features.categories) + values
        return encoded.withColumns(
            {
                "positions": concat("hot_positions", numeric_indices),
                "entries": array(entries),
            }
        )

    def densify(self, encoded: DataFrame) -> DataFrame:
        """Add ``rep_position`` and ``features``, a dense float32 vector that excludes the rep block."""
        bounds = [
            str(self.sizes["rep"] - 1),
            *(f"hot_positions[{block}]" for block in (1, 2, 3)),
            str(self.count),
        ]
        zeros = (
            f"array_repeat(0F, {upper} - ({lower}) - 1)"
            for lower, upper in pairwise(bounds)
        )
        features = concat(
            expr(" || array(1F) || ".join(zeros)),
            array(*SCALED_FEATURES).cast("array<float>"),
        )
        return encoded.withColumns(
            {"rep_position": get("hot_positions", 0), "features": features}
        )

    @cached_property
    def _positions(self) -> CategoryLookup:
        return CategoryLookup(self.table, "position", self.features.categories)


@dataclass(frozen=True)
class Scaler:
    """Divides each numeric feature by its population standard deviation. Values are not centred, so 0 stays 0."""

    divisors: Mapping[str, float]

    @classmethod
    def fit(cls, frame: DataFrame, features: FeatureSet = FeatureSet()) -> "Scaler":
        """Fit a divisor per numeric feature. Constant columns get 1, which leaves them unchanged."""
        stddevs = (
            when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(1.0).alias(name)
            for name in features.numbers
        )
        return cls(frame.agg(*stddevs).first().asDict())

    def scale(self, frame: DataFrame) -> DataFrame:
        return frame.withColumns(
            {
                scaled_name(name): col(name) / divisor
                for name, divisor in self.divisors.items()
            }
        )

    def table(self, spark: SparkSession) -> DataFrame:
        columns = {
            "feature": list(self.divisors),
            "divisor": list(self.divisors.values()),
        }
        return create_local_df(spark, columns, "feature string, divisor double")


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted category levels and scaler, used to transform new rows without refitting."""

    levels: Levels
    scaler: Scaler

    @classmethod
    def fit(cls, calls: DataFrame) -> "FeatureSpace":
        """Fit the levels and the scaler on the same enriched calls."""
        return cls(
            *run_in_parallel(
                calls.sparkSession,
                [partial(stage.fit, calls) for stage in (Levels, Scaler)],
            )
        )

    @classmethod
    def load(cls, version: Version) -> "FeatureSpace":
        """Load a feature space from its published ``tables``."""
        levels = Levels(version.read("levels"), FeatureSet.load(version))
        return cls(levels, Scaler(dict(version.read("divisors").collect())))

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables that ``load`` expects in a published version."""
        spark = self.levels.table.sparkSession
        return {
            "features": self.features.table(spark),
            "levels": self.levels.table,
            "divisors": self.scaler.table(spark),
        }

    @property
    def features(self) -> FeatureSet:
        return self.levels.features

    def apply(self, frame: DataFrame) -> DataFrame:
        """Add ``hot_positions`` and the three scaled numeric features."""
        return self.scaler.scale(self.levels.encode(frame))

    def vectors(self, frame: DataFrame) -> DataFrame:
        """Add the scaled sparse feature vector as ``positions`` and ``entries``."""
        return self.levels.assemble(self.apply(frame))
