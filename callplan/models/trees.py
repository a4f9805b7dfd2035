"""MLlib random forest and gradient-boosted trees, for comparison with the logistic model.

Trees split poorly on thousands of one-hot features, so each category is target-encoded as its smoothed
reach rate in the training data. This gives seven features regardless of the number of reps.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit

from callplan.functions.outcomes import is_predicted_positive
from callplan.models.training import count_both_classes
from callplan.operators.encoding import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    CategoryLookup,
)
from callplan.operators.sampling import SEED
from callplan.session import run_in_parallel
from callplan.settings import FIT_ROWS
from callplan.sources.scratch import materialize, materialize_with_task_size

# Smoothing pseudo-count: add this many calls at the overall rate to each category to stabilize rare ones.
PRIOR_CALLS = 20

ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class RateEncoder:
    """Target-encodes each category as its reach rate, falling back to the overall rate for unseen categories."""

    rates: CategoryLookup
    overall_rate: float

    @classmethod
    def fit(cls, train_df: DataFrame, overall_rate: float) -> "RateEncoder":
        smoothed_rate = (F.sum("label") + PRIOR_CALLS * overall_rate) / (
            count("*") + PRIOR_CALLS
        )
        grouped = train_df.unpivot(
            "label", list(CATEGORICAL_FEATURES), "feature", "category"
        ).groupBy("feature", "category")
        return cls(
            CategoryLookup(
                materialize(grouped.agg(smoothed_rate.alias("rate"))), "rate"
            ),
            overall_rate,
        )

    def with_features(self, calls: DataFrame) -> DataFrame:
        rates = (
            coalesce(f"{feature}_rate", lit(self.overall_rate))
            for feature in CATEGORICAL_FEATURES
        )
        features = array_to_vector(array(*rates, *NUMERIC_FEATURES)).alias("features")
        return self.rates.attach(calls).select(*calls.columns, features)


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble and the encoder used to train it."""

    encoder: RateEncoder
    ensemble: Transformer

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add ``p_success`` and ``predicted`` to enriched calls."""
        scored_df = self.ensemble.transform(self.encoder.with_features(calls))
        p_success = vector_to_array(col("probability"))[1].alias("p_success")
        return scored_df.select(*calls.columns, p_success).withColumn(
            "predicted", is_predicted_positive()
        )


def fit_tree_models(train_df: DataFrame, seed: int = SEED) -> dict[str, TreeModel]:
    """Train 'random_forest' and 'boosted_trees' on labelled, enriched calls."""
    n_missed, n_reached = count_both_classes(train_df)
    n_rows = n_missed + n_reached
    encoder = RateEncoder.fit(train_df, n_reached / n_rows)
    examples = encoder.with_features(train_df).select("label", "features")
    inputs = materialize_with_task_size(
        examples, FIT_ROWS.of(train_df.sparkSession)
    ).coalesce(n_rows // ROWS_PER_TASK + 1)
    estimators = {
        "random_forest": RandomForestClassifier(numTrees=20, maxDepth=6, seed=seed),
        "boosted_trees": GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=seed),
    }
    ensembles = run_in_parallel(
        train_df.sparkSession,
        [partial(estimator.fit, inputs) for estimator in estimators.values()],
    )
    return {
        name: TreeModel(encoder, ensemble)
        for name, ensemble in zip(estimators, ensembles)
    }
