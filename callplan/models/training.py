"""Label, split and encode calls to build the training data shared by all models."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callplan.operators.encoding import (
    FeatureSpace,
    Levels,
    Scaler,
    select_features,
    with_label,
)
from callplan.operators.history import enrich_log
from callplan.operators.sampling import SEED, get_class_sizes, stratified_split
from callplan.session import MAX_PARALLEL_JOBS, run_in_parallel
from callplan.settings import FIT_ROWS, MODEL_WIDTH
from callplan.sources.scratch import materialize, materialize_with_task_size

# MLlib's optimiser runs one job per iteration, so very small tasks only add overhead.
ROWS_PER_TASK = 30_000

# Each task sends one value per weight per iteration. Wide models need this many rows per weight per task to offset that.
ROWS_PER_WEIGHT = 32


class MissingClassError(ValueError):
    """Raised when the training data does not contain both reached and missed calls."""


def count_both_classes(df: DataFrame) -> tuple[int, int]:
    """Return the missed and reached call counts, raising ``MissingClassError`` if either is 0."""
    n_missed, n_reached = get_class_sizes(df)
    if not (n_missed and n_reached):
        raise MissingClassError(
            f"a class is absent: cannot train on {n_reached} reached and {n_missed} missed calls"
        )
    return n_missed, n_reached


def check_model_size(spark: SparkSession, n_weights: int) -> None:
    """Raise ``ValueError`` if the model has too many weights for MLlib to broadcast safely."""
    if n_weights > MODEL_WIDTH.of(spark):
        raise ValueError(
            f"the model has {n_weights} weights; raise {MODEL_WIDTH.key} if there is memory for them"
        )


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits on ``n_rows`` rows to run concurrently, given that each caches its own copy of the data.

    Targets two full tasks per core, plus one extra fit to use the idle time between iterations.
    """
    row_capacity = 2 * FIT_ROWS.of(spark) * spark.sparkContext.defaultParallelism
    return min(math.ceil(row_capacity / max(n_rows, 1)) + 1, MAX_PARALLEL_JOBS)


def materialize_mllib_vectors(
    vectors: DataFrame, n_features: int, rows_per_task: int | None = None
) -> DataFrame:
    """Materialize labelled sparse vectors in MLlib's Parquet layout, since a struct cannot be cast to ``VectorUDT``.

    ``rows_per_task`` limits the size of the read tasks. Omit it if the data is already partitioned appropriately.
    """
    vector_expr = f"named_struct('type', tinyint(0), 'size', {n_features}, 'indices', positions, 'values', entries)"
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    examples = vectors.selectExpr("int(label)", f"{vector_expr} AS features")
    return (
        materialize_with_task_size(examples, rows_per_task, schema)
        if rows_per_task
        else materialize(examples, schema)
    )


def materialize_labelled_features(visits: DataFrame) -> DataFrame:
    """Materialize the ids, ``label`` and seven features of the cleaned calls, which training reads repeatedly."""
    return materialize(
        select_features(
            with_label(enrich_log(visits)), "visit_id", "contact_id", "label"
        )
    )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with a ``split`` column. Category levels are fitted on all rows, the scaler on training rows."""

    rows: DataFrame
    space: FeatureSpace

    @classmethod
    def build(cls, visits: DataFrame, seed: int = SEED) -> "TrainingSet":
        """Clean, enrich, label and split a raw log, and fit its feature space."""
        labelled_df = materialize_labelled_features(visits)

        def split_and_fit_scaler() -> tuple[DataFrame, Scaler]:
            split_df = stratified_split(labelled_df, seed=seed)
            return split_df, Scaler.fit(split_df.filter("split = 'train'"))

        (split_df, scaler), levels = run_in_parallel(
            visits.sparkSession,
            [split_and_fit_scaler, partial(Levels.fit, labelled_df)],
        )
        return cls(split_df, FeatureSpace(levels, scaler))

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")
