"""Publish feature tables and the fitted encodings needed to transform new rows consistently."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from callplan.models.training import TrainingSet
from callplan.operators.bookings import encode_bookings
from callplan.operators.cleaning import clean_visits
from callplan.operators.encoding import (
    NUMERIC_FEATURES,
    SCALED_FEATURES,
    FeatureSpace,
    Levels,
    Scaler,
)
from callplan.operators.history import aggregate_contact_history, enrich_log
from callplan.sources.scratch import materialize, scratch_scope
from callplan.sources.store import Store

FEATURE_COLUMNS = (
    "visit_id",
    "rep",
    "contact_id",
    "contact_name",
    "specialty",
    "product",
    "weekday",
    "minute_of_day",
    "reached",
    "n_visits",
    "n_reached",
    "success_rate",
)


def build_feature_table(visits: DataFrame, output: str) -> DataFrame:
    """Publish and return ``features``: the cleaned calls enriched with contact history."""
    with Store(visits.sparkSession, output).publish() as version:
        return version.write("features", enrich_log(visits).select(*FEATURE_COLUMNS))


@scratch_scope()
def fit_levels(visits: DataFrame, output: str) -> DataFrame:
    """Publish and return the one-hot ``levels`` fitted on the cleaned calls."""
    with Store(visits.sparkSession, output).publish() as version:
        return version.write("levels", Levels.fit(clean_visits(visits)).table)


@scratch_scope()
def scale_numbers(visits: DataFrame, output: str) -> DataFrame:
    """Publish and return the cleaned calls' ``scaled`` numeric features. Also publish the fitted ``divisors``."""
    numeric_features = materialize(
        enrich_log(visits).select("visit_id", *NUMERIC_FEATURES)
    )
    scaler = Scaler.fit(numeric_features)
    with Store(visits.sparkSession, output).publish() as version:
        scaled = scaler.scale(numeric_features).select("visit_id", *SCALED_FEATURES)
        return version.write_all(
            {"scaled": scaled, "divisors": scaler.table(version.spark)}
        )["scaled"]


@scratch_scope()
def build_training_set(visits: DataFrame, output: str) -> DataFrame:
    """Publish and return the encoded ``examples``, partitioned by split. Also publish their levels and divisors."""
    dataset = TrainingSet.build(visits)
    width = lit(dataset.space.levels.width).alias("width")
    examples = dataset.space.apply(dataset.rows).select(
        "visit_id", "split", "label", width, "hot_positions", *SCALED_FEATURES
    )
    with Store(visits.sparkSession, output).publish() as version:
        version.write_all(dataset.space.tables())
        return version.write("examples", examples, partition_by=["split"])


@scratch_scope()
def fit_encoding(visits: DataFrame, output: str) -> None:
    """Publish the tables that ``apply_encoding`` needs: the log's levels, divisors and contact ``history``."""
    calls = materialize(enrich_log(visits).select(*FEATURE_COLUMNS))
    space = FeatureSpace.fit(calls)
    with Store(visits.sparkSession, output).publish() as version:
        version.write_all(
            {**space.tables(), "history": aggregate_contact_history(calls)}
        )


@scratch_scope()
def apply_encoding(bookings: DataFrame, encoding_folder: str, output: str) -> DataFrame:
    """Encode bookings with a published encoding, without refitting; publish and return the ``features``."""
    encoding = Store(bookings.sparkSession, encoding_folder).latest()
    with Store(bookings.sparkSession, output).publish() as version:
        return version.write(
            "features",
            encode_bookings(
                bookings, encoding.read("history"), FeatureSpace.load(encoding)
            ),
        )
