"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from callplan.models.scorecard import Scorecard
from callplan.operators.cleaning import clean_visits
from callplan.operators.groups import Groups
from callplan.operators.history import HISTORY_KEY, enrich_log
from callplan.sources.scratch import new_scratch_path
from callplan.sources.tables import read_table


def read_raw_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visits")


def load_clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_visits(read_raw_visits(spark, data_dir))


def load_grouped_calls(
    spark: SparkSession, data_dir: str, key: str = HISTORY_KEY
) -> tuple[DataFrame, Groups]:
    """Return the clean calls and their groups by ``key``."""
    visits = read_raw_visits(spark, data_dir)
    return clean_visits(visits), Groups.of(visits, key)


def load_enriched_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_log(read_raw_visits(spark, data_dir))


def load_model_weights(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the term weights and rep weights of the stored models."""
    return read_table(spark, data_dir, "scorecard"), read_table(
        spark, data_dir, "rep_weights"
    )


def load_champion_model(spark: SparkSession, data_dir: str) -> Scorecard:
    """Load the champion (production) scorecard model."""
    return Scorecard.from_tables(*load_model_weights(spark, data_dir), "champion")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "output")
