import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from callplan.models.training import TrainingSet
from callplan.session import build_session
from callplan.settings import BROADCAST_BYTES, TASK_ROWS
from callplan.sources.tables import read_table
from tests.builders import write_edge_case_tables
from tests.support import configured

# Every Hypothesis example runs Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cramped(spark) -> Iterator[None]:
    """Lower the size thresholds so a few hundred rows exercise the code paths for large tables and skewed keys."""
    limits = {
        TASK_ROWS.key: 20,
        BROADCAST_BYTES.key: 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with configured(spark, limits):
        yield


@pytest.fixture(params=["roomy", "cramped"])
def any_limits(request) -> None:
    if request.param == "cramped":
        request.getfixturevalue("cramped")


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path to a sample large enough for a rep to have more contacts than weekly slots."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def training_set(spark, sample_dir) -> TrainingSet:
    return TrainingSet.build(read_table(spark, sample_dir, "visits"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
