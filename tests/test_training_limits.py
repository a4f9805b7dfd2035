"""Test the limits on how much training data is prepared, cached and processed per task at a time."""

import threading

import pytest
from pyspark.ml import Estimator

from callplan.models import trees
from callplan.models.training import max_concurrent_fits
from callplan.session import MAX_PARALLEL_JOBS
from callplan.settings import FIT_ROWS
from tests.support import configured


@pytest.fixture
def fits(monkeypatch) -> list[dict]:
    """Record each MLlib fit's input ``files``, its ``task_rows`` and the number of fits ``running`` at its start."""
    original_fit = Estimator.fit
    active_threads = set()
    recorded_fits = []

    def spy_fit(estimator, train_df):
        active_threads.add(threading.get_ident())
        task_sizes = (
            train_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        files = frozenset(train_df.inputFiles())
        recorded_fits.append(
            {
                "files": files,
                "task_rows": [size for _, size in task_sizes],
                "running": len(active_threads),
            }
        )
        model = original_fit(estimator, train_df)
        active_threads.remove(threading.get_ident())
        return model

    monkeypatch.setattr(Estimator, "fit", spy_fit)
    return recorded_fits


def test_fit_concurrency_decreases_with_training_set_size(spark):
    capacity = 2 * FIT_ROWS.default * spark.sparkContext.defaultParallelism
    sizes = 0, capacity // 2, capacity, 100 * capacity
    assert [max_concurrent_fits(spark, size) for size in sizes] == [
        MAX_PARALLEL_JOBS,
        3,
        2,
        2,
    ]


def test_tree_models_train_on_all_rows_with_bounded_partition_size(
    spark, training_set, fits, monkeypatch
):
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 50)
    with configured(spark, {FIT_ROWS.key: 300}):
        trees.fit_tree_models(training_set.train)
    assert [sum(fit["task_rows"]) for fit in fits] == [training_set.train.count()] * 2
    assert all(max(fit["task_rows"]) <= 300 for fit in fits)
