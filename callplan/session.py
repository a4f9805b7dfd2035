"""Build the Spark session and run independent jobs in parallel."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state grows with the number of contacts, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single job runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes query plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARALLEL_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("callplan").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_in_parallel(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Any]],
    max_workers: int = MAX_PARALLEL_JOBS,
) -> list[Any]:
    """Run independent Spark jobs on up to ``max_workers`` threads and return their results in input order.

    Jobs inherit the caller's job group and scratch scope. Pending jobs are cancelled after a failure.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
