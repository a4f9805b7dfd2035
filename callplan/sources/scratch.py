"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callplan.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_tables_in_scope: ContextVar[list[Folder] | None] = ContextVar(
    "tables_in_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a session within one process may go without one."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder is not None:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_process_temp_folder().name


@cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="callplan-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/callplan/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    schema: StructType | None = None,
    max_rows_per_file: int | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics.
    ``max_rows_per_file`` limits the number of rows in each output file.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    if (scratch_folders := _tables_in_scope.get()) is not None:
        scratch_folders.append(Folder(spark, path))
    writer = (
        df.write.option("maxRecordsPerFile", max_rows_per_file)
        if max_rows_per_file
        else df.write
    )
    writer.parquet(path)
    return spark.read.schema(schema or df.schema).parquet(path)


def materialize_with_task_size(
    df: DataFrame, rows_per_task: int, schema: StructType | None = None
) -> DataFrame:
    """Materialize ``df`` so that scan tasks average at most ``rows_per_task`` rows, for steps that unpack rows.

    Spark sizes tasks by bytes on disk, so highly compressible data can put millions of rows in each task.
    Such a table is instead read with one task per file, in a separate session to avoid affecting other scans.
    """
    materialized_df = materialize(df, schema, rows_per_task)
    if (
        materialized_df.count()
        <= rows_per_task * materialized_df.rdd.getNumPartitions()
    ):
        return materialized_df
    scan_session = df.sparkSession.newSession()
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        scan_session.conf.set(f"spark.sql.files.{setting}", "128m")
    return scan_session.read.schema(materialized_df.schema).parquet(
        *materialized_df.inputFiles()
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created by ``materialize`` within the block or decorated function.

    DataFrames that read these tables must not outlive the scope; publish results before it exits.
    """
    scratch_folders: list[Folder] = []
    token = _tables_in_scope.set(scratch_folders)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for folder in scratch_folders:
            folder.delete()
