"""Run Python on the executors over Arrow batches, with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Target number of text bytes that a task deserializes into Python objects at a time.
BLOCK_BYTES = 4 << 20

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class WorkerSingleton[Built]:
    """An object initialized lazily, once per Python worker, from broadcast arguments of bounded size."""

    def __init__(self, spark: SparkSession, factory: Callable[..., Built], *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about ``BLOCK_BYTES``, unless a limit is already configured.

    Executors and their workers retain buffers the size of their largest batch, which adds up over a long job.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BLOCK_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``BLOCK_BYTES`` of text each. ``column`` must not contain nulls."""
    for batch in filter(len, batches):
        block_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // BLOCK_BYTES
        )
        starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def document_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that deserializes one document at a time."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            (func(*(value.as_py() for value in row)) for row in zip(*columns)),
            arrow_type,
        )

    # Mark as nondeterministic so that Spark does not inline the UDF into filters on its result and evaluate it twice.
    return arrow_udf(apply, data_type).asNondeterministic()
