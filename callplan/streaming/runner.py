"""Publish each micro-batch of a stream exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from callplan.sources.keyed import KeyedTable
from callplan.sources.scratch import scratch_scope
from callplan.sources.store import Store, Version


def run_stream(
    df: DataFrame,
    store: Store,
    write_batch: Callable[[Version, DataFrame], None],
    interval: str | None = None,
) -> None:
    """Use ``write_batch`` to publish each micro-batch as one version of ``store``, which also holds the checkpoint.

    Without a trigger ``interval``, such as "1 minute", the query stops after processing all available input.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if not store.is_empty() and store.latest().batch_id == batch_id:
            # Already published before a restart. The replayed batch must still run so Spark can rebuild its state.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.publish(batch_id) as version:
            write_batch(version, batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.root}/_progress"
    )
    query = writer.trigger(**trigger).foreachBatch(publish_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if store.is_empty():
        with scratch_scope(), store.publish() as version:
            write_batch(version, store.spark.createDataFrame([], df.schema))


def upsert_stream_to_table(
    aggregates: DataFrame,
    output: str,
    table_name: str,
    keys: tuple[str, ...],
    interval: str | None = None,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into a stored table, and return the table."""
    table = KeyedTable(Store(aggregates.sparkSession, output), table_name, keys)
    run_stream(aggregates, table.store, table.upsert, interval)
    return table.read()
