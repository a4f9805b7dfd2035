"""Check that streams and merges match the batch result regardless of arrival order, batching and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from callplan.plans.intake import merge_changes
from callplan.queries import intake, streams
from callplan.queries.catalog import get_all_queries, get_all_sql_statements
from callplan.queries.inputs import read_raw_visits
from callplan.sources.files import Folder
from callplan.sources.keyed import KeyedTable
from callplan.sources.store import Store
from callplan.sources.tables import read_table_stream
from callplan.streaming.calls import track_contact_stats
from tests.builders import (
    make_arrow_table,
    make_edge_case_tables,
    make_call_workbook,
    make_edit,
    table,
    make_upload,
    make_visit,
    write_tables,
)
from tests.support import assert_same_table, rows, run_sql

SOURCE_TABLE_BY_QUERY = {
    "stream_daily_reach": "visits",
    "stream_contact_stats": "visits",
    "stream_corrected_contact_stats": "visit_changes",
    "stream_score_bookings": "bookings",
    "stream_seat_conflicts": "bookings",
}


class StreamSourceFolder:
    """A test data folder in which one table is a streaming file source directory."""

    def __init__(self, folder: Path, table_name: str):
        self.data_dir = write_tables(folder, **make_edge_case_tables())
        self._name = table_name
        self._folder = folder / f"{table_name}.parquet"
        self._folder.unlink()
        self._folder.mkdir()

    def deliver(self, records) -> None:
        """Add a Parquet file with an mtime 30 days before the previous file's to simulate late arrival."""
        file_index = len(list(self._folder.iterdir()))
        staging_path = self._folder / "_draft"
        pq.write_table(make_arrow_table(self._name, records), staging_path)
        os.utime(staging_path, (time.time() - file_index * 30 * 86_400,) * 2)
        staging_path.rename(self._folder / f"part-{file_index}.parquet")


def shuffle_into_three_batches(records: list) -> list[list]:
    shuffled = random.Random(1).sample(records, len(records))
    return [shuffled[start::3] for start in range(3)]


def inject_manifest_failure(patch, fail_after_write: bool) -> None:
    original_create_text = Folder.create_text

    def failing_create_text(*args):
        if fail_after_write:
            original_create_text(*args)
        raise ConnectionError("stopped by the test")

    patch.setattr(Folder, "create_text", failing_create_text)


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_QUERY)
def test_out_of_order_stream_recovers_from_pre_and_post_commit_failures(
    spark, tmp_path, awkward_dir, output, name
):
    query = get_all_queries()[name]
    source = StreamSourceFolder(tmp_path, SOURCE_TABLE_BY_QUERY[name])
    first, second, third = shuffle_into_three_batches(
        make_edge_case_tables()[SOURCE_TABLE_BY_QUERY[name]]
    )
    initial_df = query(spark, source.data_dir, output)
    assert initial_df.isEmpty() != (name == "stream_corrected_contact_stats")

    for batch, fail_after_write in ((first, True), (second, False)):
        source.deliver(batch)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            inject_manifest_failure(patch, fail_after_write)
            query(spark, source.data_dir, output)
    source.deliver(third)
    assert_same_table(
        query(spark, source.data_dir, output).toArrow(),
        run_sql(awkward_dir, get_all_sql_statements()[name]),
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, output):
    source = StreamSourceFolder(tmp_path, "visits")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            track_contact_stats,
            read_table_stream(spark, source.data_dir, "visits"),
            output,
            "1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (stream,) = spark.streams.active
        try:
            for visit_id in (1, 2):
                source.deliver([make_visit(visit_id)])
                stream.processAllAvailable()
        finally:
            stream.stop()
    assert rows(future.result(), "contact_name", "n_visits") == [("Dr One", 2)]


def test_single_change_reads_and_writes_only_affected_buckets(
    spark, tmp_path, output, monkeypatch
):
    source = StreamSourceFolder(tmp_path, "visit_changes")
    original_read = KeyedTable.read
    bucket_counts = []

    def spy_read(keyed_table, around=None):
        df = original_read(keyed_table, around)
        bucket_counts.append(len({Path(file).parent.name for file in df.inputFiles()}))
        return df

    monkeypatch.setattr(KeyedTable, "read", spy_read)
    source.deliver([make_edit(1, 5000, hour=1)])
    streams.stream_corrected_contact_stats(spark, source.data_dir, output)
    assert bucket_counts == [1, 1, 4]
    latest = Store(spark, output).latest()
    assert [
        len(latest.partition_values(name)) for name in ("ledger", "contact_stats")
    ] == [1, 1]


def test_latest_valid_upload_replaces_rows_from_same_file(spark, tmp_path, output):
    source = StreamSourceFolder(tmp_path, "workbooks")

    def workbook(*reps):
        return make_call_workbook(*({"rep": rep} for rep in reps))

    def ingest(*uploads):
        source.deliver(uploads)
        return rows(
            streams.stream_ingest_workbooks(spark, source.data_dir, output),
            "file_name",
            "row_no",
            "rep",
        )

    initial = (
        make_upload(5, workbook("a1", "a2"), "a"),
        make_upload(1, workbook("b1"), "b"),
        make_upload(2, workbook("b2"), "b"),
    )
    assert ingest(*initial) == [("a", 3, "a1"), ("a", 4, "a2"), ("b", 3, "b2")]
    stale = make_upload(9, workbook("old"), "b", hour=-1)
    corrupt = make_upload(7, b"broken", "b", hour=5)
    assert ingest(make_upload(3, workbook("a3"), "a", hour=1), stale, corrupt) == [
        ("a", 3, "a3"),
        ("b", 3, "b2"),
    ]
    assert ingest(make_upload(4, workbook(), "a", hour=2)) == [("b", 3, "b2")]
    assert ingest(make_upload(8, workbook("late"), "a", hour=1)) == [("b", 3, "b2")]
    assert rows(
        Store(spark, output).read_appended("bad_files"), "workbook_id", "status"
    ) == [(7, "unreadable")]


def test_merge_changes_is_order_independent_and_idempotent(spark, awkward_dir, output):
    batches = shuffle_into_three_batches(make_edge_case_tables()["visit_changes"])
    for changes in [*batches, batches[0]]:
        merged_df = merge_changes(
            read_raw_visits(spark, awkward_dir),
            table(spark, "visit_changes", changes),
            output,
        )
    assert_same_table(
        merged_df.toArrow(), run_sql(awkward_dir, intake.MERGE_VISIT_CHANGES_SQL)
    )
