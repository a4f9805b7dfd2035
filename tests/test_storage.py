from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from callplan.session import run_in_parallel
from callplan.sources.files import Folder
from callplan.sources.keyed import KeyedTable
from callplan.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from callplan.sources.store import Store
from callplan.sources.tables import SchemaError, check_schema
from tests.builders import table, make_visit
from tests.support import rows


def get_input_folder(frame) -> Path:
    return Path(urlparse(frame.inputFiles()[0]).path).parent


class TestStore:
    def test_newest_version_replaces_or_extends_the_earlier_ones(self, spark, output):
        store = Store(spark, output)
        for start in (0, 10):
            with store.publish() as version:
                version.write("numbers", spark.range(start, start + 1))
        assert rows(store.read("numbers")) == [(10,)]
        assert rows(store.read_appended("numbers")) == [(0,), (10,)]

    def test_run_that_stops_midway_stays_invisible(self, spark, output):
        store = Store(spark, output)
        with store.publish() as version:
            version.write_all({"left": spark.range(1), "right": spark.range(1)})
        with pytest.raises(KeyboardInterrupt), store.publish() as version:
            version.write("left", spark.range(5))
            raise KeyboardInterrupt
        assert [store.read(name).count() for name in ("left", "right")] == [1, 1]

    def test_second_of_two_simultaneous_writers_fails(self, spark, output):
        store = Store(spark, output)
        with pytest.raises(FileExistsError), store.publish() as slow:
            slow.write("numbers", spark.range(2))
            with store.publish() as quick:
                quick.write("numbers", spark.range(3))
        assert store.read("numbers").count() == 3

    def test_empty_partitioned_table_keeps_its_columns(self, spark, output):
        empty = spark.range(0).selectExpr("'Monday' AS day", "id")
        with Store(spark, output).publish() as version:
            version.write("days", empty, partition_by=["day"])
        assert Store(spark, output).read("days").dtypes == empty.dtypes

    def test_reading_before_anything_is_published(self, spark, output):
        with pytest.raises(FileNotFoundError, match="nothing has been published"):
            Store(spark, output).read("numbers")


@pytest.mark.parametrize("n_buckets", [1, 5])
def test_keyed_table_follows_upserts_and_deletes_across_full_copies(
    spark, output, n_buckets
):
    keyed = KeyedTable(
        Store(spark, output), "letters", ("key",), max_changes=2, n_buckets=n_buckets
    )
    steps = [
        ([("a", 1, False), ("b", 1, False), ("z", 0, True)], [("a", 1), ("b", 1)]),
        ([("a", 2, False), ("a", 3, False)], [("a", 2), ("a", 3), ("b", 1)]),
        ([("b", None, True), ("a", 4, False)], [("a", 4)]),
        ([("c", 5, False)], [("a", 4), ("c", 5)]),
        ([("b", 6, False), ("c", None, True)], [("a", 4), ("b", 6)]),
    ]
    for changes, expected in steps:
        with keyed.store.publish() as version:
            keyed.upsert(
                version,
                spark.createDataFrame(
                    changes, "key string, value int, deleted boolean"
                ),
            )
        assert rows(keyed.read()) == expected
        assert max(map(len, keyed.store.layouts()["letters"]["parts"])) <= 3


def test_work_on_manifests_does_not_grow_with_their_number(spark, output, monkeypatch):
    keyed = KeyedTable(Store(spark, output), "numbers", ("id",), max_changes=3)
    calls = []
    per_batch = []

    def counting(method):
        return lambda *arguments: calls.append(method.__name__) or method(*arguments)

    for name in ("names", "has", "read_text"):
        monkeypatch.setattr(Folder, name, counting(getattr(Folder, name)))
    for _ in range(7):
        with keyed.store.publish() as version:
            keyed.upsert(version, spark.range(1))
        keyed.read()
        per_batch.append(sorted(calls))
        calls.clear()
    assert per_batch[1] == per_batch[-1] and per_batch[-1].count("names") == 1


class TestScratch:
    def test_tables_go_to_the_configured_folder(self, spark):
        assert get_input_folder(materialize(spark.range(3))).is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )

    def test_scope_removes_its_own_tables_and_no_others(self, spark):
        outside = materialize(spark.range(3))
        with scratch_scope():
            inside = [
                materialize(outside),
                *run_in_parallel(spark, [lambda: materialize(outside)]),
            ]
            folders = [get_input_folder(frame) for frame in inside]
            assert all(folder.exists() for folder in folders)
        assert not any(folder.exists() for folder in folders)
        assert outside.count() == 3

    def test_session_within_one_process_is_left_as_it_is(self):
        context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
        assert Path(
            get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
        ).is_dir()

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_must_name_a_shared_folder(self, master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_schema_check_lists_every_problem(spark):
    visits = table(spark, "visits", [make_visit(1)])
    broken = visits.drop("rep").withColumn(
        "contact_id", visits.contact_id.cast("string")
    )
    with pytest.raises(
        SchemaError, match="rep is missing; contact_id is string, expected bigint"
    ):
        check_schema(broken, "visits")
