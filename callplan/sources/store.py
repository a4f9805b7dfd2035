"""Publish a job's tables atomically so that readers never see partial results.

Each run writes Parquet to its own folder and then commits a numbered manifest::

    <root>/000002-3f9c1a7e/schedule/slot_weekday=Monday/part-...
    <root>/_manifests/000002.json

Readers resolve tables through the manifests, so the latest committed version supersedes earlier ones
and incomplete runs are invisible. Nothing is ever overwritten or deleted.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callplan.session import run_in_parallel
from callplan.sources.files import Folder

logger = logging.getLogger(__name__)


@dataclass
class Version:
    """The tables written by one run or streaming micro-batch.

    ``layouts`` describes tables whose data spans multiple versions and is inherited from the previous version.
    """

    spark: SparkSession
    folder: str
    number: int
    batch_id: int | None = None
    schemas: dict[str, StructType] = field(default_factory=dict)
    layouts: dict[str, dict] = field(default_factory=dict)
    prefix: str = ""

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    def section(self, name: str) -> "Version":
        """Return a view of this version with its own table namespace, e.g. for one of several models."""
        return replace(self, prefix=f"{self.prefix}{name}/")

    def partition_values(self, table: str) -> list[str]:
        """List the values of a written table's first partition column."""
        return [
            name.partition("=")[2]
            for name in Folder(self.spark, self.path(table)).names()
            if "=" in name
        ]

    def path(self, table: str) -> str:
        return f"{self.folder}/{self.prefix}{table}"

    def read(self, table: str) -> DataFrame:
        schema = self.schemas[self.prefix + table]
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table))
            .select(schema.names)
        )

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        df.write.partitionBy(*partition_by).parquet(self.path(table))
        self.schemas[self.prefix + table] = df.schema
        return self.read(table)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables in parallel and return DataFrames backed by the written files."""
        jobs = [partial(self.write, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_in_parallel(self.spark, jobs)))


class Store:
    """A versioned table store on any Hadoop file system. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self._known_number: int | None = None

    def versions(self) -> Iterator[Version]:
        """Yield published versions from the latest to the oldest still retained."""
        for number in takewhile(
            self._is_published, range(self._newest_number(), 0, -1)
        ):
            manifest = json.loads(self._manifests.read_text(f"{number:06d}.json"))
            schemas = {
                table: StructType.fromJson(schema)
                for table, schema in manifest["tables"].items()
            }
            folder = f"{self.root}/{manifest['folder']}"
            yield Version(
                self.spark,
                folder,
                number,
                manifest["batch_id"],
                schemas,
                manifest.get("layouts", {}),
            )

    def is_empty(self) -> bool:
        return self._newest_number() == 0

    def layouts(self) -> dict[str, dict]:
        return {} if self.is_empty() else self.latest().layouts

    def latest(self) -> Version:
        """Return the latest published version. Use it to read several tables from a consistent snapshot."""
        version = next(self.versions(), None)
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return version

    def read(self, table: str) -> DataFrame:
        """Read the latest version of a table that is fully replaced on every run."""
        return self.latest().read(table)

    def read_appended(self, table: str) -> DataFrame:
        """Read an append-only table across all versions that contain it."""
        table_versions = [
            version for version in self.versions() if table in version.schemas
        ]
        if not table_versions:
            raise FileNotFoundError(
                f"no table {table} has been published in {self.root}"
            )
        paths = [version.path(table) for version in table_versions]
        return self.spark.read.schema(table_versions[0].schemas[table]).parquet(*paths)

    @contextmanager
    def publish(self, batch_id: int | None = None) -> Iterator[Version]:
        """Yield a new version and commit it only if the block exits without an error."""
        number = self._newest_number() + 1
        folder = f"{number:06d}-{uuid.uuid4().hex[:8]}"
        version = Version(
            self.spark,
            f"{self.root}/{folder}",
            number,
            batch_id,
            layouts=self.layouts(),
        )
        yield version
        table_schemas = {
            table: schema.jsonValue() for table, schema in version.schemas.items()
        }
        manifest = {
            "folder": folder,
            "batch_id": batch_id,
            "tables": table_schemas,
            "layouts": version.layouts,
        }
        self._manifests.create_text(f"{number:06d}.json", json.dumps(manifest))
        logger.info(
            "published %s in %s", ", ".join(sorted(table_schemas)), version.folder
        )

    def _newest_number(self) -> int:
        """Return the latest version number. Manifests are listed once; later calls only probe for newer ones."""
        if self._known_number is None:
            names = (name for name in self._manifests.names() if name.endswith(".json"))
            self._known_number = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        while self._is_published(self._known_number + 1):
            self._known_number += 1
        return self._known_number

    def _is_published(self, number: int) -> bool:
        return self._manifests.has(f"{number:06d}.json")
