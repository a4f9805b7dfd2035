"""Upserts and deletes on plain Parquet. Batch cost scales with the affected buckets, not the whole table."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from callplan.settings import get_shuffle_partitions
from callplan.sources.scratch import materialize, scratch_scope
from callplan.sources.store import Store, Version

DELETED_COLUMN = "deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table, hash-bucketed by key. Each bucket holds a base snapshot and subsequent deltas.

    An upsert replaces all earlier rows with the same key; a row whose ``deleted`` column is true is a
    tombstone that deletes them. A bucket with ``max_changes`` deltas is compacted on its next write.
    ``n_buckets`` defaults to the number of shuffle partitions when the table is created.
    The latest manifest lists the parts of every bucket, so older manifests are never read.
    """

    store: Store
    name: str
    keys: tuple[str, ...]
    max_changes: int = 16
    n_buckets: int | None = None

    def exists(self) -> bool:
        return self.name in self.store.layouts()

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the latest published state, optionally pruned to the buckets containing the keys in ``around``."""
        layout = self.store.layouts().get(self.name)
        if layout is None:
            raise FileNotFoundError(
                f"no table {self.name} has been published in {self.store.root}"
            )
        n_buckets = len(layout["parts"])
        return self._merge(
            layout,
            range(n_buckets) if around is None else self._touched(around, n_buckets),
        )

    @scratch_scope()
    def upsert(self, version: Version, df: DataFrame) -> None:
        """Upsert ``df`` as part of the version being published."""
        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, lit(False))
        df = df.withColumn("_version", lit(version.number))
        layout = version.layouts.get(self.name)
        parts = (
            layout["parts"]
            if layout
            else [[]] * (self.n_buckets or get_shuffle_partitions(version.spark))
        )

        buckets_to_compact = {
            bucket
            for bucket, folders in enumerate(parts)
            if len(folders) > self.max_changes
        }
        if buckets_to_compact:
            df = materialize(df)
            buckets_to_compact &= self._touched(df, len(parts))
            unchanged_df = self._merge(layout, buckets_to_compact).join(
                df, list(self.keys), "left_anti"
            )
            df = df.unionByName(
                unchanged_df.withColumns(
                    {DELETED_COLUMN: lit(False), "_version": lit(version.number)}
                )
            )

        bucketed_df = df.withColumn("bucket", self._bucket(len(parts))).hint(
            "rebalance", "bucket"
        )
        version.write(self.name, bucketed_df, partition_by=["bucket"])
        written_buckets = {int(value) for value in version.partition_values(self.name)}
        parts = [
            ([] if bucket in buckets_to_compact else folders)
            + ([version.name] if bucket in written_buckets else [])
            for bucket, folders in enumerate(parts)
        ]
        version.layouts[self.name] = {"schema": df.schema.jsonValue(), "parts": parts}

    def _bucket(self, n_buckets: int) -> Column:
        # Cast keys to strings so that equal numbers of different types hash to the same bucket.
        return pmod(
            xxhash64(*(col(key).cast("string") for key in self.keys)), lit(n_buckets)
        )

    def _touched(self, df: DataFrame, n_buckets: int) -> set[int]:
        return {
            bucket
            for (bucket,) in df.select(self._bucket(n_buckets)).distinct().collect()
        }

    def _merge(self, layout: dict, buckets: Iterable[int]) -> DataFrame:
        paths_by_bucket = [
            [
                f"{self.store.root}/{folder}/{self.name}/bucket={bucket}"
                for folder in layout["parts"][bucket]
            ]
            for bucket in buckets
        ]
        reader = self.store.spark.read.schema(StructType.fromJson(layout["schema"]))
        snapshot_df = reader.parquet(
            *(path for bucket_paths in paths_by_bucket for path in bucket_paths[:1])
        )
        if delta_paths := [
            path for bucket_paths in paths_by_bucket for path in bucket_paths[1:]
        ]:
            deltas_df = reader.parquet(*delta_paths)
            version_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc("_version"))
            )
            latest_df = deltas_df.withColumn("_version", version_rank).filter(
                "_version = 1"
            )
            snapshot_df = latest_df.unionByName(
                snapshot_df.join(deltas_df, list(self.keys), "left_anti")
            )
        return snapshot_df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN, "_version")
