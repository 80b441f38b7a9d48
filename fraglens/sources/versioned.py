"""Versioned Parquet tables that are never updated in place.

Each change is written to its own `version=<n>` folder and becomes visible once Spark commits it. A crash
therefore leaves the previous state intact, and rewriting the same version is idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from fraglens.sources.sinks import write_result
from fraglens.sources.storage import list_child_names, is_committed

VERSION_PREFIX = "version="
SNAPSHOT_INTERVAL = 16
BUCKET = "bucket"


@dataclass(frozen=True)
class SnapshotTable:
    """A table that stores each version as a full snapshot."""

    spark: SparkSession
    path: str
    schema: StructType

    def latest_version(self) -> int | None:
        return next(
            (
                version
                for version in self._versions()
                if is_committed(self.spark, self._folder(version))
            ),
            None,
        )

    def write(self, rows: DataFrame, version: int) -> None:
        write_result(rows.select(*self.schema.names), self._folder(version), "parquet")

    def read(self) -> DataFrame:
        return self.read_version(self.latest_version())

    def read_version(self, version: int | None) -> DataFrame:
        """Return the rows written in `version`, or an empty DataFrame if `version` is None."""
        return self._scan([] if version is None else [version]).select(
            *self.schema.names
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version}"

    def _versions(self) -> list[int]:
        """List all versions, including uncommitted ones, in descending order."""
        names = [
            name
            for name in list_child_names(self.spark, self.path)
            if name.startswith(VERSION_PREFIX)
        ]
        return sorted(
            (int(name.removeprefix(VERSION_PREFIX)) for name in names), reverse=True
        )

    def _scan(self, versions: list[int]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("version", "long")
        )
        if versions:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self._folder, versions))


@dataclass(frozen=True)
class UpsertTable(SnapshotTable):
    """A merge-on-read table: each version stores only changed rows, and reads return the latest row per key.

    Every `SNAPSHOT_INTERVAL`th version is a full snapshot, so a read never merges more versions than that. With
    `n_buckets`, versions are hash-partitioned on the first key, and key lookups scan only the matching buckets.
    """

    keys: tuple[str, ...]
    n_buckets: int = 0

    def write(self, rows: DataFrame, version: int) -> None:
        """Upsert `rows`, replacing existing rows with the same keys."""
        rows = rows.select(*self.schema.names)
        if version and version % SNAPSHOT_INTERVAL == 0:
            changes = rows.withColumn("version", lit(version))
            rows = self._newest(
                self._scan(self._needed_versions(version))
                .select(*changes.columns)
                .union(changes)
            )
        if self.n_buckets:
            rows = rows.select("*", self._bucket()).hint("rebalance", BUCKET)
        write_result(
            rows,
            self._folder(version),
            "parquet",
            by=[BUCKET] if self.n_buckets else [],
        )

    def read(
        self, matching: DataFrame | None = None, before: float = float("inf")
    ) -> DataFrame:
        """Read the table state prior to version `before`, or the current state by default.

        If `matching`, a DataFrame of the leading key columns, is given, return only the rows with those keys.
        """
        versions = self._needed_versions(before)
        rows = self._scan(versions)
        if matching is not None:
            if self.n_buckets and BUCKET in rows.columns:
                buckets = matching.select(self._bucket()).distinct().collect()
                rows = rows.filter(col(BUCKET).isin([bucket for (bucket,) in buckets]))
            rows = rows.join(matching, matching.columns, "left_semi")
        return (
            self._newest(rows) if len(versions) > 1 else rows.select(*self.schema.names)
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(self.n_buckets)).alias(BUCKET)

    def _needed_versions(self, before: float) -> list[int]:
        versions_to_merge = []
        for version in self._versions():
            if version < before and is_committed(self.spark, self._folder(version)):
                versions_to_merge.append(version)
                if version % SNAPSHOT_INTERVAL == 0:
                    break
        return versions_to_merge

    def _newest(self, rows: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("version"))
        )
        return (
            rows.withColumn("age", version_rank)
            .filter(col("age") == 1)
            .select(*self.schema.names)
        )


def read_current(spark: SparkSession, path: str, *keys: str) -> DataFrame:
    """Read the current state of a versioned table, even while a job is writing it. Upsert tables require `keys`."""
    latest_version = SnapshotTable(spark, path, StructType()).latest_version()
    if latest_version is None:
        raise FileNotFoundError(f"{path} has no finished version yet")
    schema = spark.read.parquet(f"{path}/{VERSION_PREFIX}{latest_version}").schema
    return (
        UpsertTable(spark, path, schema, keys)
        if keys
        else SnapshotTable(spark, path, schema)
    ).read()
