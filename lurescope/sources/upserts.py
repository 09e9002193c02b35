"""Parquet tables that support upserts, each committed atomically as a new version."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.cluster import collect_bounded, materialize, create_local_df
from lurescope.operators.relational import top_per_group
from lurescope.sources import store

MAX_DAYS_PER_LOAD = 100_000


def scan_folders(
    spark: SparkSession, folders: Collection[str], schema: str
) -> DataFrame:
    if not folders:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders)


@dataclass(frozen=True)
class _KeyedTable:
    spark: SparkSession
    root: str
    schema: str
    keys: Sequence[str]

    def _scan(self, folders: Collection[str]) -> DataFrame:
        return scan_folders(self.spark, folders, self.schema)

    def _overlay(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged = existing.join(updates, list(self.keys), "left_anti")
        return unchanged.unionByName(updates).select(existing.columns)


@dataclass(frozen=True)
class DayPartitionedTable(_KeyedTable):
    """A table partitioned by `day`. An upsert rewrites only the affected partitions.

    A given key must always have the same `day`.
    """

    def _day_folders(self) -> dict[date, str]:
        """Map each day to its partition folder in the latest complete version that contains it."""
        complete_versions = set(store.list_complete_versions(self.spark, self.root))
        return {
            date.fromisoformat(basename(folder).removeprefix("date=")): folder
            for folder in store.glob_paths(self.spark, f"{self.root}/*/date=*")
            if dirname(folder) in complete_versions
        }

    def days(self) -> list[date]:
        return sorted(self._day_folders())

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for `days`."""
        folders = self._day_folders()
        return self._scan(
            [path for day, path in folders.items() if days is None or day in days]
        )

    def upsert(self, df: DataFrame) -> None:
        df = materialize(df)
        days = collect_bounded(
            df.select("day").distinct(), MAX_DAYS_PER_LOAD, "days in one load"
        )
        existing = self.read(set(days["day"].to_pylist()))
        merged = self._overlay(existing, df)
        with store.new_version(self.spark, self.root) as folder:
            # Rebalance to avoid small files while still splitting days too large for one task.
            rebalanced = merged.withColumn("date", F.col("day")).hint(
                "rebalance", "date"
            )
            rebalanced.write.partitionBy("date").parquet(folder)


@dataclass(frozen=True)
class ChangeLogTable(_KeyedTable):
    """A merge-on-read table for scattered upserts that would otherwise rewrite every file.

    An upsert writes only a delta, and reads merge the deltas into the base version. Once
    `max_changes` deltas have accumulated, the next upsert compacts them into a new base version.
    """

    max_changes: int = 20

    def note(self) -> dict:
        """Return the metadata of the last committed upsert, or an empty dict if there is none."""
        latest = store.find_latest_version(self.spark, self.root)
        return (
            {
                **store.read_version_metadata(self.spark, latest),
                "version": basename(latest),
            }
            if latest
            else {}
        )

    def _live_versions(self) -> list[str]:
        metadata = self.note()
        return [*metadata["builds_on"], metadata["version"]] if metadata else []

    def read(self) -> DataFrame:
        folders = [f"{self.root}/{version}" for version in self._live_versions()]
        if len(folders) < 2:
            return self._scan(folders)
        changes = self._scan(folders[1:]).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        latest_changes = top_per_group(
            changes, self.keys, [F.desc("_file")], 1, "_rank"
        )
        return self._overlay(
            self._scan(folders[:1]), latest_changes.drop("_file", "_rank")
        )

    def upsert(self, df: DataFrame, **metadata: object) -> None:
        """Insert or replace rows. Keys must be unique within `df`."""
        parent_versions = self._live_versions()
        if len(parent_versions) > self.max_changes:
            df = self._overlay(self.read(), materialize(df))
            parent_versions = []
        with store.new_version(
            self.spark, self.root, builds_on=parent_versions, **metadata
        ) as folder:
            df.write.parquet(folder)
