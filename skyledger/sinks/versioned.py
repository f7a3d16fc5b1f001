"""Versioned Parquet tables, where every update writes a new version alongside the existing ones.

A version becomes visible only once its write is committed, so a failed write leaves the table
unchanged and a job can safely read the table that it is rewriting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from skyledger import filesystem
from skyledger.sinks.folders import PARQUET, validate_label, list_committed_folders


def _parse_version(version_path: str) -> tuple[int, str]:
    number, _, label = version_path.rpartition("/v")[2].partition("-")
    return int(number), label


class _VersionStore:
    """Manages a table's version directories, each named with a version number and a label."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        self.schema = schema
        self._written: list[filesystem.OwnedDirectory] = []

    def versions(self) -> list[str]:
        """Return the paths of the committed versions, oldest first."""
        return list_committed_folders(self.spark, f"{self.path}/v*")

    def has_applied(self, label: str) -> bool:
        return any(_parse_version(folder)[1] == label for folder in self.versions())

    def _add_version(self, writer: DataFrameWriter, label: str) -> None:
        existing_folders = filesystem.glob(self.spark, f"{self.path}/v*")
        next_version = (
            max((_parse_version(folder)[0] for folder in existing_folders), default=0)
            + 1
        )
        folder = filesystem.OwnedDirectory(
            self.spark, f"{self.path}/v{next_version:012d}-{validate_label(label)}"
        )
        self._written.append(folder)
        writer.mode("append").save(folder.path)

    def _remove_own_versions(self, in_use: Iterable[str]) -> None:
        """Delete superseded versions written by this instance. Versions from earlier runs are retained."""
        in_use = set(in_use)
        for folder in [folder for folder in self._written if folder.path not in in_use]:
            folder.remove()
            self._written.remove(folder)


class SnapshotTable(_VersionStore):
    """A table that is fully replaced on each write. The previous version is retained for active readers."""

    def replace(self, df: DataFrame, label: str) -> None:
        self._add_version(PARQUET.writer(df.select(*self.schema.names)), label)
        self._remove_own_versions(in_use=self.versions()[-2:])

    def read(self) -> DataFrame:
        return PARQUET.read(self.spark, self.schema, self.versions()[-1:])


class MergeOnReadTable(_VersionStore):
    """A table that appends changes as layers, so write cost scales with the changes rather than the table size.

    ``resolve`` merges any subset of the table's rows into their current state and is applied on read.
    Every ``fan_in`` layers at one level are compacted into a single layer at the next, which keeps
    the layer count low and rewrites each row only once per level.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        resolve: Callable[[DataFrame], DataFrame],
        fan_in: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self._resolve, self._fan_in = resolve, fan_in

    def has_applied(self, label: str) -> bool:
        return any(
            _parse_version(folder)[1].partition(".")[2] == label
            for folder in self.versions()
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching a row in ``keys``."""
        df = PARQUET.read(self.spark, self.schema, list(self._layers()))
        return self._resolve(
            df if keys is None else df.join(keys.distinct(), keys.columns, "left_semi")
        )

    def add(self, changes: DataFrame, label: str) -> None:
        """Append ``changes`` unless ``label`` was recently applied. A stream can only replay recent batches."""
        if self.has_applied(label):
            return
        layers, target_level = self._layers(), 0
        while list(layers.values()).count(target_level) >= self._fan_in - 1:
            target_level += 1
        if target_level:
            to_compact = [
                folder for folder, level in layers.items() if level < target_level
            ]
            changes = self._resolve(
                PARQUET.read(self.spark, self.schema, to_compact).unionByName(changes)
            )
        self._add_version(
            PARQUET.writer(changes.select(*self.schema.names)),
            f"{target_level}.{label}",
        )
        self._remove_own_versions([*layers, *self._layers()])

    def _layers(self) -> dict[str, int]:
        """Return the compaction level of each version that has not been compacted into a later one."""
        layers: dict[str, int] = {}
        for folder in self.versions():
            new_level = int(_parse_version(folder)[1].partition(".")[0])
            layers = {
                path: level for path, level in layers.items() if level >= new_level
            } | {folder: new_level}
        return layers


class CopyOnWriteTable(_VersionStore):
    """A table that applies changes by rewriting only the affected partitions.

    ``part`` is an integer partition expression, such as a day index or a hash bucket of the key.
    With ``keep_versions``, every applied label is retained permanently. Otherwise only recent labels
    are, which is sufficient because a stream can only replay recent batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part: Column,
        keep_versions: bool = False,
    ) -> None:
        super().__init__(spark, path, schema)
        self._part = part
        self._keep_versions = keep_versions

    def read(self) -> DataFrame:
        return PARQUET.read(
            self.spark, self.schema, list(self._current_parts().values())
        )

    def _read_parts_of(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions that the rows of ``df`` belong to."""
        paths = self._current_parts()
        affected_parts = (
            df.filter(self._part.isin(*paths)).select(self._part).distinct().collect()
            if paths
            else []
        )
        return PARQUET.read(
            self.spark, self.schema, [paths[part] for (part,) in affected_parts]
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str,
    ) -> None:
        """Rewrite affected partitions with ``merge_fn(existing, changes)``, unless ``label`` was already applied."""
        if self.has_applied(label):
            return
        in_use = [
            folder.rpartition("/")[0] for folder in self._current_parts().values()
        ]
        merged = merge_fn(self._read_parts_of(changes), changes).select(
            *self.schema.names, self._part.alias("part")
        )
        self._add_version(
            PARQUET.writer(merged.hint("rebalance", "part")).partitionBy("part"), label
        )
        if not self._keep_versions:
            self._remove_own_versions(in_use + self.versions()[-1:])

    def _current_parts(self) -> dict[int, str]:
        versions = set(self.versions())
        split_paths = (
            folder.rpartition("/part=")
            for folder in filesystem.glob(self.spark, f"{self.path}/v*/part=*")
        )
        return {
            int(part): f"{version}/part={part}"
            for version, _, part in split_paths
            if version in versions
        }
