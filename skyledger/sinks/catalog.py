"""Typed tables in the Spark catalog, for deployments without a database server."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from skyledger import filesystem
from skyledger.operators.live_map import VIEW_NAME, latest_positions_sql
from skyledger.schemas import FLIGHT_EVENTS, TypedTable
from skyledger.sinks.merging import CompactingBatchFolder
from skyledger.sinks.versioned import SnapshotTable


class CatalogDatabase:
    """Parquet tables under ``location``, registered in the catalog database ``name``.

    Files are written first and then published with a single catalog statement, so appends and
    replacements are atomic for readers. The exception is compaction, if enabled: it takes two
    statements, and readers see duplicate rows in between.
    """

    stores_nul = True

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        if not (name.isascii() and name.isidentifier()):
            raise ValueError(f"not a database name: {name!r}")
        self.spark = spark
        self.name = name
        self.location = filesystem.qualify_path(spark, location)
        history_path = f"{self.location}/{FLIGHT_EVENTS.name}"
        self._history = CompactingBatchFolder(
            spark, history_path, FLIGHT_EVENTS.schema, on_merge=self._swap_batches
        )
        self._snapshots: dict[str, SnapshotTable] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_literal(self.location)}"
        )

    def ensure_history(self) -> None:
        """Create the history table if missing, registering any existing batches, and define the live-map view."""
        if self._create(
            FLIGHT_EVENTS, self._history.path, "PARTITIONED BY (batch STRING)"
        ):
            for labels in batched(self._history.batches(), 1000):
                self._show_batches(*labels)
        else:
            for (
                compacted_label,
                source_labels,
            ) in self._history.interrupted_merges().items():
                self._swap_batches(compacted_label, source_labels)
        view_sql = latest_positions_sql(self._table(FLIGHT_EVENTS))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{VIEW_NAME} AS {view_sql}")

    def ensure_snapshot(self, table: TypedTable) -> None:
        """Create a snapshot table if missing, pointing it at the latest stored version if there is one."""
        snapshot = self._snapshot(table)
        self._create(table, (snapshot.versions() or [f"{snapshot.path}/empty"])[-1])

    def append_history(self, df: DataFrame, label: str) -> None:
        self._history.append(df, label)
        if not self._history.is_merged(label):
            self._show_batches(label)

    def replace(self, table: TypedTable, df: DataFrame, label: str) -> None:
        snapshot = self._snapshot(table)
        snapshot.replace(df, label)
        self.spark.sql(
            f"ALTER TABLE {self._table(table)} SET LOCATION {_quote_sql_literal(snapshot.versions()[-1])}"
        )

    def read(
        self, table: TypedTable, without: str | None = None, only: str | None = None
    ) -> DataFrame:
        """Read a table. History batches can be included (``only``) or excluded (``without``) by label prefix."""
        df = self.spark.table(self._table(table))
        df = df.filter(df["batch"].startswith(only)) if only else df
        return (df.filter(~df["batch"].startswith(without)) if without else df).select(
            *table.schema.names
        )

    def _table(self, table: TypedTable) -> str:
        return f"{self.name}.{table.name}"

    def _snapshot(self, table: TypedTable) -> SnapshotTable:
        if table.name not in self._snapshots:
            self._snapshots[table.name] = SnapshotTable(
                self.spark, f"{self.location}/{table.name}", table.schema
            )
        return self._snapshots[table.name]

    def _create(
        self, table: TypedTable, location: str, partition_clause: str = ""
    ) -> bool:
        is_new = not self.spark.catalog.tableExists(self._table(table))
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in table.columns
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table(table)} ({columns_ddl}) "
            f"USING parquet {partition_clause} LOCATION {_quote_sql_literal(location)}"
        )
        return is_new

    def _show_batches(self, *labels: str) -> None:
        locations = {
            label: _quote_sql_literal(self._history.folder(label)) for label in labels
        }
        partitions = (
            f"PARTITION (batch = '{label}') LOCATION {location}"
            for label, location in locations.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self._table(FLIGHT_EVENTS)} ADD IF NOT EXISTS {' '.join(partitions)}"
        )

    def _swap_batches(self, compacted_label: str, source_labels: Sequence[str]) -> None:
        self._show_batches(compacted_label)
        partitions = ", ".join(
            f"PARTITION (batch = '{label}')" for label in source_labels
        )
        self.spark.sql(
            f"ALTER TABLE {self._table(FLIGHT_EVENTS)} DROP IF EXISTS {partitions}"
        )


def _quote_sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
