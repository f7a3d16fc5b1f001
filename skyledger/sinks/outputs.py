"""Output sinks for history and metrics: CSV folders and typed tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.figures import (
    METRIC_PARTITIONS,
    METRICS,
    Metric,
    compute_metric,
)
from skyledger.operators.limits import select_valid_rows, refused, with_rejection_reason
from skyledger.schemas import FLIGHT_EVENTS, LONG, REPORT_SCHEMA, TEXT, build_schema
from skyledger.sinks.catalog import CatalogDatabase
from skyledger.sinks.folders import CSV, list_committed_folders
from skyledger.sinks.jdbc import JdbcDatabase
from skyledger.sinks.merging import CompactingBatchFolder
from skyledger.sinks.versioned import SnapshotTable
from skyledger.workspace import cached

_REJECTION_SCHEMA = build_schema(column_name=TEXT, reason=TEXT)


class OutputSink(Protocol):
    """A sink for the consumer's output. Writes must be idempotent for a given batch ``label``."""

    reads_batch_once: bool

    def prepare(self, history: bool, figures: Sequence[Metric]) -> None: ...

    def append_history(self, reports: DataFrame, label: str) -> None: ...

    def replace_figure(self, metric: Metric, df: DataFrame, label: str) -> None: ...

    def read_history(self, only: str | None = None) -> DataFrame:
        """Read the stored history, optionally restricted to batches whose label starts with ``only``."""

    def read_reports(
        self, without: str | None = None, only: str | None = None
    ) -> DataFrame:
        """Read valid and rejected reports, including (``only``) or excluding (``without``) batches by label prefix."""

    def read_figure(self, metric: Metric) -> DataFrame: ...


class CsvSink:
    """Writes each output to its own CSV folder under ``folder``, without rejecting any rows."""

    reads_batch_once = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self.history = CompactingBatchFolder(
            spark, f"{folder}/{FLIGHT_EVENTS.name}", REPORT_SCHEMA, CSV
        )

    def prepare(self, history: bool, figures: Sequence[Metric]) -> None:
        """Do nothing; folders are created on first write."""

    def append_history(self, reports: DataFrame, label: str) -> None:
        self.history.append(reports, label)

    def replace_figure(self, metric: Metric, df: DataFrame, label: str) -> None:
        CSV.replace(df, f"{self._folder}/{metric.name}")

    def read_history(self, only: str | None = None) -> DataFrame:
        return self.history.read(only=only)

    def read_reports(
        self, without: str | None = None, only: str | None = None
    ) -> DataFrame:
        return self.history.read(without, only)

    def read_figure(self, metric: Metric) -> DataFrame:
        return CSV.read(
            self._spark,
            metric.schema,
            list_committed_folders(self._spark, f"{self._folder}/{metric.name}"),
        )


class TableSink:
    """Writes to typed database tables. Rows that violate table constraints are quarantined with a rejection reason."""

    reads_batch_once = False

    def __init__(
        self, database: CatalogDatabase | JdbcDatabase, quarantine_path: str
    ) -> None:
        self.database = database
        self._quarantine = quarantine_path
        rejected_schema = StructType(
            [*build_schema(id=LONG), *REPORT_SCHEMA, *_REJECTION_SCHEMA]
        )
        self._refused_reports = CompactingBatchFolder(
            database.spark, f"{quarantine_path}/{FLIGHT_EVENTS.name}", rejected_schema
        )
        self._refused_figures: dict[str, SnapshotTable] = {}

    def prepare(self, history: bool, figures: Sequence[Metric]) -> None:
        """Create any missing tables, preserving the data in existing ones."""
        if history:
            self.database.ensure_history()
        for metric in figures:
            self.database.ensure_snapshot(metric.table)

    def append_history(self, reports: DataFrame, label: str) -> None:
        validated_df = with_rejection_reason(
            reports, FLIGHT_EVENTS, self.database.stores_nul
        )
        if not refused(validated_df).isEmpty():
            self._refused_reports.append(refused(validated_df), label)
        audited_df = validated_df.withColumn("ingested_at", F.current_timestamp())
        self.database.append_history(
            select_valid_rows(audited_df, FLIGHT_EVENTS), label
        )

    def replace_figure(self, metric: Metric, df: DataFrame, label: str) -> None:
        with cached(
            with_rejection_reason(df, metric.table, self.database.stores_nul),
            eagerly=False,
        ) as validated_df:
            self._refused_rows_of(metric).replace(refused(validated_df), label)
            self.database.replace(
                metric.table, select_valid_rows(validated_df, metric.table), label
            )

    def read_history(self, only: str | None = None) -> DataFrame:
        return self.database.read(FLIGHT_EVENTS, only=only)

    def read_reports(
        self, without: str | None = None, only: str | None = None
    ) -> DataFrame:
        valid_df = self.database.read(FLIGHT_EVENTS, without, only)
        rejected_df = self._refused_reports.read(without, only)
        return valid_df.select(*REPORT_SCHEMA.names).union(
            rejected_df.select(*REPORT_SCHEMA.names)
        )

    def read_figure(self, metric: Metric) -> DataFrame:
        return self.database.read(metric.table)

    def read_refused_reports(self) -> DataFrame:
        return self._refused_reports.read()

    def read_refused_figure(self, metric: Metric) -> DataFrame:
        return self._refused_rows_of(metric).read()

    def _refused_rows_of(self, metric: Metric) -> SnapshotTable:
        if metric.name not in self._refused_figures:
            path = f"{self._quarantine}/{metric.name}"
            schema = StructType([*metric.schema, *_REJECTION_SCHEMA])
            self._refused_figures[metric.name] = SnapshotTable(
                self.database.spark, path, schema
            )
        return self._refused_figures[metric.name]


def backfill(
    history: DataFrame, sinks: Sequence[OutputSink], figures: Sequence[Metric] = METRICS
) -> None:
    """Recompute metrics from stored history. Each metric is fully materialized before any sink is overwritten."""
    for metric in figures:
        with cached(compute_metric(history, metric)) as metric_df:
            for sink in sinks:
                sink.prepare(history=False, figures=[metric])
                sink.replace_figure(
                    metric, metric_df.coalesce(METRIC_PARTITIONS), "backfill"
                )
