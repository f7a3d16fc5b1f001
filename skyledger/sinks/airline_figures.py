"""Persisted airline aggregates, updated incrementally from new loads of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import DAY, window_index
from skyledger.operators.figures import (
    add_airline_totals,
    airline_perf_from_totals,
    airline_totals,
)
from skyledger.schemas import INT, LONG, TEXT, TIME, build_schema
from skyledger.sinks.versioned import CopyOnWriteTable
from skyledger.workspace import stage

_TOTALS_SCHEMA = build_schema(
    window_start=TIME,
    airline=TEXT,
    updates=LONG,
    speed_total=LONG,
    speed_count=LONG,
    max_altitude_ft=INT,
)


class AirlineAggregates:
    """Stores sums and counts rather than averages, so late-arriving reports update their windows exactly."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = CopyOnWriteTable(
            spark,
            path,
            _TOTALS_SCHEMA,
            part=window_index("window_start", DAY),
            keep_versions=True,
        )

    def merge(self, reports: DataFrame, load_label: str) -> None:
        """Merge ``reports``, rewriting only the affected daily partitions. Skip loads that were already applied."""
        if not self._table.has_applied(load_label):
            self._table.merge(
                stage(airline_totals(reports), "airline-totals"),
                add_airline_totals,
                load_label,
            )

    def read(self) -> DataFrame:
        return airline_perf_from_totals(self._table.read())
