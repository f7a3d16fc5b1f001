"""Windowed dashboard metrics for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.functions.clock import (
    MINUTE,
    to_interval_string,
    window_end,
    window_start,
)
from skyledger.functions.reports import airline, all_not_null
from skyledger.operators.measures import (
    Measure,
    max_measure,
    merge_agg_exprs,
    row_agg_exprs,
    total,
)

_MEASURE_TYPES = {"avg_speed_kmh": schemas.DOUBLE, "max_altitude_ft": schemas.INT}
_STACKED_KEY = ("figure", "window_start", "window_end", "dimension")
_REPORT_COUNT_LABEL = "all_reports"


@dataclass(frozen=True)
class Metric:
    """A count of messages (not distinct flights), grouped by event-time window and one dimension.

    ``fields`` lists the report fields required in addition to the event time.
    """

    table: schemas.TypedTable
    window: timedelta
    dimension: str
    count: str
    fields: tuple[str, ...]
    null_is_a_group: bool = True

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def has_measures(self) -> bool:
        return set(_MEASURE_TYPES) <= set(self.table.columns.names)

    @property
    def schema(self) -> StructType:
        """The schema of the computed metric, before casting to the target table's narrower types."""
        column_types = {
            self.dimension: schemas.TEXT,
            self.count: schemas.LONG,
            **(_MEASURE_TYPES if self.has_measures else {}),
        }
        return schemas.build_schema(
            window_start=schemas.TIME, window_end=schemas.TIME, **column_types
        )


LIVE_COUNTS = Metric(
    schemas.LIVE_COUNTS, MINUTE, "status", "flight_count", fields=("status",)
)
AIRLINE_PERF = Metric(
    schemas.AIRLINE_PERF,
    2 * MINUTE,
    "airline",
    "updates",
    fields=("flight_id", "speed_kmh", "altitude_ft"),
)
AIRPORT_TRAFFIC = Metric(
    schemas.AIRPORT_TRAFFIC,
    MINUTE,
    "origin",
    "departures",
    fields=("origin",),
    null_is_a_group=False,
)
METRICS = (LIVE_COUNTS, AIRLINE_PERF, AIRPORT_TRAFFIC)

# Metric size grows with time rather than traffic, so more partitions would only add small files to each batch.
METRIC_PARTITIONS = 64


def compute_metric(
    reports: DataFrame, metric: Metric, slide: timedelta | None = None
) -> DataFrame:
    """Compute one metric with its table's columns, using tumbling windows or, given ``slide``, sliding windows."""
    durations = (
        to_interval_string(metric.window),
        to_interval_string(slide or metric.window),
    )
    grouped = reports.filter(_metric_filter(metric)).groupBy(
        F.window("event_time", *durations), _dimension(metric)
    )
    measures = _measure_aggregates() if metric.has_measures else []
    return (
        grouped.agg(F.count("*").alias(metric.count), *measures)
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .select(*metric.table.columns.names)
    )


def compute_stacked_metrics(
    reports: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Compute several metrics in a single scan and aggregation. The ``figure`` column holds the metric name."""
    return finalize_metrics(compute_stacked_totals(reports, metrics))


def compute_stacked_totals(
    reports: DataFrame, metrics: Sequence[Metric] = METRICS, with_size: bool = False
) -> DataFrame:
    """Compute stacked metrics as partial aggregates: unlike a rounded mean, sums and counts can be merged later.

    ``with_size`` adds an extra row that counts all reports, including those with a null event time.
    Read it with ``get_report_count``.
    """
    measure_columns = ("speed_kmh", "altitude_ft")

    def build_metric_struct(metric: Metric) -> Column:
        return F.struct(
            _metric_filter(metric).alias("counts"),
            F.lit(metric.name).alias("figure"),
            window_start("event_time", metric.window).alias("window_start"),
            window_end("event_time", metric.window).alias("window_end"),
            _dimension(metric).alias("dimension"),
            *(
                (F.col(name) if metric.has_measures else F.lit(None).cast("int")).alias(
                    name
                )
                for name in measure_columns
            ),
        )

    metric_structs = [build_metric_struct(metric) for metric in metrics]
    if with_size:
        nulls = (
            F.lit(None).alias(name) for name in (*_STACKED_KEY[1:], *measure_columns)
        )
        metric_structs.append(
            F.struct(
                F.lit(True).alias("counts"),
                F.lit(_REPORT_COUNT_LABEL).alias("figure"),
                *nulls,
            )
        )
    return (
        reports.select(F.inline(F.array(*metric_structs)))
        .filter("counts")
        .groupBy(*_STACKED_KEY)
        .agg(F.count("*").alias("messages"), *row_agg_exprs(_partial_aggregates()))
    )


def merge_stacked_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    grouped = stored.unionByName(new).groupBy(*_STACKED_KEY)
    return grouped.agg(
        F.sum("messages").alias("messages"), *merge_agg_exprs(_partial_aggregates())
    )


def finalize_metrics(totals: DataFrame) -> DataFrame:
    """Convert the partial aggregates from ``compute_stacked_totals`` to final metric values."""
    return totals.select(
        *_STACKED_KEY,
        "messages",
        _mean_speed().alias("avg_speed_kmh"),
        "max_altitude_ft",
    )


def unstack(stacked: DataFrame, metric: Metric) -> DataFrame:
    """Extract one metric from the output of ``compute_stacked_metrics``, with its table's columns."""
    metric_df = stacked.filter(F.col("figure") == metric.name)
    renamed = metric_df.withColumnsRenamed(
        {"dimension": metric.dimension, "messages": metric.count}
    )
    return renamed.select(*metric.table.columns.names)


def get_report_count(stacked: DataFrame) -> int:
    """Return the input report count from totals computed with ``with_size=True``."""
    return sum(
        messages
        for (messages,) in stacked.filter(F.col("figure") == _REPORT_COUNT_LABEL)
        .select("messages")
        .collect()
    )


def restack(
    get_metric_df: Callable[[Metric], DataFrame], metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Union the per-metric DataFrames back into the stacked format, using the shared column names."""
    metric_dfs = (
        get_metric_df(metric)
        .withColumnsRenamed({metric.dimension: "dimension", metric.count: "messages"})
        .select(F.lit(metric.name).alias("figure"), "*")
        for metric in metrics
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )


def required_fields(metrics: Sequence[Metric]) -> list[str]:
    return [name for metric in metrics for name in metric.fields]


def airline_totals(reports: DataFrame) -> DataFrame:
    """Compute partial aggregates per window and airline: unlike a rounded mean, these can be merged later."""
    return (
        reports.filter(all_not_null("event_time"))
        .groupBy(
            window_start("event_time", AIRLINE_PERF.window).alias("window_start"),
            airline(),
        )
        .agg(F.count("*").alias("updates"), *row_agg_exprs(_partial_aggregates()))
    )


def add_airline_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge the ``stored`` and ``new`` partial aggregates by window and airline."""
    grouped = stored.unionByName(new).groupBy("window_start", "airline")
    return grouped.agg(
        F.sum("updates").alias("updates"), *merge_agg_exprs(_partial_aggregates())
    )


def airline_perf_from_totals(totals: DataFrame) -> DataFrame:
    derived_columns = {
        "window_end": window_end("window_start", AIRLINE_PERF.window),
        "avg_speed_kmh": _mean_speed(),
    }
    return totals.withColumns(derived_columns).select(*AIRLINE_PERF.table.columns.names)


def _partial_aggregates() -> dict[str, Measure]:
    speed_count = total(all_not_null("speed_kmh").cast("int"))
    return {
        "speed_total": total("speed_kmh"),
        "speed_count": speed_count,
        "max_altitude_ft": max_measure("altitude_ft"),
    }


def _mean_speed() -> Column:
    return F.round(F.try_divide("speed_total", "speed_count"), 1)


def _dimension(metric: Metric) -> Column:
    return airline() if metric.dimension == "airline" else F.col(metric.dimension)


def _metric_filter(metric: Metric) -> Column:
    return all_not_null("event_time") & (
        F.lit(metric.null_is_a_group) | _dimension(metric).isNotNull()
    )


def _measure_aggregates() -> list[Column]:
    return [
        F.round(F.avg("speed_kmh"), 1).alias("avg_speed_kmh"),
        F.max("altitude_ft").alias("max_altitude_ft"),
    ]
