"""Streaming consumer that writes report history and windowed metrics from a single message stream."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.figures import (
    METRIC_PARTITIONS,
    METRICS,
    Metric,
    merge_stacked_totals,
    required_fields,
    finalize_metrics,
    get_report_count,
    compute_stacked_totals,
    unstack,
)
from skyledger.operators.wire import decode_reports
from skyledger.schemas import FLIGHT_EVENTS, REPORT_COLUMNS
from skyledger.sinks.catalog import CatalogDatabase
from skyledger.sinks.jdbc import JdbcDatabase
from skyledger.sinks.outputs import CsvSink, OutputSink, TableSink
from skyledger.sinks.versioned import SnapshotTable
from skyledger.sources.feeds import stream_kafka, stream_landed_messages
from skyledger.streaming.runner import Runner, get_small_state_conf, await_queries
from skyledger.workspace import cached, validate_shared_path

SINKS = ("csv", "postgres", "both")
_BASELINE = "rebuilt_totals"

# The environment variables that configure a deployment, with their defaults.
ENV_DEFAULTS = {
    "KAFKA_BROKER": "localhost:9092",
    "KAFKA_TOPIC": "air-traffic-raw",
    "OUTPUT_DIR": "./output",
    "CHECKPOINT_DIR": "./checkpoints",
    "SINK": "csv",
    "TRIGGER_INTERVAL": "10 seconds",
    "PG_HOST": "localhost",
    "PG_PORT": "5432",
    "PG_DB": "air_traffic",
    "PG_USER": "postgres",
    "PG_PASSWORD": "",
}
_POSTGRES_URL = "jdbc:postgresql://{PG_HOST}:{PG_PORT}/{PG_DB}"


@dataclass(frozen=True)
class ConsumerSettings:
    """Source and sink configuration for the consumer.

    The consumer reads landed records from ``messages_path`` if set, and the Kafka ``topic`` otherwise.
    ``database`` is either a JDBC URL or the name of a database in the Spark catalog. Without a
    ``trigger_interval``, the consumer processes all available data and stops.
    """

    output_dir: str
    checkpoint_dir: str
    messages_path: str | None = None
    brokers: str = ENV_DEFAULTS["KAFKA_BROKER"]
    topic: str = ENV_DEFAULTS["KAFKA_TOPIC"]
    sink: str = ENV_DEFAULTS["SINK"]
    database: str = _POSTGRES_URL.format_map(ENV_DEFAULTS)
    user: str = ENV_DEFAULTS["PG_USER"]
    password: str = field(default=ENV_DEFAULTS["PG_PASSWORD"], repr=False)
    trigger_interval: str | None = ENV_DEFAULTS["TRIGGER_INTERVAL"]

    def __post_init__(self) -> None:
        if self.sink.lower() not in SINKS:
            raise ValueError(
                f"unknown sink {self.sink!r}; choose from {', '.join(SINKS)}"
            )

    @property
    def runner(self) -> Runner:
        return Runner(self.checkpoint_dir, self.trigger_interval)

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str], **overrides: str | None
    ) -> ConsumerSettings:
        """Build settings from ``environment``, with ``overrides`` taking precedence."""
        env = {**ENV_DEFAULTS, **environment}
        env_settings = {
            "output_dir": env["OUTPUT_DIR"],
            "checkpoint_dir": env["CHECKPOINT_DIR"],
            "brokers": env["KAFKA_BROKER"],
            "topic": env["KAFKA_TOPIC"],
            "sink": env["SINK"],
            "database": _POSTGRES_URL.format_map(env),
            "user": env["PG_USER"],
            "password": env["PG_PASSWORD"],
            "trigger_interval": env["TRIGGER_INTERVAL"],
        }
        return cls(**{**env_settings, **overrides})


def run_consumer(
    spark: SparkSession,
    settings: ConsumerSettings,
    write_history: bool = True,
    figures: Sequence[Metric] = METRICS,
) -> list[OutputSink]:
    """Run the consumer until it terminates and return its sinks, CSV first."""
    if settings.messages_path:
        messages = stream_landed_messages(spark, settings.messages_path)
    else:
        messages = stream_kafka(spark, settings.brokers, settings.topic)
    sinks = open_sinks(spark, settings)
    consume(messages, sinks, settings.runner, write_history, figures)
    return sinks


def open_sinks(spark: SparkSession, settings: ConsumerSettings) -> list[OutputSink]:
    validate_shared_path(spark, settings.output_dir)
    sink_type, sinks = settings.sink.lower(), []
    if sink_type != "postgres":
        sinks.append(CsvSink(spark, settings.output_dir))
    if sink_type != "csv":
        if settings.database.startswith("jdbc:"):
            database = JdbcDatabase(
                spark,
                settings.database,
                {"user": settings.user, "password": settings.password},
            )
        else:
            database = CatalogDatabase(
                spark, settings.database, f"{settings.output_dir}/tables"
            )
        sinks.append(TableSink(database, f"{settings.output_dir}/quarantine"))
    return sinks


def consume(
    messages: DataFrame,
    sinks: Sequence[OutputSink],
    runner: Runner,
    write_history: bool = True,
    figures: Sequence[Metric] = METRICS,
) -> None:
    """Stream the selected outputs to every sink. If any query fails, stop them all and raise its error."""
    for sink in sinks:
        sink.prepare(write_history, figures)
    queries = []
    try:
        if write_history:
            queries.append(start_history_stream(messages, sinks, runner))
        if figures:
            queries.append(start_aggregates_stream(messages, sinks, runner, figures))
        await_queries(*queries)
    finally:
        for query in queries:
            query.stop()


def start_history_stream(
    messages: DataFrame, sinks: Sequence[OutputSink], runner: Runner
) -> StreamingQuery:
    """Start a query that appends every decoded report to each sink in turn."""
    is_single_pass = len(sinks) == 1 and sinks[0].reads_batch_once

    def append_batch(reports: DataFrame, label: str) -> None:
        # This query is stateless, so the cache can be populated lazily by the first sink that reads the batch.
        with nullcontext() if is_single_pass else cached(reports, eagerly=False):
            for sink in sinks:
                sink.append_history(reports, label)

    reports = decode_reports(messages).select(
        F.col("message_id").alias("id"), *REPORT_COLUMNS
    )
    return runner.for_each_batch(FLIGHT_EVENTS.name, reports, append_batch)


def start_aggregates_stream(
    messages: DataFrame,
    sinks: Sequence[OutputSink],
    runner: Runner,
    figures: Sequence[Metric] = METRICS,
) -> StreamingQuery:
    """Start a query that overwrites each metric after every batch. Windows never expire, so all late data counts.

    The metrics share one query, so messages are read and parsed once and all metrics reflect the same
    messages after each batch. Any historical baseline from ``rebuild_aggregates`` is merged in.
    """
    spark = messages.sparkSession
    totals = compute_stacked_totals(
        decode_reports(messages, required_fields(figures)), figures
    )
    baseline = SnapshotTable(
        spark, f"{runner.checkpoint_dir}/{_BASELINE}", totals.schema
    )

    def overwrite_metrics(running_totals: DataFrame, label: str) -> None:
        if baseline.versions():
            running_totals = merge_stacked_totals(running_totals, baseline.read())
        with cached(finalize_metrics(running_totals)) as stacked_df:
            for sink in sinks:
                for metric in figures:
                    sink.replace_figure(metric, unstack(stacked_df, metric), label)

    query_name = "-".join(sorted(metric.name for metric in figures))
    return runner.for_each_batch(
        query_name,
        totals,
        overwrite_metrics,
        "complete",
        settings=get_small_state_conf(spark),
    )


def rebuild_aggregates(spark: SparkSession, settings: ConsumerSettings) -> int:
    """Rebuild the metrics from stored history while the consumer is stopped, so it can resume from them.

    The consumer's state covers the batches written under its current checkpoints. Totals for all other
    batches are stored as a baseline alongside those checkpoints, so reruns never double-count a
    report. Each batch is read once. Returns the number of reports in the baseline.
    """
    sinks = open_sinks(spark, settings)
    for sink in sinks:
        sink.prepare(history=True, figures=METRICS)
    current_run_prefix = settings.runner.label_prefix(spark, FLIGHT_EVENTS.name)
    baseline_totals = compute_stacked_totals(
        sinks[0].read_reports(without=current_run_prefix), with_size=True
    )
    baseline = SnapshotTable(
        spark, f"{settings.checkpoint_dir}/{_BASELINE}", baseline_totals.schema
    )
    baseline.replace(baseline_totals, "rebuilt")
    totals = baseline.read()
    if current_run_prefix:
        totals = merge_stacked_totals(
            totals,
            compute_stacked_totals(sinks[0].read_reports(only=current_run_prefix)),
        )
    with cached(finalize_metrics(totals), eagerly=False) as stacked_df:
        # This materializes the cache, so all metrics are computed before any sink is overwritten.
        baseline_report_count = get_report_count(stacked_df)
        for sink in sinks:
            for metric in METRICS:
                sink.replace_figure(
                    metric,
                    unstack(stacked_df, metric).coalesce(METRIC_PARTITIONS),
                    "rebuilt",
                )
    return baseline_report_count
