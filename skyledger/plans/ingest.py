"""Jobs that run the consumer over the stored messages and read its outputs back."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.figures import (
    AIRLINE_PERF,
    AIRPORT_TRAFFIC,
    METRICS,
    LIVE_COUNTS,
    Metric,
    restack,
)
from skyledger.operators.reconcile import reconcile_histories
from skyledger.plans import sql_parts as sql
from skyledger.plans.feeds import MERGE_FEEDS_SQL
from skyledger.plans.quality import REJECTED_REPORTS_SQL
from skyledger.plans.routes import ROUTE_REPORTS_SQL
from skyledger.schemas import FLIGHT_EVENTS
from skyledger.sinks.outputs import OutputSink
from skyledger.sinks.topics import FolderTopic
from skyledger.sources.tables import read_table, stream_table, table_path
from skyledger.streaming.consumer import (
    ConsumerSettings,
    open_sinks,
    rebuild_aggregates,
    run_consumer,
)
from skyledger.streaming.producers import start_live_feed, start_route_feed
from skyledger.streaming.runner import await_queries
from skyledger.workspace import make_unique_path


def consumer_all_outputs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all consumer outputs to CSV and return the union of the three metrics plus the history row count."""
    (csv_sink,) = _run_consumer_job(
        spark, data_dir, work_dir, "csv", history=True, figures=METRICS
    )
    return _summarise_outputs(csv_sink)


CONSUMER_ALL_OUTPUTS_SQL = f"""
    SELECT figure AS output_name, * EXCLUDE (figure, reason) FROM {sql.VALIDATED_AGGREGATES}
    UNION ALL SELECT 'flight_events', NULL, NULL, NULL, count(*), NULL, NULL FROM report_messages
"""


def stream_history_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append every report in the message stream to a lossless CSV history."""
    (csv_sink,) = _run_consumer_job(spark, data_dir, work_dir, "csv", history=True)
    return csv_sink.read_history()


STREAM_HISTORY_CSV_SQL = f"SELECT {sql.REPORT} FROM {sql.DECODED_REPORTS}"


def stream_live_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain per-minute message counts by flight status in the CSV sink."""
    (csv_sink,) = _run_consumer_job(
        spark, data_dir, work_dir, "csv", figures=[LIVE_COUNTS]
    )
    return csv_sink.read_figure(LIVE_COUNTS)


STREAM_LIVE_COUNTS_SQL = sql.live_counts(sql.DECODED_REPORTS)


def stream_airline_perf(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain message count, mean speed and maximum altitude per airline and two-minute window in the CSV sink."""
    (csv_sink,) = _run_consumer_job(
        spark, data_dir, work_dir, "csv", figures=[AIRLINE_PERF]
    )
    return csv_sink.read_figure(AIRLINE_PERF)


STREAM_AIRLINE_PERF_SQL = sql.airline_perf(sql.DECODED_REPORTS)


def stream_airport_traffic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain per-minute message counts by origin airport in the CSV sink."""
    (csv_sink,) = _run_consumer_job(
        spark, data_dir, work_dir, "csv", figures=[AIRPORT_TRAFFIC]
    )
    return csv_sink.read_figure(AIRPORT_TRAFFIC)


STREAM_AIRPORT_TRAFFIC_SQL = sql.airport_traffic(sql.DECODED_REPORTS)


def stream_history_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the stream's reports to the typed history table, quarantining those that its types refuse."""
    (table_sink,) = _run_consumer_job(
        spark, data_dir, work_dir, "postgres", history=True
    )
    return table_sink.read_history()


# Rows accepted by the history table, excluding the ingestion timestamp.
ACCEPTED_REPORTS_SQL = f"""
    SELECT * REPLACE (
        CAST(CAST(latitude AS VARCHAR) AS DECIMAL(8, 4)) AS latitude,
        CAST(CAST(longitude AS VARCHAR) AS DECIMAL(8, 4)) AS longitude
    )
    FROM (SELECT message_id AS id, {sql.REPORT} FROM {sql.DECODED_REPORTS})
    WHERE id NOT IN (SELECT message_id FROM ({REJECTED_REPORTS_SQL}))
"""


def stream_aggregate_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the three metrics in typed, keyed tables, fully overwriting each after every micro-batch."""
    (table_sink,) = _run_consumer_job(
        spark, data_dir, work_dir, "postgres", figures=METRICS
    )
    return restack(table_sink.read_figure).withColumnRenamed("figure", "table_name")


STREAM_AGGREGATE_TABLES_SQL = f"""
    SELECT figure AS table_name, window_start, window_end, dimension, CAST(messages AS INT) AS messages,
           CAST(avg_speed_kmh AS DECIMAL(6, 1)) AS avg_speed_kmh, max_altitude_ft
    FROM {sql.VALIDATED_AGGREGATES} WHERE reason IS NULL
"""


def stream_both_sinks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each micro-batch to the CSV history and then to the typed table, and reconcile the two per flight."""
    csv_sink, table_sink = _run_consumer_job(
        spark, data_dir, work_dir, "both", history=True
    )
    return reconcile_histories(csv_sink.read_history(), table_sink.read_history())


STREAM_BOTH_SINKS_SQL = f"""
    SELECT flight_id, count(*) AS csv_rows, count(id) AS table_rows, max(event_time) AS csv_last_time,
           max(event_time) FILTER (id IS NOT NULL) AS table_last_time
    FROM {sql.DECODED_REPORTS} LEFT JOIN (SELECT id FROM ({ACCEPTED_REPORTS_SQL})) ON id = message_id GROUP BY flight_id
"""


def routes_to_dashboard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the route pipeline end to end: publish and consume route progress, then return the union of the three metrics."""
    base_dir = work_dir or make_unique_path(spark, "route-path")
    topic = FolderTopic(spark, f"{base_dir}/topic")
    settings = _build_consumer_settings(base_dir, topic.path, "csv")
    progress = stream_table(spark, data_dir, "route_progress")
    airports = read_table(spark, data_dir, "airports")
    await_queries(start_route_feed(progress, airports, topic, settings.runner))
    (csv_sink,) = run_consumer(spark, settings)
    return restack(csv_sink.read_figure)


ROUTES_TO_DASHBOARD_SQL = sql.union_aggregates(f"({ROUTE_REPORTS_SQL})")


def shared_topic_feeds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish both feeds to a shared topic, ingest it with a single consumer, and return the resulting history."""
    base_dir = work_dir or make_unique_path(spark, "shared-topic")
    topic = FolderTopic(spark, f"{base_dir}/topic")
    settings = _build_consumer_settings(base_dir, topic.path, "csv")
    airports = read_table(spark, data_dir, "airports")
    snapshots, progress = (
        stream_table(spark, data_dir, name)
        for name in ("feed_snapshots", "route_progress")
    )
    await_queries(
        start_route_feed(progress, airports, topic, settings.runner),
        start_live_feed(snapshots, topic, settings.runner),
    )
    (csv_sink,) = run_consumer(spark, settings, figures=())
    return csv_sink.read_history()


SHARED_TOPIC_FEEDS_SQL = MERGE_FEEDS_SQL


def recover_consumer(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recover the consumer from its stored history alone: rebuild the metrics, then update them from the stream."""
    settings = _build_consumer_settings(
        work_dir or make_unique_path(spark, "recovery"),
        table_path(data_dir, "report_messages"),
        "csv",
    )
    (csv_sink,) = open_sinks(spark, settings)
    existing_history = stream_table(spark, data_dir, "flight_history")
    await_queries(
        settings.runner.for_each_batch(
            "surviving_history", existing_history, csv_sink.append_history
        )
    )
    prior_report_count = rebuild_aggregates(spark, settings)
    run_consumer(spark, settings)
    return _summarise_outputs(
        csv_sink,
        settings.runner.label_prefix(spark, FLIGHT_EVENTS.name),
        prior_report_count,
    )


_ALL_REPORTS = f"(SELECT {sql.REPORT} FROM flight_history UNION ALL SELECT {sql.REPORT} FROM {sql.DECODED_REPORTS})"

RECOVER_CONSUMER_SQL = f"""
    SELECT figure AS output_name, * EXCLUDE (figure) FROM ({sql.union_aggregates(_ALL_REPORTS)})
    UNION ALL SELECT 'flight_events', NULL, NULL, NULL, count(*), NULL, NULL FROM {_ALL_REPORTS}
"""


def _summarise_outputs(
    sink: OutputSink, run_prefix: str | None = None, prior_report_count: int = 0
) -> DataFrame:
    """Return the union of the sink's metrics plus a row holding the history row count.

    If ``run_prefix`` is set, only that run's batches are counted. The other batches are
    immutable, so their row count is supplied as ``prior_report_count``.
    """
    report_count = (F.count("*") + prior_report_count).alias("messages")
    history_summary = sink.read_history(only=run_prefix).agg(
        F.lit(FLIGHT_EVENTS.name).alias("figure"), report_count
    )
    summary = restack(sink.read_figure).unionByName(
        history_summary, allowMissingColumns=True
    )
    return summary.withColumnRenamed("figure", "output_name")


def _run_consumer_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    sink_type: str,
    history: bool = False,
    figures: Sequence[Metric] = (),
) -> list[OutputSink]:
    settings = _build_consumer_settings(
        work_dir or make_unique_path(spark, "consumer"),
        table_path(data_dir, "report_messages"),
        sink_type,
    )
    return run_consumer(spark, settings, history, figures)


def _build_consumer_settings(
    base_dir: str, messages_path: str, sink_type: str
) -> ConsumerSettings:
    """Build settings for a consumer that processes the available messages and then stops.

    Typed tables are written to a catalog database whose name is derived from ``base_dir``.
    """
    return ConsumerSettings(
        output_dir=f"{base_dir}/output",
        checkpoint_dir=f"{base_dir}/checkpoints",
        messages_path=messages_path,
        sink=sink_type,
        database=f"skyledger_{sha256(base_dir.encode()).hexdigest()[:16]}",
        trigger_interval=None,
    )
