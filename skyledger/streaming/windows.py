"""Streaming aggregation jobs: windowing, sessionization and deduplication.

Each job takes a stream of messages, stores its output under ``folder`` and returns a ``LiveTable``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    window_end,
    window_index,
    window_start,
)
from skyledger.functions.geo import Point, distance_km
from skyledger.functions.reports import DESCENDING, has_fix, all_not_null
from skyledger.operators.figures import AIRLINE_PERF, LIVE_COUNTS, compute_metric
from skyledger.operators.measures import max_measure, count_measure
from skyledger.operators.routes import DESTINATION, with_airport_coordinates
from skyledger.operators.sessions import join_sessions, sessions
from skyledger.operators.wire import decode_reports
from skyledger.schemas import (
    INT,
    LONG,
    REPORT_SCHEMA,
    REPORT_COLUMNS,
    TEXT,
    TIME,
    build_schema,
)
from skyledger.sinks.merging import CompactingBatchFolder
from skyledger.sinks.versioned import MergeOnReadTable, CopyOnWriteTable, SnapshotTable
from skyledger.streaming.runner import (
    LiveTable,
    Runner,
    get_large_state_conf,
    get_small_state_conf,
)
from skyledger.workspace import force_evaluation


def bounded_counts(
    messages: DataFrame, folder: str, runner: Runner, tolerance: timedelta = 10 * MINUTE
) -> LiveTable:
    """Maintain per-minute status counts for an unbounded stream, with no streaming state between batches.

    Messages whose event time is not within ``tolerance`` of their publication time are quarantined
    in ``<folder>/set_aside``. Counts for the rest are merged into the affected daily partitions,
    regardless of arrival order.
    """
    spark = messages.sparkSession
    window = LIVE_COUNTS.window
    reports = decode_reports(
        messages.withColumn("message", F.col("value")), LIVE_COUNTS.fields
    )
    is_on_time = F.coalesce(
        F.abs(micros_between("published_at", "event_time")) <= to_micros(tolerance),
        F.lit(False),
    )
    rejected_payload = F.when(~is_on_time, F.col("message")).alias("value")
    reports = reports.select(
        "message_id", "published_at", "event_time", rejected_payload, "status"
    )
    bounds = {
        "window_start": window_start("event_time", window),
        "window_end": window_end("event_time", window),
    }
    counts = CopyOnWriteTable(
        spark,
        f"{folder}/live_counts",
        LIVE_COUNTS.schema,
        part=window_index("window_start", DAY),
    )
    quarantine = CompactingBatchFolder(
        spark, f"{folder}/set_aside", reports.drop("status").schema
    )

    def merge_counts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(new_df)
            .groupBy(*bounds, "status")
            .agg(F.sum("flight_count").alias("flight_count"))
        )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        quarantine.append(batch_df.filter(~is_on_time), label)
        grouped = (
            batch_df.filter(is_on_time).withColumns(bounds).groupBy(*bounds, "status")
        )
        counts.merge(
            grouped.agg(F.count("*").alias("flight_count")), merge_counts, label
        )

    return LiveTable(
        counts.read,
        runner.for_each_batch("bounded_counts", reports, upsert_batch, cache=True),
    )


def distinct_reports(messages: DataFrame, folder: str, runner: Runner) -> LiveTable:
    """Deduplicate reports that have an event time, appending each once however late its duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate of a report to one task. An aggregation combines
    them map-side first, and a report is new if all its occurrences are in the current batch.
    """
    spark = messages.sparkSession
    deduplicated_df = (
        decode_reports(messages)
        .filter(all_not_null("event_time"))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*REPORT_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    output = CompactingBatchFolder(spark, f"{folder}/distinct_reports", REPORT_SCHEMA)

    def append_batch(new_reports: DataFrame, label: str) -> None:
        if output.has(label):
            force_evaluation(new_reports)
        else:
            output.append(new_reports, label)

    query = runner.for_each_batch(
        "distinct_reports",
        deduplicated_df.filter("is_new"),
        append_batch,
        mode="update",
        settings=get_large_state_conf(spark),
    )
    return LiveTable(output.read, query)


def sliding_speed(
    messages: DataFrame,
    folder: str,
    runner: Runner,
    window: timedelta = 10 * MINUTE,
    slide: timedelta = 2 * MINUTE,
) -> LiveTable:
    """Compute airline performance metrics over sliding windows."""
    metrics_df = compute_metric(
        decode_reports(messages, AIRLINE_PERF.fields),
        replace(AIRLINE_PERF, window=window),
        slide,
    )
    return _start_complete_mode_query(
        "sliding_speed",
        metrics_df,
        folder,
        runner,
        get_small_state_conf(messages.sparkSession),
    )


def flight_sessions(
    messages: DataFrame, folder: str, runner: Runner, gap: timedelta = 5 * MINUTE
) -> LiveTable:
    """Sessionize each flight's reports, splitting on inactivity over ``gap``. A late message can merge two sessions."""
    reports = decode_reports(messages, ["flight_id", "altitude_ft"]).filter(
        all_not_null("flight_id", "event_time")
    )
    measures = {
        "messages": count_measure(),
        "max_altitude_ft": max_measure("altitude_ft"),
    }
    schema = build_schema(
        flight_id=TEXT,
        started_at=TIME,
        ended_at=TIME,
        messages=LONG,
        max_altitude_ft=INT,
    )
    merge_sessions = partial(join_sessions, keys=["flight_id"], gap=gap, **measures)
    table = MergeOnReadTable(
        messages.sparkSession, f"{folder}/flight_sessions", schema, merge_sessions
    )

    def append_sessions(batch_df: DataFrame, label: str) -> None:
        table.add(
            sessions(batch_df, ["flight_id"], gap, **measures).drop("session_no"), label
        )

    return LiveTable(
        table.read, runner.for_each_batch("flight_sessions", reports, append_sessions)
    )


def inbound_traffic(
    messages: DataFrame,
    airports: DataFrame,
    folder: str,
    runner: Runner,
    within_km: float = 100.0,
    window: timedelta = 5 * MINUTE,
) -> LiveTable:
    """Aggregate messages from flights within ``within_km`` of their destination, by window and airport."""
    positions = decode_reports(
        messages, ["latitude", "longitude", "status", "destination"]
    ).filter(has_fix())
    inbound_df = (
        with_airport_coordinates(positions, airports, "destination", how="inner")
        .withColumn("km", distance_km(Point.of(), Point.of(*DESTINATION)))
        .filter(F.col("km") <= within_km)
        .groupBy(
            window_start("event_time", window).alias("window_start"), "destination"
        )
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("status") == DESCENDING).alias("descending"),
            F.min("km").alias("min_distance_km"),
        )
    )
    return _start_complete_mode_query(
        "inbound_traffic",
        inbound_df,
        folder,
        runner,
        get_small_state_conf(messages.sparkSession),
    )


def _start_complete_mode_query(
    name: str, agg_df: DataFrame, folder: str, runner: Runner, settings: dict[str, str]
) -> LiveTable:
    table = SnapshotTable(agg_df.sparkSession, f"{folder}/{name}", agg_df.schema)
    return LiveTable(
        table.read,
        runner.for_each_batch(
            name, agg_df, table.replace, "complete", settings=settings
        ),
    )
