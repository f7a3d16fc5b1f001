"""Streaming jobs that maintain per-flight state.

Keyed state operators would send all messages for a hot key to one task. These jobs keep their state
in tables instead and process each batch with the skew-resistant batch operators. Output is written
before state, and both writes carry the batch label, so a batch can fail at any point and be retried.

Each job takes a stream of messages, stores its tables under ``folder`` and returns a ``LiveTable``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.clock import DAY, MINUTE, floor_div, to_micros
from skyledger.functions.reports import (
    PHASES,
    has_valid_position,
    has_known_flight_id,
    all_not_null,
)
from skyledger.operators.boxes import entries
from skyledger.operators.flight_plans import EARLIEST, LATEST, TRIP_KEY, match_plans
from skyledger.operators.live_map import MAP_COLUMNS, greatest_per_key
from skyledger.operators.measures import max_measure
from skyledger.operators.ordering import KeyOrder
from skyledger.operators.sessions import sessions
from skyledger.operators.wire import decode_reports
from skyledger.schemas import (
    DOUBLE,
    FLAG,
    LONG,
    REPORT_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from skyledger.sinks.folders import DailyLog
from skyledger.sinks.merging import CompactingBatchFolder
from skyledger.sinks.versioned import MergeOnReadTable, SnapshotTable
from skyledger.streaming.backlog import make_time_range_writer
from skyledger.streaming.runner import LiveTable, Runner
from skyledger.workspace import cached


def current_positions(
    messages: DataFrame, history: DataFrame, folder: str, runner: Runner
) -> LiveTable:
    """Maintain each flight's latest report by event time, seeded once from ``history`` and upserted from the stream.

    Ties prefer a streamed message over a history row, then the higher ID.
    """
    schema = build_schema(
        **{name: REPORT_SCHEMA[name].dataType for name in MAP_COLUMNS},
        streamed=FLAG,
        row_id=LONG,
    )
    get_latest = partial(
        greatest_per_key, keys=["flight_id"], order=["event_time", "streamed", "row_id"]
    )
    table = MergeOnReadTable(
        messages.sparkSession, f"{folder}/latest_positions", schema, get_latest
    )

    def get_latest_positions(
        reports: DataFrame, id_col: str, streamed: bool
    ) -> DataFrame:
        valid_df = reports.filter(all_not_null("flight_id", "event_time")).select(
            *MAP_COLUMNS, F.col(id_col).alias("row_id")
        )
        return get_latest(valid_df.withColumn("streamed", F.lit(streamed))).to(schema)

    def upsert_batch(reports: DataFrame, label: str) -> None:
        table.add(get_latest_positions(reports, "message_id", streamed=True), label)

    if not table.versions():
        table.add(get_latest_positions(history, "id", streamed=False), "seed")
    query = runner.for_each_batch(
        "latest_positions", decode_reports(messages, MAP_COLUMNS), upsert_batch
    )
    return LiveTable(lambda: table.read().select(*MAP_COLUMNS), query)


def status_changes(messages: DataFrame, folder: str, runner: Runner) -> LiveTable:
    """Append an event whenever a flight changes phase. Batches must arrive in publication order."""

    def detect_changes(fresh_df: DataFrame) -> DataFrame:
        previous_status = F.col("previous.status")
        return fresh_df.filter(~F.col("status").eqNullSafe(previous_status)).withColumn(
            "previous_status", previous_status
        )

    event_schema = build_schema(
        message_id=LONG,
        flight_id=TEXT,
        event_time=TIME,
        previous_status=TEXT,
        status=TEXT,
    )
    reports = decode_reports(messages, ["flight_id", "status"]).filter(
        F.col("status").isin(*PHASES)
    )
    return _run_stateful_monitor(
        "status_changes",
        reports,
        ["status"],
        detect_changes,
        event_schema,
        folder,
        runner,
    )


def box_entries(
    messages: DataFrame, boxes: DataFrame, folder: str, runner: Runner
) -> LiveTable:
    """Append an event whenever a flight enters a monitored bounding box. Batches must arrive in publication order."""
    position_fields = {"latitude": DOUBLE, "longitude": DOUBLE}
    event_schema = build_schema(
        message_id=LONG, box_id=LONG, flight_id=TEXT, event_time=TIME, **position_fields
    )
    positions = decode_reports(messages, ["flight_id", *position_fields]).filter(
        has_known_flight_id() & has_valid_position()
    )
    detect_entries = partial(entries, boxes=boxes)
    return _run_stateful_monitor(
        "box_entries",
        positions,
        list(position_fields),
        detect_entries,
        event_schema,
        folder,
        runner,
    )


def signal_lost(
    messages: DataFrame,
    folder: str,
    runner: Runner,
    silence: timedelta = 5 * MINUTE,
    airborne_ft: int = 5000,
) -> LiveTable:
    """Append an alert when an airborne flight sends no message for longer than ``silence``.

    Batches must arrive in publication order. Timeouts are measured against the latest publication
    time across all messages, so an alert fires without another message from the same flight. State
    is only retained for flights seen within the last ``silence``.
    """
    state_cols = ("latitude", "longitude", "altitude_ft")
    reports = decode_reports(messages, ["flight_id", *state_cols])
    reports = reports.select(
        "message_id",
        "flight_id",
        F.col("published_at").alias("last_heard_at"),
        *state_cols,
    )
    alerts = CompactingBatchFolder(
        messages.sparkSession, f"{folder}/signal_lost", reports.schema
    )
    state_table = SnapshotTable(
        messages.sparkSession, f"{folder}/watched_flights", reports.schema
    )

    def detect_timeouts(batch_df: DataFrame, label: str) -> None:
        stream_time_micros = batch_df.agg(
            F.max(F.unix_micros("last_heard_at"))
        ).first()[0]
        last_report = max_measure(F.struct("last_heard_at", "message_id", *state_cols))
        combined_df = state_table.read().unionByName(
            batch_df.filter(has_known_flight_id())
        )
        session_ends = sessions(
            combined_df, ["flight_id"], silence, time="last_heard_at", last=last_report
        ).select("flight_id", "last.*")
        is_timed_out = F.unix_micros("last_heard_at") < stream_time_micros - to_micros(
            silence
        )
        with cached(
            session_ends.filter(F.col("altitude_ft") >= airborne_ft)
        ) as airborne_df:
            alerts.append(airborne_df.filter(is_timed_out), label)
            state_table.replace(airborne_df.filter(~is_timed_out), label)

    ordered_writer = make_time_range_writer(
        detect_timeouts, "last_heard_at", state_table.has_applied
    )
    return LiveTable(
        alerts.read, runner.for_each_batch("signal_lost", reports, ordered_writer)
    )


def plan_matches(
    messages: DataFrame, routes: DataFrame, folder: str, runner: Runner
) -> LiveTable:
    """Join the streams of routed reports and filed flight plans, regardless of arrival order or lateness.

    An outer stream-stream join needs a watermark and would drop late rows. Instead, both sides are
    logged and each batch is joined to the daily log partitions within its join window. A report
    has null plan columns until a matching plan is filed.
    """
    spark = messages.sparkSession
    reports = (
        decode_reports(messages, TRIP_KEY)
        .select("message_id", *TRIP_KEY, "event_time")
        .dropna()
    )
    plans = routes.select("route_id", *TRIP_KEY, "planned_at").dropna()
    report_log = DailyLog(
        spark, f"{folder}/routed_reports", reports.schema, "event_time"
    )
    plan_log = DailyLog(spark, f"{folder}/filed_plans", plans.schema, "planned_at")
    matches = CompactingBatchFolder(
        spark,
        f"{folder}/plan_matches",
        build_schema(message_id=LONG, route_id=LONG, planned_at=TIME),
    )

    def find_new_matches(
        new_reports: DataFrame, new_plans: DataFrame, label: str
    ) -> DataFrame:
        old_plans = plan_log.read(
            _collect_candidate_days(new_reports, "event_time", -LATEST, -EARLIEST),
            without=label,
        )
        old_reports = report_log.read(
            _collect_candidate_days(new_plans, "planned_at", EARLIEST, LATEST),
            without=label,
        )
        return match_plans(old_reports, new_plans).union(
            match_plans(new_reports, old_plans.union(new_plans))
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_reports, new_plans = (
            batch_df.select(*source_df.columns).dropna()
            for source_df in (reports, plans)
        )
        matches.append(find_new_matches(new_reports, new_plans, label), label)
        plan_log.append(new_plans, label)
        report_log.append(new_reports, label)

    def read_joined_reports() -> DataFrame:
        joined_df = report_log.read().join(matches.read(), "message_id", "left")
        return joined_df.select(
            "message_id", "route_id", "flight_id", "event_time", "planned_at"
        )

    combined_df = reports.unionByName(plans, allowMissingColumns=True)
    return LiveTable(
        read_joined_reports,
        runner.for_each_batch("plan_matches", combined_df, process_batch, cache=True),
    )


def _run_stateful_monitor(
    name: str,
    reports: DataFrame,
    state_cols: Sequence[str],
    detect_events: Callable[[DataFrame], DataFrame],
    event_schema: StructType,
    folder: str,
    runner: Runner,
) -> LiveTable:
    """Run ``detect_events`` on each batch's fresh reports and append the resulting events.

    A report is fresh if its event time is later than that of every preceding report for its flight
    in the stream. Its ``previous`` struct holds the ``state_cols`` of the prior fresh report.
    """
    valid_df = reports.filter(all_not_null("flight_id", "event_time"))
    valid_df = valid_df.select(
        "flight_id", "event_time", "published_at", "message_id", *state_cols
    )
    output = CompactingBatchFolder(
        reports.sparkSession, f"{folder}/{name}", event_schema
    )
    get_latest = partial(greatest_per_key, keys=["flight_id"], order=["event_time"])
    state_table = MergeOnReadTable(
        reports.sparkSession, f"{folder}/{name}_memory", valid_df.schema, get_latest
    )
    # Break event time ties in favour of the earliest published report.
    tiebreakers = (
        F.bitwise_not(F.unix_micros("published_at")),
        F.bitwise_not("message_id"),
    )
    latest_report = max_measure(F.struct("event_time", *tiebreakers, *state_cols))
    is_fresh = ~all_not_null("previous") | (
        F.col("event_time") > F.col("previous.event_time")
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(state_table.read(batch_df.select("flight_id"))) as state_df:
            combined_df = state_df.withColumn("is_new", F.lit(False)).unionByName(
                batch_df.withColumn("is_new", F.lit(True))
            )
            order = KeyOrder(
                combined_df, ["flight_id"], ["is_new", "published_at", "message_id"]
            )
            with_previous_df = order.with_running(
                combined_df, inclusive=False, previous=latest_report
            )
            with cached(
                with_previous_df.filter(F.col("is_new") & is_fresh).drop("is_new")
            ) as fresh_df:
                output.append(detect_events(fresh_df), label)
                state_table.add(get_latest(fresh_df.drop("previous")), label)

    ordered_writer = make_time_range_writer(
        process_batch, "published_at", state_table.has_applied
    )
    return LiveTable(output.read, runner.for_each_batch(name, valid_df, ordered_writer))


def _collect_candidate_days(
    df: DataFrame, time_col: str, *offsets: timedelta
) -> list[int]:
    """Return the distinct day indexes of ``time_col`` shifted by each offset. Offsets must be less than a day apart."""
    days = (
        floor_div(F.unix_micros(time_col) + to_micros(offset), to_micros(DAY))
        for offset in offsets
    )
    return [day for (day,) in df.select(F.explode(F.array(*days))).distinct().collect()]
