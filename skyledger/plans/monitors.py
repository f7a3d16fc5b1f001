"""Jobs that run a streaming monitor over the stored messages and return its final output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import sql_parts as sql
from skyledger.sources.tables import read_table, stream_table
from skyledger.streaming import per_flight, windows
from skyledger.streaming.runner import LiveTable, Runner
from skyledger.workspace import make_unique_path


def stream_bounded_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain per-minute status counts with bounded state, upserting the windows that change.

    Messages whose event time is too far from their publish time are quarantined.
    """
    return _run_monitor(
        windows.bounded_counts,
        work_dir,
        stream_table(spark, data_dir, "report_messages", in_order=True),
    )


STREAM_BOUNDED_COUNTS_SQL = sql.live_counts(
    f"(SELECT * FROM {sql.DECODED_REPORTS} WHERE abs({sql.seconds_between('published_at', 'event_time')}) <= 600)"
)


def stream_dedup_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the report stream, regardless of how late duplicates arrive."""
    return _run_monitor(
        windows.distinct_reports,
        work_dir,
        stream_table(spark, data_dir, "report_messages"),
    )


STREAM_DEDUP_MESSAGES_SQL = f"SELECT DISTINCT {sql.REPORT} FROM {sql.DECODED_REPORTS} WHERE event_time IS NOT NULL"


def stream_sliding_speed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute airline metrics over ten-minute windows that slide every two minutes."""
    return _run_monitor(
        windows.sliding_speed,
        work_dir,
        stream_table(spark, data_dir, "report_messages"),
    )


STREAM_SLIDING_SPEED_SQL = f"""
    SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, {sql.AIRLINE} AS airline, count(*) AS updates,
           {sql.MEAN_SPEED} AS avg_speed_kmh, max(altitude_ft) AS max_altitude_ft
    FROM (SELECT *, {sql.window(2)} - to_minutes(unnest([0, 2, 4, 6, 8])) AS window_start FROM {sql.DECODED_REPORTS})
    WHERE event_time IS NOT NULL GROUP BY window_start, airline
"""


def stream_flight_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each flight's reports into periods of continuous contact."""
    return _run_monitor(
        windows.flight_sessions,
        work_dir,
        stream_table(spark, data_dir, "report_messages"),
    )


_TIMESTAMPED_REPORTS = f"(SELECT * FROM {sql.DECODED_REPORTS} WHERE flight_id IS NOT NULL AND event_time IS NOT NULL)"

STREAM_FLIGHT_SESSIONS_SQL = f"""
    SELECT flight_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS messages,
           max(altitude_ft) AS max_altitude_ft
    FROM {sql.with_run_number(_TIMESTAMPED_REPORTS, "flight_id", minutes=5, order="event_time, message_id")} GROUP BY flight_id, run
"""


def stream_inbound_traffic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate reports from flights within 100 km of their destination, per airport and five-minute window."""
    messages = stream_table(spark, data_dir, "report_messages")
    airports = read_table(spark, data_dir, "airports")
    return _run_monitor(windows.inbound_traffic, work_dir, messages, airports)


STREAM_INBOUND_TRAFFIC_SQL = f"""
    SELECT {sql.window(5)} AS window_start, destination, count(*) AS messages,
           count(*) FILTER (status = 'descending') AS descending, min({sql.km("fix", "airport")}) AS min_distance_km
    FROM (SELECT * FROM {sql.DECODED_REPORTS} WHERE {sql.HAS_FIX}) fix JOIN airports airport ON code = destination
    WHERE {sql.km("fix", "airport")} <= 100 GROUP BY window_start, destination
"""


def stream_status_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit an event for each flight phase transition, ignoring stale messages."""
    return _run_monitor(
        per_flight.status_changes,
        work_dir,
        stream_table(spark, data_dir, "report_messages", in_order=True),
    )


def _in_order_reports_sql(condition: str) -> str:
    return f"""(
        SELECT * FROM {_TIMESTAMPED_REPORTS} WHERE {condition}
        QUALIFY coalesce(event_time > max(event_time) OVER (
            PARTITION BY flight_id ORDER BY published_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), true)
    )"""


STREAM_STATUS_CHANGES_SQL = f"""
    SELECT message_id, flight_id, event_time,
           lag(status) OVER (PARTITION BY flight_id ORDER BY published_at, message_id) AS previous_status, status
    FROM {_in_order_reports_sql(sql.HAS_FLIGHT_PHASE)} QUALIFY previous_status IS DISTINCT FROM status
"""


def stream_box_entries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a flight enters a monitored bounding box or reappears in one after a gap of over 30 minutes."""
    messages = stream_table(spark, data_dir, "report_messages", in_order=True)
    return _run_monitor(
        per_flight.box_entries,
        work_dir,
        messages,
        read_table(spark, data_dir, "watch_boxes"),
    )


STREAM_BOX_ENTRIES_SQL = f"""
    WITH fixes AS (
        SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY event_time) AS place
        FROM {_in_order_reports_sql(f"{sql.HAS_KNOWN_FLIGHT_ID} AND {sql.HAS_POSITION}")}
    ), inside AS (SELECT * FROM fixes JOIN watch_boxes ON {sql.IN_BOX})
    SELECT b.message_id, b.box_id, b.flight_id, b.event_time, b.latitude, b.longitude
    FROM inside b ANTI JOIN inside a ON a.box_id = b.box_id AND a.flight_id = b.flight_id AND a.place + 1 = b.place
     AND {sql.seconds_between("a.event_time", "b.event_time")} <= 1800
"""


def stream_signal_lost(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit an alert when an airborne flight sends no reports for over five minutes."""
    return _run_monitor(
        per_flight.signal_lost,
        work_dir,
        stream_table(spark, data_dir, "report_messages", in_order=True),
    )


STREAM_SIGNAL_LOST_SQL = f"""
    SELECT message_id, flight_id, published_at AS last_heard_at, latitude, longitude, altitude_ft
    FROM {sql.DECODED_REPORTS} WHERE {sql.HAS_KNOWN_FLIGHT_ID}
    QUALIFY altitude_ft >= 5000 AND published_at + INTERVAL 5 MINUTE < coalesce(
        lead(published_at) OVER (PARTITION BY flight_id ORDER BY published_at, message_id),
        (SELECT max(published_at) FROM report_messages)
    )
"""


def stream_plan_match(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Left join reports that have a route to filed flight plans to identify flights without a plan."""
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("report_messages", "flight_routes")
    )
    return _run_monitor(per_flight.plan_matches, work_dir, *streams)


STREAM_PLAN_MATCH_SQL = f"""
    SELECT message_id, route_id, r.flight_id, event_time, planned_at
    FROM {_TIMESTAMPED_REPORTS} r LEFT JOIN flight_routes p ON {sql.BELONGS_TO_PLAN}
    WHERE r.origin IS NOT NULL AND r.destination IS NOT NULL
"""


def upsert_latest_positions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert streamed reports into a table of latest positions so the map does not have to scan the history."""
    messages = stream_table(spark, data_dir, "report_messages")
    history = read_table(spark, data_dir, "flight_history")
    return _run_monitor(per_flight.current_positions, work_dir, messages, history)


UPSERT_LATEST_POSITIONS_SQL = f"""
    SELECT {sql.MAP_COLUMNS}
    FROM (
        SELECT {sql.MAP_COLUMNS}, true AS streamed, message_id AS id FROM {sql.DECODED_REPORTS}
        UNION ALL SELECT {sql.MAP_COLUMNS}, false, id FROM flight_history
    )
    WHERE flight_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY event_time DESC, streamed DESC, id DESC) = 1
"""


def _run_monitor(
    monitor: Callable[..., LiveTable], work_dir: str | None, *inputs: DataFrame
) -> DataFrame:
    base_dir = work_dir or make_unique_path(inputs[0].sparkSession, monitor.__name__)
    return monitor(
        *inputs, f"{base_dir}/output", Runner(f"{base_dir}/checkpoints")
    ).final()
