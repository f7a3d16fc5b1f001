"""Jobs that produce data for the live map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import live_map
from skyledger.operators.csv_lines import extract_data_lines, parse_lines
from skyledger.plans import sql_parts as sql
from skyledger.plans.maintenance import LOAD_CSV_HISTORY_SQL
from skyledger.sources.tables import read_table, read_tables, sql_relation


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the live-map view over the history and return each flight's latest row, sorted by flight ID."""
    return live_map.sort_by_flight_id(
        live_map.create_live_map_view(spark, sql_relation(data_dir, "flight_history"))
    )


LATEST_POSITIONS_SQL = f"""
    SELECT {sql.MAP_COLUMNS} FROM flight_history
    WHERE id IN (SELECT first(id ORDER BY event_time DESC NULLS FIRST, id DESC) FROM flight_history GROUP BY flight_id)
"""


def csv_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's latest row from CSV history files. CSV rows have no ID, so the detail columns break ties."""
    reports = parse_lines(
        extract_data_lines(read_table(spark, data_dir, "history_files"))
    ).filter("good")
    return live_map.latest_positions(reports, tiebreak=live_map.DETAIL_COLUMNS)


CSV_LATEST_POSITIONS_SQL = f"""
    SELECT {sql.MAP_COLUMNS} FROM ({LOAD_CSV_HISTORY_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY flight_id
        ORDER BY event_time DESC NULLS FIRST, source DESC NULLS LAST, latitude DESC NULLS LAST,
                 longitude DESC NULLS LAST, altitude_ft DESC NULLS LAST, speed_kmh DESC NULLS LAST,
                 status DESC NULLS LAST, origin DESC NULLS LAST, destination DESC NULLS LAST
    ) = 1
"""


def arrival_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate remaining distance and time from the latest valid position of each flight with a known destination."""
    return live_map.arrival_estimates(
        *read_tables(spark, data_dir, "flight_history", "airports")
    )


ARRIVAL_ESTIMATES_SQL = f"""
    SELECT flight_id, event_time, destination, {sql.km("fix", "airport")} AS remaining_km,
           CASE WHEN speed_kmh > 0 THEN remaining_km / speed_kmh * 60 END AS minutes_to_go
    FROM (SELECT * FROM flight_history WHERE flight_id IS NOT NULL AND {sql.HAS_FIX}) fix
    JOIN airports airport ON code = destination
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY event_time DESC, id DESC) = 1
"""


def map_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time snapshots of the live map at five-minute intervals."""
    return live_map.build_playback_frames(read_table(spark, data_dir, "flight_history"))


MAP_PLAYBACK_SQL = f"""
    SELECT frame_time, flight_id, event_time, latitude, longitude, altitude_ft, status
    FROM (SELECT *, {sql.window(5)} + to_minutes(unnest([0, 5, 10])) AS frame_time FROM flight_history)
    WHERE flight_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND event_time <= frame_time AND {sql.seconds_between("event_time", "frame_time")} < 600
    QUALIFY row_number() OVER (PARTITION BY frame_time, flight_id ORDER BY event_time DESC, id DESC) = 1
"""
