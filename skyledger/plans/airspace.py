"""Geospatial jobs that match flight positions to regions, airports and other flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.reports import (
    MONITORED_REGION,
    BoundingBox,
    has_valid_position,
)
from skyledger.operators import boxes, encounters
from skyledger.operators.nearest import AirportIndex
from skyledger.plans import sql_parts as sql
from skyledger.schemas import REPORT_COLUMNS
from skyledger.sources.tables import read_table, read_tables


def reports_within_box(
    spark: SparkSession, data_dir: str, box: BoundingBox = MONITORED_REGION
) -> DataFrame:
    """Return the stored reports inside a bounding box, which defaults to the monitored region."""
    return boxes.filter_within_box(
        read_table(spark, data_dir, "flight_history"), box
    ).select("id", *REPORT_COLUMNS)


REPORTS_WITHIN_BOX_SQL = (
    f"SELECT id, {sql.REPORT} FROM flight_history WHERE {sql.IN_REGION}"
)


def box_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic for each monitored bounding box."""
    return boxes.compute_occupancy(
        *read_tables(spark, data_dir, "flight_history", "watch_boxes")
    )


BOX_OCCUPANCY_SQL = f"""
    SELECT box_id, {sql.window(60)} AS hour_start, count(*) AS reports, count(DISTINCT flight_id) AS flights,
           min(altitude_ft) AS min_altitude_ft, max(altitude_ft) AS max_altitude_ft
    FROM flight_history JOIN watch_boxes ON {sql.IN_BOX} WHERE {sql.HAS_FIX} GROUP BY box_id, hour_start
"""


def box_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's entry and exit times for each monitored bounding box."""
    return boxes.find_box_visits(
        *read_tables(spark, data_dir, "flight_history", "watch_boxes")
    )


# Position fixes inside each box; `skipped` counts the flight's earlier fixes outside that box.
_FIXES_IN_BOX = f"""(
    SELECT *, place - row_number() OVER (PARTITION BY box_id, flight_id ORDER BY event_time) AS skipped
    FROM (
        SELECT *, row_number() OVER track AS place, lead(event_time) OVER track AS next_time FROM {sql.TRACKS}
        WINDOW track AS (PARTITION BY flight_id ORDER BY event_time)
    )
    JOIN watch_boxes ON {sql.IN_BOX}
)"""

BOX_VISITS_SQL = f"""
    SELECT box_id, flight_id, min(event_time) AS entered_at, max(event_time) AS last_inside_at,
           last(if({sql.seconds_between("event_time", "next_time")} <= 1800, next_time, NULL) ORDER BY event_time) AS left_at,
           count(*) AS reports
    FROM {sql.with_run_number(_FIXES_IN_BOX, "box_id, flight_id", same="skipped")} GROUP BY box_id, flight_id, run
"""


def nearest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest airport for each report with a valid position, with no distance limit."""
    history, airports = read_tables(spark, data_dir, "flight_history", "airports")
    return (
        AirportIndex(airports)
        .with_nearest(history.filter(has_valid_position()))
        .select("id", "airport", "distance_km")
    )


NEAREST_AIRPORT_SQL = f"""
    SELECT id, airport, {sql.km("fix", "nearest")} AS distance_km
    FROM (SELECT *, {sql.nearest_airport("h", 30_000)} AS airport FROM flight_history h WHERE {sql.HAS_POSITION}) fix
    LEFT JOIN airports nearest ON nearest.code = airport
"""


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne flights that came within 5 km, 1000 ft and 30 seconds of each other."""
    return encounters.close_encounters(read_table(spark, data_dir, "flight_history"))


CLOSE_ENCOUNTERS_SQL = f"""
    WITH airborne AS (
        SELECT *, epoch_us(event_time) AS instant
        FROM {sql.deduplicated_history(f"{sql.HAS_KNOWN_FLIGHT_ID} AND {sql.HAS_POSITION} AND altitude_ft >= 1000")}
    )
    SELECT a.flight_id AS flight_a, b.flight_id AS flight_b, count(*) AS close_pairs,
           min(least(a.event_time, b.event_time)) AS first_time, max(greatest(a.event_time, b.event_time)) AS last_time,
           min({sql.km("a", "b")}) AS min_distance_km
    FROM (SELECT *, instant // 30000000 + unnest([-1, 0, 1]) AS near FROM airborne) a
    JOIN airborne b ON b.instant // 30000000 = near
    WHERE a.flight_id < b.flight_id AND abs(a.instant - b.instant) <= 30000000
      AND abs(a.altitude_ft - b.altitude_ft) < 1000 AND {sql.km("a", "b")} <= 5
    GROUP BY flight_a, flight_b
"""
