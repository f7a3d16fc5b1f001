"""Jobs for time-series analysis of flight tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import anonymous, journeys, simplify, smoothing, tracks
from skyledger.plans import sql_parts as sql
from skyledger.sources.tables import read_table, read_tables

_TIMESTAMPED_REPORTS = "(SELECT * FROM flight_history WHERE flight_id IS NOT NULL AND event_time IS NOT NULL)"

# Pair each position fix (struct `b`) with the previous fix of the same flight (struct `a`).
_CONSECUTIVE_FIXES = f"(SELECT lag(b) OVER (PARTITION BY flight_id ORDER BY event_time) AS a, b FROM {sql.TRACKS} b)"

_LEGS = f"""(
    SELECT b.id, b.flight_id, b.event_time, a.id AS previous_id, {sql.km("a", "b")} AS distance_km,
           {sql.seconds_between("a.event_time", "b.event_time")} AS gap_seconds, distance_km / gap_seconds * 3600 AS implied_kmh
    FROM {_CONSECUTIVE_FIXES}
)"""


def flight_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each reused flight ID's reports at gaps of over 30 minutes and summarize each journey."""
    return journeys.summarize_journeys(read_table(spark, data_dir, "flight_history"))


FLIGHT_JOURNEYS_SQL = f"""
    SELECT flight_id, CAST(run AS INT) AS journey_no, min(event_time) AS started_at, max(event_time) AS ended_at,
           count(*) AS reports, first(origin ORDER BY event_time, id) FILTER (origin IS NOT NULL) AS origin,
           last(destination ORDER BY event_time, id) FILTER (destination IS NOT NULL) AS destination,
           max(altitude_ft) AS max_altitude_ft, avg(speed_kmh) AS avg_speed_kmh
    FROM {sql.with_run_number(_TIMESTAMPED_REPORTS, "flight_id")} GROUP BY flight_id, run
"""


def infer_live_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the origin and destination of live-feed journeys, whose reports have no route."""
    return journeys.infer_routes(
        *read_tables(spark, data_dir, "flight_history", "airports")
    )


_LIVE_FIXES = f"(SELECT * FROM flight_history WHERE source = 'opensky' AND icao24 <> '' AND {sql.HAS_FIX})"

INFER_LIVE_ROUTES_SQL = f"""
    SELECT icao24, a.event_time AS started_at, b.event_time AS ended_at, reports,
           CASE WHEN a.altitude_ft < 5000 THEN {sql.nearest_airport("a", 25)} END AS origin,
           CASE WHEN b.altitude_ft < 5000 THEN {sql.nearest_airport("b", 25)} END AS destination
    FROM (
        SELECT icao24, count(*) AS reports,
               first(fix ORDER BY event_time, id) AS a, last(fix ORDER BY event_time, id) AS b
        FROM {sql.with_run_number(_LIVE_FIXES, "icao24")} fix GROUP BY icao24, run
    )
"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and duration of each mid-journey coverage gap."""
    return journeys.find_coverage_gaps(read_table(spark, data_dir, "flight_history"))


COVERAGE_GAPS_SQL = f"""
    SELECT flight_id, event_time AS lost_at, regained_at, {sql.seconds_between("event_time", "regained_at")} AS gap_seconds,
           latitude, longitude, altitude_ft
    FROM (SELECT *, lead(event_time) OVER (PARTITION BY flight_id ORDER BY event_time, id) AS regained_at FROM {_TIMESTAMPED_REPORTS})
    WHERE gap_seconds > 300 AND gap_seconds <= 1800
"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that are implausibly far from their flight's previous position."""
    return tracks.position_jumps(read_table(spark, data_dir, "flight_history"))


POSITION_JUMPS_SQL = (
    f"SELECT * FROM {_LEGS} WHERE distance_km > 10 AND implied_kmh > 1500"
)


def distance_flown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum track distance and hours flown per airline and day."""
    return tracks.distance_flown(read_table(spark, data_dir, "flight_history"))


DISTANCE_FLOWN_SQL = f"""
    SELECT {sql.AIRLINE} AS airline, {sql.EVENT_DATE} AS event_date, count(*) AS legs,
           count(DISTINCT flight_id) AS flights, sum(distance_km) AS distance_km, sum(gap_seconds) / 3600 AS flown_hours
    FROM {_LEGS} WHERE gap_seconds <= 1800 AND implied_kmh <= 1500 GROUP BY airline, event_date
"""


def frozen_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a moving aircraft's stale position was republished with new timestamps."""
    return tracks.frozen_positions(read_table(spark, data_dir, "flight_history"))


_POSITIONED_REPORTS = """(
    SELECT * FROM flight_history
    WHERE icao24 <> '' AND event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)"""

FROZEN_POSITIONS_SQL = f"""
    SELECT icao24, min(event_time) AS started_at, max(event_time) AS ended_at, latitude, longitude, count(*) AS reports
    FROM {sql.with_run_number(_POSITIONED_REPORTS, "icao24", same="[latitude, longitude]")}
    GROUP BY icao24, run, latitude, longitude
    HAVING {sql.seconds_between("started_at", "ended_at")} >= 60 AND max(speed_kmh) > 100
"""


def phase_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each flight's consecutive reports into climb, cruise and descent segments."""
    return tracks.phase_segments(read_table(spark, data_dir, "flight_history"))


PHASE_SEGMENTS_SQL = f"""
    SELECT flight_id, min(event_time) AS started_at, max(event_time) AS ended_at, status, count(*) AS reports,
           (CAST(last(altitude_ft ORDER BY event_time) AS BIGINT) - first(altitude_ft ORDER BY event_time))
               / nullif({sql.seconds_between("started_at", "ended_at")} / 60, 0) AS climb_ft_per_min
    FROM {sql.with_run_number(sql.deduplicated_history(f"flight_id IS NOT NULL AND {sql.HAS_FLIGHT_PHASE}"), "flight_id", same="status")}
    GROUP BY flight_id, run, status
"""


def route_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the excess distance flown on each route due to detours and holding."""
    return tracks.route_efficiency(
        *read_tables(spark, data_dir, "flight_history", "airports")
    )


_ROUTED_FIXES = sql.deduplicated_history(
    f"{sql.HAS_KNOWN_FLIGHT_ID} AND {sql.HAS_POSITION} AND origin || destination IS NOT NULL"
)

ROUTE_EFFICIENCY_SQL = f"""
    SELECT b.origin, b.destination, count(*) AS legs, sum({sql.km("a", "b")}) AS flown_km,
           sum({sql.km("a", "goal")} - {sql.km("b", "goal")}) AS gained_km,
           CASE WHEN gained_km >= 1 THEN flown_km / gained_km - 1 END AS extra_share
    FROM (SELECT lag(b) OVER (PARTITION BY flight_id ORDER BY event_time) AS a, b FROM {_ROUTED_FIXES} b)
    JOIN airports goal ON code = b.destination
    WHERE a.origin = b.origin AND a.destination = b.destination
      AND {sql.seconds_between("a.event_time", "b.event_time")} BETWEEN {sql.km("a", "b")} / 1500 * 3600 AND 1800
    GROUP BY b.origin, b.destination
"""


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular tracks to one-minute intervals using great-circle interpolation."""
    return tracks.resample(read_table(spark, data_dir, "flight_history"))


_INTERPOLATION_TICKS = f"""(
    SELECT *, {sql.seconds_between("a.event_time", "tick")} / {sql.seconds_between("a.event_time", "b.event_time")} AS f
    FROM (SELECT *, {sql.window(1, "a.event_time")} + to_minutes(unnest(range(1, 11))) AS tick FROM {_CONSECUTIVE_FIXES})
    WHERE tick < b.event_time AND {sql.seconds_between("a.event_time", "b.event_time")} <= 600
)"""

RESAMPLE_TRACKS_SQL = f"""
    SELECT b.flight_id, tick, arc_lat AS latitude, arc_lon AS longitude,
           a.altitude_ft * (1 - f) + b.altitude_ft * f AS altitude_ft
    FROM {sql.with_arc_position(_INTERPOLATION_TICKS)}
    UNION ALL
    SELECT flight_id, event_time, latitude, longitude, altitude_ft FROM {sql.TRACKS} WHERE event_time = {sql.window(1)}
"""


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flights in holding patterns, a sign of congestion at their destination."""
    return tracks.holding_patterns(read_table(spark, data_dir, "flight_history"))


HOLDING_PATTERNS_SQL = f"""
    WITH turns AS (
        SELECT *, if({sql.seconds_between("lag(event_time) OVER track", "event_time")} <= 180,
                     (heading_deg - lag(heading_deg) OVER track + 540) % 360 - 180, 0) AS turn
        FROM {sql.deduplicated_history(f"{sql.HAS_KNOWN_FLIGHT_ID} AND heading_deg BETWEEN 0 AND 360 AND altitude_ft >= 1000")}
        WINDOW track AS (PARTITION BY flight_id ORDER BY event_time)
    ), net AS (
        SELECT *, abs(sum(turn) OVER (
            PARTITION BY flight_id ORDER BY epoch_us(event_time) RANGE 900000000 PRECEDING
        )) AS magnitude
        FROM turns
    )
    SELECT flight_id, {sql.EVENT_DATE} AS event_date, count(*) AS reports, min(event_time) AS first_time,
           max(event_time) AS last_time, CAST(max(magnitude) AS BIGINT) AS max_turn_deg
    FROM net WHERE magnitude >= 360 GROUP BY flight_id, event_date
"""


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to the reports needed to draw it within a 2 km tolerance."""
    return simplify.simplify_tracks(read_table(spark, data_dir, "flight_history"))


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each flight's true position and velocity, replacing stale fixes and outliers."""
    return smoothing.smooth_tracks(read_table(spark, data_dir, "flight_history"))


def link_anonymous_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-aircraft tracks from reports with no callsign or ICAO address, which the live map merges."""
    return anonymous.link_anonymous_tracks(
        read_table(spark, data_dir, "flight_history")
    )
