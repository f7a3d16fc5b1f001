"""Jobs for schedule and airspace planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import schedules
from skyledger.plans import sql_parts as sql
from skyledger.plans.routes import DEPARTURE_DELAYS_SQL
from skyledger.plans.tracks import INFER_LIVE_ROUTES_SQL
from skyledger.sources.tables import read_table, read_tables

_FILED_PLANS = """(
    SELECT *, planned_at AS event_time, route_id AS id FROM flight_routes
    WHERE flight_id IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL AND planned_at IS NOT NULL
)"""
_IS_CURRENT_PLAN = f"""route_id IN (
    SELECT max(route_id) FROM {sql.with_run_number(_FILED_PLANS, "flight_id, origin, destination", minutes=60)}
    GROUP BY flight_id, origin, destination, run
)"""


def route_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and percentile trip durations in minutes per route, as a basis for block times."""
    return schedules.trip_times(read_table(spark, data_dir, "flight_history"))


_ROUTED_REPORTS = """(
    SELECT * FROM flight_history WHERE event_time IS NOT NULL AND flight_id <> '' AND origin <> '' AND destination <> ''
)"""

ROUTE_TRIP_TIMES_SQL = f"""
    SELECT origin, destination, count(*) AS trips, avg(minutes) AS mean_minutes,
           list(minutes ORDER BY minutes)[(trips * 10 + 99) // 100] AS p10_minutes,
           list(minutes ORDER BY minutes)[(trips * 50 + 99) // 100] AS p50_minutes,
           list(minutes ORDER BY minutes)[(trips * 90 + 99) // 100] AS p90_minutes
    FROM (
        SELECT origin, destination, {sql.seconds_between("min(event_time)", "max(event_time)")} / 60 AS minutes
        FROM {sql.with_run_number(_ROUTED_REPORTS, "flight_id, origin, destination")} GROUP BY flight_id, origin, destination, run
        HAVING first(status ORDER BY event_time, id) = 'climbing'
           AND last(status ORDER BY event_time, id) = 'descending'
    )
    GROUP BY origin, destination
"""


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport and ground time between consecutive journeys of each live-feed aircraft."""
    return schedules.find_turnarounds(
        *read_tables(spark, data_dir, "flight_history", "airports")
    )


AIRCRAFT_TURNAROUNDS_SQL = f"""
    WITH journeys AS ({INFER_LIVE_ROUTES_SQL})
    SELECT a.icao24, a.destination AS airport, a.ended_at AS landed_at, b.started_at AS departed_at,
           {sql.seconds_between("a.ended_at", "b.started_at")} / 60 AS ground_minutes
    FROM journeys a ASOF JOIN journeys b ON a.icao24 = b.icao24 AND a.ended_at < b.started_at
    WHERE a.destination = b.origin
"""


def airline_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filed, flown and on-time plans (departed at most 15 minutes late) per airline and day."""
    return schedules.compute_punctuality(
        *read_tables(spark, data_dir, "flight_routes", "flight_history")
    )


AIRLINE_PUNCTUALITY_SQL = f"""
    SELECT {sql.AIRLINE} AS airline, CAST(make_timestamp(epoch_us(planned_at)) AS DATE) AS planned_date,
           count(*) AS plans, count(first_seen) AS flown, count(*) FILTER (delay_seconds <= 900) AS on_time,
           avg(delay_seconds) / 60 AS mean_delay_minutes, max(delay_seconds) / 60 AS max_delay_minutes
    FROM ({DEPARTURE_DELAYS_SQL}) WHERE {_IS_CURRENT_PLAN} GROUP BY airline, planned_date
"""


def planned_box_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly flight counts per watch box from filed plans, before any position reports arrive."""
    return schedules.compute_planned_demand(
        *read_tables(spark, data_dir, "flight_routes", "airports", "watch_boxes")
    )


def _meridian_crossing_angle(lon: str) -> str:
    """Build SQL for the angle from airport ``a`` at which the arc of length ``span`` to ``b`` crosses a meridian plane."""
    p, q = (
        f"cos(radians({endpoint}.latitude)) * sin(radians({endpoint}.longitude - {lon}))"
        for endpoint in "ab"
    )
    return f"try((atan2({p} * sin(span), {p} * cos(span) - {q}) + pi()) % pi())"


def _parallel_crossing_angles(lat: str) -> str:
    """Build SQL for the two angles from airport ``a`` at which the great circle through ``b`` crosses a parallel."""
    p = "sin(radians(a.latitude))"
    q = "((sin(radians(b.latitude)) - sin(radians(a.latitude)) * cos(span)) / sin(span))"
    angle_offset = f"acos(sin(radians({lat})) / sqrt({p} * {p} + {q} * {q}))"
    return ", ".join(
        f"try((atan2({q}, {p}) {sign} {angle_offset} + 2 * pi()) % (2 * pi()))"
        for sign in "+-"
    )


_CURRENT_PLANS = f"(SELECT * FROM flight_routes WHERE {_IS_CURRENT_PLAN})"
_ROUTE_SEGMENTS = f"""(
    SELECT * EXCLUDE (cuts), (enters + leaves) / 2 AS f
    FROM (
        SELECT *, unnest(cuts[:-2]) AS enters, unnest(cuts[2:]) AS leaves
        FROM (
            SELECT *, list_sort([0e0, 1e0] || [met / span FOR met IN [
                {_parallel_crossing_angles("lat_min")}, {_parallel_crossing_angles("lat_max")},
                {_meridian_crossing_angle("lon_min")}, {_meridian_crossing_angle("lon_max")}
            ] IF met > 0 AND met < span]) AS cuts
            FROM (
                SELECT *, {sql.angle("a", "b")} AS span
                FROM {sql.with_airports(f"(SELECT DISTINCT origin, destination FROM {_CURRENT_PLANS})")}
            ), (
                SELECT box_id, lat_min - 1e-9 AS lat_min, lat_max + 1e-9 AS lat_max,
                       lon_min - 1e-9 AS lon_min, lon_max + 1e-9 AS lon_max
                FROM watch_boxes
            )
        )
    )
)"""


def _hour_at_fraction(fraction: str) -> str:
    estimated_time = f"planned_at + to_microseconds(CAST(floor({fraction} * d * 6371 / 800 * 36e8) AS BIGINT))"
    return sql.window(60, estimated_time)


PLANNED_BOX_DEMAND_SQL = f"""
    SELECT box_id, hour_start, count(DISTINCT route_id) AS plans
    FROM (
        SELECT box_id, route_id,
               unnest(generate_series({_hour_at_fraction("enters")}, {_hour_at_fraction("leaves")}, INTERVAL 1 HOUR)) AS hour_start
        FROM (SELECT *, arc_lat AS latitude, arc_lon AS longitude FROM {sql.with_arc_position(_ROUTE_SEGMENTS)})
        JOIN {_CURRENT_PLANS} USING (origin, destination) WHERE {sql.IN_BOX}
    )
    GROUP BY box_id, hour_start
"""
