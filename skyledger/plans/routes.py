"""Jobs for filed routes and flight progress along them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import flight_plans, routes
from skyledger.operators.wire import decode_reports
from skyledger.plans import sql_parts as sql
from skyledger.schemas import REPORT_COLUMNS
from skyledger.sinks.topics import FolderTopic
from skyledger.sources.tables import read_table, read_tables, stream_table
from skyledger.streaming.producers import ROUTE_RECORD_SCHEMA, start_route_feed
from skyledger.streaming.runner import Runner, await_queries
from skyledger.workspace import make_unique_path

_PROGRESS_READINGS = "(SELECT *, if(fraction >= 0 AND NOT isnan(fraction), least(fraction, 1), NULL) AS f FROM route_progress)"
_STATUS = "CASE WHEN f < 0.15 THEN 'climbing' WHEN f > 0.85 THEN 'descending' WHEN f IS NOT NULL THEN 'en_route' END"
_ALTITUDE = """CAST(CASE WHEN f < 0.15 THEN trunc(f / 0.15 * 36000) WHEN f > 0.85 THEN trunc((1 - f) / 0.15 * 36000)
    WHEN f IS NOT NULL THEN cruise_ft END AS INT)"""


def route_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filed route with the coordinates of both airports and the central angle between them."""
    enriched = routes.with_endpoints(
        *read_tables(spark, data_dir, "flight_routes", "airports")
    )
    return enriched.select(
        "route_id",
        "origin",
        "destination",
        *routes.ORIGIN,
        *routes.DESTINATION,
        "angle_rad",
    )


ROUTE_ENDPOINTS_SQL = f"""
    SELECT route_id, origin, destination, a.latitude AS origin_lat, a.longitude AS origin_lon,
           b.latitude AS destination_lat, b.longitude AS destination_lon, {sql.angle("a", "b")} AS angle_rad
    FROM {sql.with_airports("flight_routes")}
"""


def route_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each progress reading's position along the great circle between its airports."""
    enriched = routes.with_endpoints(
        *read_tables(spark, data_dir, "route_progress", "airports")
    )
    return routes.with_route_position(enriched, routes.clamp_route_fraction()).select(
        "progress_id", "latitude", "longitude"
    )


ROUTE_POSITIONS_SQL = f"""
    SELECT progress_id, arc_lat AS latitude, arc_lon AS longitude FROM {sql.with_arc_position(sql.with_airports(_PROGRESS_READINGS))}
"""


def route_phase_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each reading's flight phase and profile altitude from the fraction of the route completed."""
    fraction = routes.clamp_route_fraction()
    return read_table(spark, data_dir, "route_progress").select(
        "progress_id",
        routes.phase(fraction).alias("status"),
        routes.profile_altitude(fraction, F.col("cruise_ft")).alias("altitude_ft"),
    )


ROUTE_PHASE_ALTITUDE_SQL = f"SELECT progress_id, {_STATUS} AS status, {_ALTITUDE} AS altitude_ft FROM {_PROGRESS_READINGS}"


def route_waypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate waypoints along the great circle of each filed route."""
    return routes.generate_waypoints(
        *read_tables(spark, data_dir, "flight_routes", "airports")
    )


_WAYPOINTS = """(
    SELECT *, waypoint_no * step AS f
    FROM (
        SELECT *, unnest(range(1, CAST(1 / step AS BIGINT) + 3)) AS waypoint_no
        FROM flight_routes WHERE step > 0 AND step < 1
    )
    WHERE f < 1
)"""

ROUTE_WAYPOINTS_SQL = f"""
    SELECT route_id, waypoint_no, f AS fraction, arc_lat AS latitude, arc_lon AS longitude, {_STATUS} AS status
    FROM {sql.with_arc_position(sql.with_airports(_WAYPOINTS))}
"""


def route_reports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish a full position report for each progress reading and return the decoded messages."""
    base_dir = work_dir or make_unique_path(spark, "route-feed")
    topic = FolderTopic(spark, f"{base_dir}/topic")
    progress = stream_table(spark, data_dir, "route_progress")
    airports = read_table(spark, data_dir, "airports")
    await_queries(
        start_route_feed(progress, airports, topic, Runner(f"{base_dir}/checkpoints"))
    )
    return decode_reports(topic.read(ROUTE_RECORD_SCHEMA)).select(
        "progress_id", *REPORT_COLUMNS
    )


ROUTE_REPORTS_SQL = f"""
    SELECT progress_id, 'simulator' AS source, flight_id, 'sim' || lower(flight_id) AS icao24, origin_country,
           reported_at AS event_time, round(arc_lat, 4) AS latitude, round(arc_lon, 4) AS longitude,
           {_ALTITUDE} AS altitude_ft, speed_kmh, heading_deg, {_STATUS} AS status, origin, destination
    FROM {sql.with_arc_position(sql.with_airports(_PROGRESS_READINGS))} WHERE f < 1
"""


def route_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest progress of each filed plan, including unstarted plans and readings with no matching plan."""
    return flight_plans.compute_plan_completion(
        *read_tables(spark, data_dir, "flight_routes", "route_progress")
    )


ROUTE_COMPLETION_SQL = f"""
    SELECT route_id,
           (SELECT count(DISTINCT progress_id) FROM route_progress p WHERE p.route_id = known.route_id) AS readings,
           reported_at AS last_reported_at, f AS last_fraction,
           CASE WHEN route_id NOT IN (SELECT route_id FROM flight_routes) THEN 'unfiled'
                WHEN f IS NULL THEN 'not_started' WHEN f = 1 THEN 'arrived' ELSE 'under_way' END AS stage
    FROM (SELECT route_id FROM flight_routes UNION SELECT route_id FROM route_progress) known
    LEFT JOIN (
        SELECT * FROM {_PROGRESS_READINGS} WHERE reported_at IS NOT NULL AND f IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY reported_at DESC, progress_id DESC) = 1
    ) USING (route_id)
    WHERE route_id IS NOT NULL
"""


def departure_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between each filed plan's departure time and its flight's first report."""
    return flight_plans.departure_delays(
        *read_tables(spark, data_dir, "flight_routes", "flight_history")
    )


DEPARTURE_DELAYS_SQL = f"""
    SELECT route_id, p.flight_id, planned_at, count(id) AS reports, min(event_time) AS first_seen,
           {sql.seconds_between("planned_at", "min(event_time)")} AS delay_seconds
    FROM flight_routes p LEFT JOIN flight_history r ON {sql.BELONGS_TO_PLAN}
    GROUP BY route_id, p.flight_id, planned_at
"""


def route_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's cross-track distance from the great circle between its airports, per day and route."""
    return routes.compute_route_deviation(
        *read_tables(spark, data_dir, "flight_history", "airports")
    )


ROUTE_DEVIATION_SQL = f"""
    SELECT {sql.EVENT_DATE} AS event_date, flight_id, origin, destination, count(*) AS reports,
           avg(km) AS mean_km, max(km) AS max_km, count(*) FILTER (km > 50) AS off_route
    FROM (
        SELECT *, 6371 * abs(asin(array_cosine_similarity(
            array_value({", ".join(sql.unit_vector("fix"))}),
            array_cross_product(
                array_value({", ".join(sql.unit_vector("a"))}), array_value({", ".join(sql.unit_vector("b"))})
            )
        ))) AS km
        FROM {sql.with_airports("flight_history")} fix
        WHERE {sql.HAS_FIX} AND {sql.angle("a", "b")} BETWEEN 1e-6 AND pi() - 1e-6
    )
    GROUP BY event_date, flight_id, origin, destination
"""
