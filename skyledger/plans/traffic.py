"""Jobs that aggregate traffic for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import journeys, summaries, traffic
from skyledger.plans import sql_parts as sql
from skyledger.sinks.versioned import SnapshotTable
from skyledger.sources.tables import read_table, read_tables
from skyledger.workspace import make_unique_path


def active_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, distinct flights and distinct aircraft per minute."""
    return traffic.count_active_flights(read_table(spark, data_dir, "flight_history"))


ACTIVE_FLIGHTS_SQL = f"""
    SELECT {sql.window(1)} AS window_start, count(*) AS messages,
           count(DISTINCT flight_id) FILTER ({sql.HAS_KNOWN_FLIGHT_ID}) AS flights,
           count(*) - count(*) FILTER ({sql.HAS_KNOWN_FLIGHT_ID}) AS unidentified,
           count(DISTINCT icao24) FILTER (icao24 <> '') AS aircraft
    FROM flight_history WHERE event_time IS NOT NULL GROUP BY window_start
"""


def busiest_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest origin airports per minute."""
    return traffic.busiest_origins(read_table(spark, data_dir, "flight_history"))


BUSIEST_ORIGINS_SQL = f"""
    SELECT window_start,
           CAST(row_number() OVER (PARTITION BY window_start ORDER BY departures DESC, origin) AS INT) AS place,
           origin, departures, departures / sum(departures) OVER (PARTITION BY window_start) AS share
    FROM ({sql.airport_traffic("flight_history")}) QUALIFY place <= 3
"""


def airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual takeoffs and landings, rather than messages, per airport and hour."""
    return journeys.count_airport_movements(
        read_table(spark, data_dir, "flight_history")
    )


_ROUTED_REPORTS = """(
    SELECT * FROM flight_history WHERE event_time IS NOT NULL AND flight_id <> '' AND origin <> '' AND destination <> ''
)"""

AIRPORT_MOVEMENTS_SQL = f"""
    SELECT if(takeoff, origin, destination) AS airport, {sql.window(60)} AS hour_start,
           count(*) FILTER (takeoff) AS takeoffs, count(*) FILTER (landing) AS landings
    FROM (
        SELECT *, opens = 1 AND status = 'climbing' AS takeoff,
               lead(opens, 1, 1) OVER (PARTITION BY flight_id, origin, destination ORDER BY event_time, id) = 1
                   AND status = 'descending' AS landing
        FROM {sql.with_run_number(_ROUTED_REPORTS, "flight_id, origin, destination")}
    )
    WHERE takeoff OR landing GROUP BY airport, hour_start
"""


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily origin-destination matrix with flight and airline counts, average speed and route length."""
    return traffic.compute_route_flows(
        *read_tables(spark, data_dir, "flight_history", "airports")
    )


ROUTE_FLOWS_SQL = f"""
    SELECT {sql.EVENT_DATE} AS event_date, origin, destination, count(*) AS reports,
           count(DISTINCT flight_id) AS flights, count(DISTINCT {sql.AIRLINE}) AS airlines,
           avg(speed_kmh) AS avg_speed_kmh, max({sql.km("a", "b")}) AS route_km
    FROM {sql.with_airports("flight_history")}
    WHERE event_time IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY event_date, origin, destination
"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of dashboard totals over day, source, airline and status."""
    return traffic.build_traffic_cube(read_table(spark, data_dir, "flight_history"))


TRAFFIC_ROLLUP_SQL = f"""
    SELECT CAST(grouping(event_date, source, airline, status) AS INT) AS totalled, event_date, source, airline, status,
           count(*) AS updates, count(DISTINCT flight_id) AS flights, {sql.MEAN_SPEED} AS avg_speed_kmh,
           max(altitude_ft) AS max_altitude_ft
    FROM (SELECT *, {sql.EVENT_DATE} AS event_date, {sql.AIRLINE} AS airline FROM flight_history)
    WHERE event_time IS NOT NULL GROUP BY CUBE (event_date, source, airline, status) HAVING count(*) > 0
"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 15-minute windows in which an origin's traffic is at least three times its trailing two-hour average."""
    return traffic.detect_spikes(read_table(spark, data_dir, "flight_history"))


TRAFFIC_SPIKES_SQL = f"""
    WITH counts AS (
        SELECT origin, {sql.window(15)} AS window_start, count(*) AS departures
        FROM flight_history WHERE event_time IS NOT NULL AND origin IS NOT NULL GROUP BY origin, window_start
    )
    SELECT own.*, sum(earlier.departures) / 8 AS baseline, own.departures / baseline AS ratio
    FROM counts own JOIN counts earlier
      ON earlier.origin = own.origin AND {sql.seconds_between("earlier.window_start", "own.window_start")} BETWEEN 900 AND 7200
    GROUP BY own.origin, own.window_start, own.departures
    HAVING own.departures >= 10 AND own.departures >= 3 * baseline
"""


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by half-degree grid cell and 10,000 ft altitude band for a heat map."""
    return traffic.build_density_grid(read_table(spark, data_dir, "flight_history"))


DENSITY_GRID_SQL = f"""
    SELECT floor(latitude * 2) / 2 AS cell_lat, floor(longitude * 2) / 2 AS cell_lon,
           CAST(floor(altitude_ft / 10000) * 10000 AS BIGINT) AS band_ft,
           count(*) AS reports, count(DISTINCT flight_id) AS flights, avg(speed_kmh) AS avg_speed_kmh
    FROM flight_history WHERE {sql.HAS_POSITION} GROUP BY cell_lat, cell_lon, band_ft
"""


def approx_distinct_aircraft(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store a cardinality sketch per country and day, then estimate daily and total distinct aircraft from them."""
    sketches = summaries.aircraft_sketches(
        read_table(spark, data_dir, "flight_history")
    )
    sketch_table = SnapshotTable(
        spark,
        f"{work_dir or make_unique_path(spark, 'sketches')}/aircraft_sketches",
        sketches.schema,
    )
    sketch_table.replace(sketches, "rebuilt")
    return summaries.estimate_distinct_aircraft(sketch_table.read())


def approx_airline_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed and altitude quantiles per airline and flight phase."""
    return summaries.estimate_airline_quantiles(
        read_table(spark, data_dir, "flight_history")
    )
