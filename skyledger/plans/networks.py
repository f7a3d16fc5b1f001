"""Jobs that run graph algorithms on the flight history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import networks
from skyledger.plans import sql_parts as sql
from skyledger.sources.tables import read_table, read_tables


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of callsigns and transponder addresses used together to identify aircraft pools."""
    return networks.identity_clusters(read_table(spark, data_dir, "flight_history"))


IDENTITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE uses AS (
        SELECT DISTINCT flight_id, icao24 FROM flight_history WHERE icao24 <> '' AND {sql.HAS_KNOWN_FLIGHT_ID}
    ), reached(icao24, other) AS (
        SELECT icao24, icao24 FROM uses
        UNION
        SELECT reached.icao24, onward.icao24
        FROM reached JOIN uses ON uses.icao24 = other JOIN uses onward USING (flight_id)
    )
    SELECT reached.icao24, min(other) AS cluster_id, count(DISTINCT other) AS addresses,
           count(DISTINCT flight_id) AS flight_ids
    FROM reached JOIN uses ON uses.icao24 = other GROUP BY reached.icao24
"""


def discover_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airfields by clustering on-ground reports; ``airport`` is null for sites missing from the airports table."""
    return networks.detect_airfields(
        *read_tables(spark, data_dir, "flight_history", "airports")
    )


DISCOVER_AIRFIELDS_SQL = f"""
    WITH RECURSIVE busy AS (
        SELECT CAST(floor(latitude * 50) AS INT) AS y, CAST(floor(longitude * 50) AS INT) AS x,
               count(*) AS size, sum(latitude) AS lat_total, sum(longitude) AS lon_total
        FROM flight_history WHERE {sql.HAS_POSITION} AND altitude_ft < 500 AND speed_kmh < 100
        GROUP BY y, x HAVING count(*) >= 2
    ), reached(y, x, other_y, other_x) AS (
        SELECT y, x, y, x FROM busy
        UNION
        SELECT reached.y, reached.x, busy.y, busy.x
        FROM reached JOIN busy ON abs(busy.y - other_y) <= 1 AND abs(busy.x - other_x) <= 1
    ), sites AS (
        SELECT corner[1] AS cell_y, corner[2] AS cell_x, count(*) AS cells, CAST(sum(size) AS BIGINT) AS reports,
               sum(lat_total) / sum(size) AS latitude, sum(lon_total) / sum(size) AS longitude
        FROM busy JOIN (SELECT y, x, min([other_y, other_x]) AS corner FROM reached GROUP BY y, x) USING (y, x)
        GROUP BY corner
    )
    SELECT *, {sql.nearest_airport("sites", 10)} AS airport FROM sites
"""


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's weighted PageRank centrality in the network of flown routes."""
    return networks.compute_airport_pagerank(
        *read_tables(spark, data_dir, "flight_history", "airports")
    )


def airport_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs and the shortest-path distance between airports over flown routes."""
    return networks.compute_shortest_paths(
        *read_tables(spark, data_dir, "flight_history", "airports")
    )
