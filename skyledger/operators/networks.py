"""Graph analytics on flight history: airport route networks, identity clusters and adjacent ground cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import floor_div, utc_date
from skyledger.functions.geo import EARTH_RADIUS_KM
from skyledger.functions.reports import (
    has_valid_position,
    has_known_flight_id,
    all_not_null,
)
from skyledger.operators.graphs import connected_components, page_rank, shortest_paths
from skyledger.operators.nearest import AirportIndex
from skyledger.operators.routes import with_endpoints
from skyledger.operators.skew import find_hot_keys, salted_join
from skyledger.workspace import stage


def compute_airport_pagerank(
    history: DataFrame, airports: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each known airport's PageRank over the routes flown, weighted by distinct flights per day."""
    route_weights = (
        history.filter(
            all_not_null("flight_id", "event_time")
            & (F.col("origin") != F.col("destination"))
        )
        .groupBy("origin", "destination")
        .agg(F.count_distinct("flight_id", utc_date("event_time")).alias("weight"))
    )
    matched_routes = with_endpoints(route_weights, airports, how="inner").select(
        "origin", "destination", "weight"
    )
    edges = stage(matched_routes.toDF("source", "target", "weight"), "airport-links")
    ranked = page_rank(airports.select(F.col("code").alias("node")), edges, damping)
    for end, name in (("source", "flights_out"), ("target", "flights_in")):
        ranked = ranked.join(
            edges.groupBy(F.col(end).alias("node")).agg(F.sum("weight").alias(name)),
            "node",
            "left",
        )
    return ranked.select(
        F.col("node").alias("code"), "flights_out", "flights_in", "score"
    ).fillna(0)


def compute_shortest_paths(history: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the minimum leg count and the shortest distance between known airports over the routes flown."""
    routes = (
        history.filter(F.col("origin") != F.col("destination"))
        .select("origin", "destination")
        .distinct()
    )
    legs = with_endpoints(routes, airports, how="inner").withColumn(
        "km", F.col("angle_rad") * EARTH_RADIUS_KM
    )
    return shortest_paths(legs)


def identity_clusters(history: DataFrame) -> DataFrame:
    """Assign each transponder address to its connected component of co-occurring addresses and flight ids."""
    reports = history.filter(has_known_flight_id() & (F.col("icao24") != ""))
    # A one-letter prefix prevents collisions between an address and a flight id with the same value.
    edges = reports.select(
        F.concat(F.lit("a"), "icao24").alias("a"),
        F.concat(F.lit("f"), "flight_id").alias("b"),
    )
    address = F.when(F.col("node").startswith("a"), F.substr("node", F.lit(2)))
    members = connected_components(edges).select("component", address.alias("icao24"))
    clusters = members.groupBy("component").agg(
        F.min("icao24").alias("cluster_id"),
        F.count("icao24").alias("addresses"),
        F.count_if(~all_not_null("icao24")).alias("flight_ids"),
    )
    addresses = members.filter(all_not_null("icao24"))
    join_keys = ["component"]
    return salted_join(
        addresses,
        clusters,
        join_keys,
        find_hot_keys(members, join_keys),
        spread_by="icao24",
    ).drop("component")


def detect_airfields(
    history: DataFrame,
    airports: DataFrame,
    cells_per_degree: int = 50,
    below_ft: int = 500,
    below_kmh: int = 100,
    within_km: float = 10.0,
) -> DataFrame:
    """Cluster adjacent grid cells with repeated ground reports and add each cluster's nearest airport, if any."""
    # Cell ids are row-major, padded so that the end of one row is never adjacent to the start of the next.
    width = 400 * cells_per_degree
    cell_id = F.floor(F.col("latitude") * cells_per_degree) * width + F.floor(
        F.col("longitude") * cells_per_degree
    )
    sums = [F.sum(name).alias(name) for name in ("latitude", "longitude")]
    cell_stats = (
        history.filter(
            has_valid_position()
            & (F.col("altitude_ft") < below_ft)
            & (F.col("speed_kmh") < below_kmh)
        )
        .groupBy(cell_id.cast("long").alias("node"))
        .agg(F.count("*").alias("reports"), *sums)
    )
    active_cells = stage(cell_stats.filter(F.col("reports") >= 2), "busy-cells")
    self_and_forward_neighbours = F.array(
        *(F.col("node") + offset for offset in (0, 1, width - 1, width, width + 1))
    )
    edges = active_cells.select(
        F.col("node").alias("a"), F.explode(self_and_forward_neighbours).alias("b")
    )
    edges = edges.join(
        active_cells.select(F.col("node").alias("b")), "b", "left_semi"
    ).select("a", "b")
    clusters = (
        active_cells.join(connected_components(edges), "node")
        .groupBy("component")
        .agg(
            F.min("node").alias("first"),
            F.count("*").alias("cells"),
            F.sum("reports").alias("reports"),
            *sums,
        )
    )
    cell_y = floor_div(F.col("first") + width // 2, width)
    centroids = clusters.select(
        cell_y.cast("int").alias("cell_y"),
        (F.col("first") - cell_y * width).cast("int").alias("cell_x"),
        "cells",
        "reports",
        *(
            (F.col(name).cast("double") / F.col("reports")).alias(name)
            for name in ("latitude", "longitude")
        ),
    )
    return (
        AirportIndex(airports, within_km)
        .with_nearest(centroids)
        .select(*centroids.columns, "airport")
    )
