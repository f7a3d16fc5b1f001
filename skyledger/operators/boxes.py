"""Spatial joins and traffic metrics for monitored latitude/longitude bounding boxes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, window_start
from skyledger.functions.evaluation import evaluate_once
from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    Point,
    Vector,
    arc_crossings,
    is_antipodal,
)
from skyledger.functions.reports import (
    MONITORED_REGION,
    BoundingBox,
    has_fix,
    has_known_flight_id,
    all_not_null,
)
from skyledger.operators.measures import max_measure, min_measure, count_measure
from skyledger.operators.routes import DESTINATION, ORIGIN, with_route_position
from skyledger.operators.skew import lookup_join, get_task_count
from skyledger.operators.tracks import build_flight_tracks, same_journey_conditions
from skyledger.workspace import stage

_CELL_DEGREES = 2
# About 0.1 mm, so that rounding error never excludes a route that touches or follows a box edge.
_EDGE_TOLERANCE_DEGREES = 1e-9


def filter_within_box(
    reports: DataFrame, box: BoundingBox = MONITORED_REGION
) -> DataFrame:
    return reports.filter(box.holds_position())


def join_containing_boxes(fixes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one row per fix and containing box, joining on grid cell to limit the candidate pairs."""
    position = Point.of()
    indexed_fixes = fixes.withColumns(
        {"row": _cell_index(position.lat), "column": _cell_index(position.lon)}
    )
    candidates = lookup_join(
        indexed_fixes,
        _covered_cells(boxes),
        ["row", "column"],
        spread_by=F.struct(*fixes.columns),
    )
    return candidates.filter(_box_contains(position)).drop("row", "column")


def clip_routes_to_boxes(
    routes: DataFrame, boxes: DataFrame, spacing_km: float
) -> DataFrame:
    """Return one row per route segment inside a box, with ``enters`` and ``leaves`` as fractions of the route.

    ``routes`` come from ``with_endpoints``. Each is split wherever it intersects the line of a box edge, so every
    segment is entirely inside or outside. ``spacing_km`` tunes the candidate search and does not affect the result.
    """
    start = Point.of(*ORIGIN).vector()
    end = Point.of(*DESTINATION).vector()
    angle = F.col("angle_rad")
    tangent = end.minus(start.times(F.cos(angle))).times(
        F.try_divide(F.lit(1.0), F.sin(angle))
    )
    arcs = stage(
        routes.filter(~is_antipodal(angle)).select(
            "*", *start.named("start_"), *tangent.named("ahead_")
        ),
        "arcs",
    )
    padded_bounds = {
        name: F.col(name)
        + (
            _EDGE_TOLERANCE_DEGREES
            if name.endswith("max")
            else -_EDGE_TOLERANCE_DEGREES
        )
        for name in BoundingBox._fields
    }
    edges = ([F.col(f"{axis}_min"), F.col(f"{axis}_max")] for axis in ("lat", "lon"))
    crossings = F.array(
        *(
            F.try_divide(crossing_angle, angle)
            for crossing_angle in arc_crossings(
                Vector.of("start_"), Vector.of("ahead_"), *edges
            )
        )
    )
    split_points = F.array_union(
        F.filter(crossings, lambda fraction: fraction.between(0, 1)),
        F.array(F.lit(0.0), F.lit(1.0)),
    )
    segments = (
        _join_nearby_boxes(arcs, boxes, spacing_km)
        .withColumns(padded_bounds)
        .withColumn("cuts", evaluate_once(F.sort_array(split_points)))
        .select(
            "*",
            F.posexplode(F.slice("cuts", 2, F.size("cuts") - 1)).alias("cut", "leaves"),
        )
        .withColumn("enters", F.get("cuts", "cut"))
    )
    return (
        with_route_position(segments, (F.col("enters") + F.col("leaves")) / 2)
        .withColumn("inside", evaluate_once(_box_contains(Point.of())))
        .filter("inside")
        .select(*routes.columns, "box_id", "enters", "leaves")
    )


def compute_occupancy(history: DataFrame, boxes: DataFrame) -> DataFrame:
    """Compute the report count, distinct flight count and altitude range per box and hour."""
    return (
        join_containing_boxes(history.filter(has_fix()), boxes)
        .groupBy("box_id", window_start("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("reports"),
            F.count_distinct("flight_id").alias("flights"),
            F.min("altitude_ft").alias("min_altitude_ft"),
            F.max("altitude_ft").alias("max_altitude_ft"),
        )
    )


def find_box_visits(history: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one row per continuous visit of a flight to a box; ``left_at`` is null if the journey ended inside."""
    tracks = build_flight_tracks(
        history, has_known_flight_id() & has_fix(), "latitude", "longitude"
    )
    _, next_in_journey = same_journey_conditions()
    return tracks.collapse_runs(
        join_containing_boxes(
            tracks.with_neighbours("event_time", "latitude", "longitude"), boxes
        ),
        ["box_id"],
        _was_inside(),
        next_in_journey & _box_contains(Point.of("next.latitude", "next.longitude")),
        entered_at=min_measure("event_time"),
        last_inside_at=max_measure("event_time"),
        left_at=max_measure(
            F.when(F.col("closes") & next_in_journey, F.col("next.event_time"))
        ),
        reports=count_measure(),
    ).select(
        "box_id", "flight_id", "entered_at", "last_inside_at", "left_at", "reports"
    )


def entries(fixes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return one row per fix and box where a visit starts. Each fix must include its flight's ``previous`` fix."""
    return join_containing_boxes(fixes, boxes).filter(
        ~F.coalesce(_was_inside(), F.lit(False))
    )


def _join_nearby_boxes(
    routes: DataFrame, boxes: DataFrame, spacing_km: float
) -> DataFrame:
    """Join each route to the boxes in all grid cells that overlap the bounding circle of any of its segments."""
    midpoint = Point.of("place.latitude", "place.longitude")
    radius = spacing_km / 2 / EARTH_RADIUS_KM + 1e-6
    lat_margin = math.degrees(radius)
    lon_margin = F.degrees(
        F.asin(F.least(math.sin(radius) / F.cos(F.radians(midpoint.lat)), F.lit(1.0)))
    )
    lon_margin = F.when(F.abs(midpoint.lat) + lat_margin < 90, lon_margin).otherwise(
        180.0
    )
    num_segments = F.greatest(
        F.ceil(F.col("angle_rad") * EARTH_RADIUS_KM / spacing_km), F.lit(1)
    )
    repartitioned_routes = routes.repartition(
        get_task_count(routes.sparkSession), *ORIGIN, *DESTINATION
    )
    segments = repartitioned_routes.withColumn(
        "piece", F.explode(F.sequence(F.lit(1), num_segments))
    )
    wrapped_column = F.pmod("column", F.lit(360 // _CELL_DEGREES))
    route_cells = (
        with_route_position(segments, (F.col("piece") - 0.5) / num_segments)
        .withColumn("place", evaluate_once(F.struct("latitude", "longitude")))
        .withColumn(
            "row",
            F.explode(
                F.sequence(
                    _cell_index(midpoint.lat - lat_margin),
                    _cell_index(midpoint.lat + lat_margin),
                )
            ),
        )
        .withColumn(
            "column",
            F.explode(
                F.sequence(
                    _cell_index(midpoint.lon - lon_margin),
                    _cell_index(midpoint.lon + lon_margin),
                )
            ),
        )
        .select(*routes.columns, "row", wrapped_column.alias("column"))
        .distinct()
    )
    box_cells = _covered_cells(boxes).withColumn("column", wrapped_column)
    candidates = lookup_join(
        route_cells, box_cells, ["row", "column"], spread_by=F.struct(*routes.columns)
    )
    return candidates.drop("row", "column").distinct()


def _was_inside() -> Column:
    previous_in_journey, _ = same_journey_conditions()
    return previous_in_journey & _box_contains(
        Point.of("previous.latitude", "previous.longitude")
    )


def _box_contains(point: Point) -> Column:
    east_of_min = point.lon >= F.col("lon_min")
    west_of_max = point.lon <= F.col("lon_max")
    in_lon_range = F.when(_crosses_date_line(), east_of_min | west_of_max).otherwise(
        east_of_min & west_of_max
    )
    return point.lat.between(F.col("lat_min"), F.col("lat_max")) & in_lon_range


def _crosses_date_line() -> Column:
    return F.col("lon_min") > F.col("lon_max")


def _cell_index(degrees: Column) -> Column:
    return F.floor(degrees / _CELL_DEGREES).cast("int")


def _covered_cells(boxes: DataFrame) -> DataFrame:
    def cell_range(low: Column, high: Column, limit: int) -> Column:
        return F.sequence(
            *(
                _cell_index(F.greatest(F.least(bound, F.lit(limit)), F.lit(-limit)))
                for bound in (low, high)
            )
        )

    west, east = F.col("lon_min"), F.col("lon_max")
    wrapped_cells = F.array_union(
        cell_range(west, F.lit(180), 180), cell_range(F.lit(-180), east, 180)
    )
    return (
        boxes.filter(
            all_not_null(*BoundingBox._fields) & (F.col("lat_min") <= F.col("lat_max"))
        )
        .select(
            "box_id",
            *BoundingBox._fields,
            F.explode(cell_range(F.col("lat_min"), F.col("lat_max"), 90)).alias("row"),
        )
        .withColumn(
            "column",
            F.explode(
                F.when(_crosses_date_line(), wrapped_cells).otherwise(
                    cell_range(west, east, 180)
                )
            ),
        )
    )
