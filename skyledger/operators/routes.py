"""Great-circle geometry for flights between two airports, used by the route feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_date
from skyledger.functions.geo import (
    Point,
    Vector,
    interpolate_arc,
    central_angle,
    cross_track_km,
    is_antipodal,
    is_coincident,
)
from skyledger.functions.reports import (
    CLIMBING,
    DESCENDING,
    EN_ROUTE,
    ROUTE_FEED,
    has_fix,
)
from skyledger.operators.skew import lookup_join, get_task_count
from skyledger.schemas import REPORT_COLUMNS

# Flight profile: the route fractions at which the climb ends and the descent begins, and the
# altitude at the top of both ramps.
TOP_OF_CLIMB = 0.15
TOP_OF_DESCENT = 0.85
RAMP_TOP_FT = 36000

# Coordinate columns added by `with_airport_coordinates`.
ORIGIN = ("origin_lat", "origin_lon")
DESTINATION = ("destination_lat", "destination_lon")

_WAYPOINTS_PER_BLOCK = 4096


def with_airport_coordinates(
    df: DataFrame, airports: DataFrame, *code_cols: str, how: str = "left"
) -> DataFrame:
    """Add ``<name>_lat`` and ``<name>_lon`` for each airport code column, joining on the exact code."""
    lookup = airports.select("code", "latitude", "longitude")
    for name in code_cols:
        df = lookup_join(
            df,
            lookup.toDF(name, f"{name}_lat", f"{name}_lon"),
            [name],
            F.struct(*df.columns),
            how,
        )
    return df


def with_endpoints(df: DataFrame, airports: DataFrame, how: str = "left") -> DataFrame:
    """Add the coordinates of ``origin`` and ``destination`` and the central angle ``angle_rad`` between them."""
    enriched = with_airport_coordinates(df, airports, "origin", "destination", how=how)
    return enriched.withColumn(
        "angle_rad", central_angle(Point.of(*ORIGIN), Point.of(*DESTINATION))
    )


def with_arc_position(
    df: DataFrame, start: Point, end: Point, angle: Column, fraction: Column
) -> DataFrame:
    """Interpolate ``latitude`` and ``longitude`` at ``fraction`` of the arc from ``start`` to ``end``.

    Coincident endpoints yield ``start``. Antipodal endpoints have no unique shortest arc and yield null.
    """
    arc_vector = interpolate_arc(start.vector(), end.vector(), angle, fraction)
    arc_point = Vector.of("arc_").point()
    is_defined = fraction.isNotNull() & ~is_antipodal(angle)
    position = {
        name: F.when(
            is_defined, F.when(is_coincident(angle), start_coord).otherwise(arc_coord)
        )
        for name, start_coord, arc_coord in zip(
            ("latitude", "longitude"), start, arc_point
        )
    }
    return (
        df.select("*", *arc_vector.named("arc_"))
        .withColumns(position)
        .drop("arc_x", "arc_y", "arc_z")
    )


def with_route_position(routes: DataFrame, fraction: Column) -> DataFrame:
    """Add the position at ``fraction`` of each route; ``routes`` must come from ``with_endpoints``."""
    return with_arc_position(
        routes, Point.of(*ORIGIN), Point.of(*DESTINATION), F.col("angle_rad"), fraction
    )


def clamp_route_fraction(fraction_col: str = "fraction") -> Column:
    """Cap the reported fraction at 1, returning null if it is null, NaN or negative."""
    value = F.col(fraction_col).cast("double")
    return F.when(~F.isnan(value) & (value >= 0), F.least(value, F.lit(1.0)))


def phase(fraction: Column) -> Column:
    """Return the flight phase at ``fraction`` of a route; both cruise bounds are inclusive."""
    is_cruising = fraction.between(TOP_OF_CLIMB, TOP_OF_DESCENT)
    return (
        F.when(is_cruising, EN_ROUTE)
        .when(fraction < TOP_OF_CLIMB, CLIMBING)
        .when(fraction.isNotNull(), DESCENDING)
    )


def profile_altitude(fraction: Column, cruise_ft: Column) -> Column:
    """Return the cruise altitude or, in climb and descent, one proportional to the distance from the nearer airport."""
    ramp_ft = F.least(fraction, 1 - fraction) / TOP_OF_CLIMB * RAMP_TOP_FT
    return F.when(fraction.between(TOP_OF_CLIMB, TOP_OF_DESCENT), cruise_ft).otherwise(
        ramp_ft.cast("int")
    )


def generate_waypoints(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Generate a waypoint at each multiple of a route's ``step`` strictly between 0 and 1.

    Routes are split into blocks of waypoints and repartitioned, so a very small step causes neither
    an oversized array nor a straggler task.
    """
    step = F.col("step")
    block_size = _WAYPOINTS_PER_BLOCK
    last_idx = F.ceil(1 / step)
    blocks = (
        with_endpoints(routes.filter((step > 0) & (step < 1)), airports)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), last_idx, F.lit(block_size)))
        )
        .repartition(get_task_count(routes.sparkSession), "route_id", "first")
    )
    numbered = (
        blocks.withColumn(
            "waypoint_no",
            F.explode(
                F.sequence("first", F.least(F.col("first") + block_size - 1, last_idx))
            ),
        )
        .withColumn("fraction", F.col("waypoint_no") * step)
        .filter(F.col("fraction") < 1)
    )
    waypoints = with_route_position(numbered, F.col("fraction")).withColumn(
        "status", phase(F.col("fraction"))
    )
    return waypoints.select(
        "route_id", "waypoint_no", "fraction", "latitude", "longitude", "status"
    )


def route_reports(progress: DataFrame, airports: DataFrame) -> DataFrame:
    """Build a 13-field report, plus ``progress_id``, for each progress record of a flight that has not yet arrived."""
    fraction = F.col("fraction")
    positions = with_route_position(
        with_endpoints(progress.filter((fraction >= 0) & (fraction < 1)), airports),
        fraction,
    )
    derived_cols = {
        "source": F.lit(ROUTE_FEED),
        "icao24": F.concat(F.lit("sim"), F.lower("flight_id")),
        "event_time": F.col("reported_at"),
        "latitude": F.bround("latitude", 4),
        "longitude": F.bround("longitude", 4),
        "altitude_ft": profile_altitude(fraction, F.col("cruise_ft")),
        "status": phase(fraction),
    }
    return positions.withColumns(derived_cols).select("progress_id", *REPORT_COLUMNS)


def with_off_route_km(fixes: DataFrame) -> DataFrame:
    """Add the signed cross-track distance to fixes from ``with_endpoints``; null if the great circle is undefined."""
    pole = Point.of(*ORIGIN).vector().cross(Point.of(*DESTINATION).vector())
    angle = F.col("angle_rad")
    distance_km = cross_track_km(Vector.of("here_"), Vector.of("pole_"))
    return fixes.select(
        "*", *pole.named("pole_"), *Point.of().vector().named("here_")
    ).select(
        *fixes.columns,
        F.when(~is_coincident(angle) & ~is_antipodal(angle), distance_km).alias(
            "off_route_km"
        ),
    )


def compute_route_deviation(
    history: DataFrame, airports: DataFrame, threshold_km: float = 50.0
) -> DataFrame:
    """Summarize the cross-track distance of fixes from the route's great circle, per day, flight and route."""
    fixes = with_off_route_km(
        with_endpoints(history.filter(has_fix()), airports, how="inner")
    )
    deviation_km = F.abs("off_route_km")
    return (
        fixes.groupBy(
            utc_date("event_time").alias("event_date"),
            "flight_id",
            "origin",
            "destination",
        )
        .agg(
            F.count(deviation_km).alias("reports"),
            F.avg(deviation_km).alias("mean_km"),
            F.max(deviation_km).alias("max_km"),
            F.count_if(deviation_km > threshold_km).alias("off_route"),
        )
        .filter(F.col("reports") > 0)
    )
