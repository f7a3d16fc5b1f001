"""Estimate flight position and velocity from fixes that include noise, stale values and position jumps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOUR,
    MINUTE,
    elapsed_time,
    to_micros,
    micros_between,
)
from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    Point,
    Vector,
    angle_between,
    course_deg,
)
from skyledger.functions.reports import (
    MAX_PLAUSIBLE_KMH,
    has_fix,
    has_known_flight_id,
    all_not_null,
)
from skyledger.operators.ordering import KeyOrder
from skyledger.operators.tracks import build_flight_tracks

# Number of neighbouring fixes on each side used to validate a fix.
_NEIGHBOURS_PER_SIDE = 2

_MOVING_THRESHOLD_KMH = 100
_TRUSTED = "trusted"
_SIDES = ("before", "after")


def smooth_tracks(
    history: DataFrame, noise_km: float = 0.25, max_gap: timedelta = 15 * MINUTE
) -> DataFrame:
    """Estimate position, ground speed and course for each flight and reported timestamp.

    ``verdict`` classifies the fix as trusted, stale or a jump, and ``correction_km`` is its distance
    from the estimate. Velocity is derived from positions only, because the feeds send zeros for
    missing speeds and headings. Fixes too far apart for one aircraft (e.g. under a shared id) are never
    blended. A fix with no usable neighbour within ``max_gap`` keeps its position and has a null velocity.
    """
    tracks = build_flight_tracks(
        history, has_known_flight_id() & has_fix(), "latitude", "longitude", "speed_kmh"
    )
    position_km = Point.of().vector().times(EARTH_RADIUS_KM)
    fixes = tracks.with_overlap(1 + _NEIGHBOURS_PER_SIDE).withColumn(
        "fix", F.struct("event_time", *position_km.named())
    )
    classified = tracks.without_overlap(
        _classify_fixes(fixes, tracks.window(), noise_km, max_gap)
    )
    smoothed = _smooth_trusted_fixes(classified, tracks, noise_km, max_gap)
    estimated = _impute_untrusted_fixes(smoothed, tracks, noise_km, max_gap)

    position = Vector.of("state.")
    velocity = Vector.of("state.v")
    return estimated.select(
        "id",
        "flight_id",
        "event_time",
        position.point().lat.alias("latitude"),
        position.point().lon.alias("longitude"),
        velocity.length().alias("speed_kmh"),
        course_deg(position, velocity).alias("course_deg"),
        "verdict",
        (angle_between(Vector.of("fix."), position) * EARTH_RADIUS_KM).alias(
            "correction_km"
        ),
    )


def _classify_fixes(
    fixes: DataFrame, track_window: WindowSpec, noise_km: float, max_gap: timedelta
) -> DataFrame:
    """Label a fix stale if a moving aircraft repeats it, or a jump if unreachable from most non-stale neighbours."""
    position = F.struct("latitude", "longitude")
    is_repeated = (F.lag(position).over(track_window) == position) & _is_within_max_gap(
        F.lag("fix").over(track_window), max_gap
    )
    fresh_fix = F.when(F.col("stale"), None).otherwise(F.col("fix"))
    offsets = [
        offset
        for offset in range(-_NEIGHBOURS_PER_SIDE, _NEIGHBOURS_PER_SIDE + 1)
        if offset
    ]
    neighbours = {
        f"witness_{index}": F.lag(fresh_fix, offset).over(track_window)
        for index, offset in enumerate(offsets)
    }

    def vote(neighbour_col: str) -> Column:
        score = F.when(_is_reachable("fix", neighbour_col, noise_km), 1).otherwise(-1)
        return F.when(
            _is_within_max_gap(F.col(neighbour_col), max_gap), score
        ).otherwise(0)

    label = (
        F.when(F.col("stale"), "stale")
        .when(sum(map(vote, neighbours)) < 0, "jump")
        .otherwise(_TRUSTED)
    )
    flagged = fixes.withColumn(
        "stale", is_repeated & (F.col("speed_kmh") > _MOVING_THRESHOLD_KMH)
    )
    return (
        flagged.withColumns(neighbours).withColumn("verdict", label).drop(*neighbours)
    )


def _smooth_trusted_fixes(
    fixes: DataFrame, tracks: KeyOrder, noise_km: float, max_gap: timedelta
) -> DataFrame:
    """Blend each trusted fix with the position interpolated from its trusted neighbours, weighting by variance.

    A larger residual is more likely to be a real turn, so it gets a lower gain.
    """
    current = Vector.of("fix.")
    before = Vector.of("before.")
    after = Vector.of("after.")
    hours = elapsed_time("before.event_time", "after.event_time", HOUR)
    velocity = after.minus(before).times(F.try_divide(F.lit(1.0), hours))
    residual = _interpolate(before, after).minus(current)
    gain = noise_km**2 / (
        1.5 * noise_km**2 + Vector.of("miss_").dot(Vector.of("miss_")) / 4
    )
    state = F.struct(
        "event_time",
        *current.plus(Vector.of("miss_").times(gain)).named(),
        *velocity.named("v"),
    )
    neighbour_or_current = {
        side: F.when(_is_reachable("fix", side, noise_km), F.col(side)).otherwise(
            F.col("fix")
        )
        for side in _SIDES
    }
    return (
        _with_trusted_neighbours(fixes, "fix", tracks, max_gap)
        .withColumns(neighbour_or_current)
        .select("*", *residual.named("miss_"))
        .withColumn("state", state)
    )


def _impute_untrusted_fixes(
    fixes: DataFrame, tracks: KeyOrder, noise_km: float, max_gap: timedelta
) -> DataFrame:
    """Impute each untrusted fix by interpolating between trusted states or extrapolating from a single one."""

    def build_state(position: Vector, velocity: Vector) -> Column:
        return F.struct("event_time", *position.named(), *velocity.named("v"))

    def extrapolate_from(side: str) -> Column:
        velocity = Vector.of(f"{side}.v")
        displacement = velocity.times(
            elapsed_time(f"{side}.event_time", "event_time", HOUR)
        )
        return F.when(
            all_not_null(f"{side}.vx"),
            build_state(Vector.of(f"{side}.").plus(displacement), velocity),
        )

    interpolated = build_state(
        *(
            _interpolate(Vector.of(f"before.{prefix}"), Vector.of(f"after.{prefix}"))
            for prefix in ("", "v")
        )
    )
    estimate = F.coalesce(
        F.when(F.col("verdict") == _TRUSTED, F.col("state")),
        F.when(_is_reachable("before", "after", noise_km), interpolated),
        extrapolate_from("before"),
        extrapolate_from("after"),
        build_state(Vector.of("fix."), Vector(*[F.lit(None).cast("double")] * 3)),
    )
    return _with_trusted_neighbours(fixes, "state", tracks, max_gap).withColumn(
        "state", estimate
    )


def _with_trusted_neighbours(
    fixes: DataFrame, column: str, tracks: KeyOrder, max_gap: timedelta
) -> DataFrame:
    """Set ``before`` and ``after`` to ``column`` of the nearest trusted fix on each side, if within ``max_gap``."""
    nearest = tracks.with_nearest(
        fixes, F.when(F.col("verdict") == _TRUSTED, F.col(column))
    )
    return nearest.withColumns(
        {
            side: F.when(_is_within_max_gap(F.col(side), max_gap), F.col(side))
            for side in _SIDES
        }
    )


def _interpolate(before: Vector, after: Vector) -> Vector:
    start_col = "before.event_time"
    fraction = F.try_divide(
        micros_between(start_col, "event_time"),
        micros_between(start_col, "after.event_time"),
    )
    return before.plus(after.minus(before).times(F.coalesce(fraction, F.lit(0.0))))


def _is_reachable(a: str, b: str, noise_km: float) -> Column:
    """Check whether one aircraft could plausibly have travelled between two timestamped positions."""
    max_distance_km = (
        F.abs(elapsed_time(f"{a}.event_time", f"{b}.event_time", HOUR))
        * MAX_PLAUSIBLE_KMH
        + 4 * noise_km
    )
    return Vector.of(f"{a}.").minus(Vector.of(f"{b}.")).length() <= max_distance_km


def _is_within_max_gap(other: Column, max_gap: timedelta) -> Column:
    return F.abs(micros_between(other["event_time"], "event_time")) <= to_micros(
        max_gap
    )
