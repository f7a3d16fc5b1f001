"""Test great-circle geometry, the flight profile and nearest-airport search, using synthetic coordinates."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators import routes
from skyledger.operators.nearest import AirportIndex
from tests import sphere
from tests.building import frame, collect_sorted_rows


def make_airports_df(spark, coordinates):
    airports = [
        {"code": f"{i:04d}", "latitude": lat, "longitude": lon}
        for i, (lat, lon) in enumerate(coordinates)
    ]
    return frame(spark, "airports", airports)


def interpolate_positions(spark, trips):
    """Return the central angle and interpolated position for each ``(start, end, fraction)`` tuple."""
    airports_df = make_airports_df(
        spark, [endpoint for start, end, _ in trips for endpoint in (start, end)]
    )
    progress_rows = [
        {
            "origin": f"{2 * i:04d}",
            "destination": f"{2 * i + 1:04d}",
            "fraction": fraction,
        }
        for i, (_, _, fraction) in enumerate(trips)
    ]
    endpoints_df = routes.with_endpoints(
        frame(spark, "route_progress", progress_rows), airports_df
    )
    positions_df = routes.with_route_position(
        endpoints_df, routes.clamp_route_fraction()
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            positions_df, "progress_id", "angle_rad", "latitude", "longitude"
        )
    ]


def generate_random_coordinates(
    rng: np.random.Generator, count: int
) -> list[tuple[float, float]]:
    return list(
        zip(
            rng.uniform(-90, 90, count).round(4), rng.uniform(-180, 180, count).round(4)
        )
    )


def test_great_circle_interpolation_matches_known_points(spark):
    expected = {
        ((0, 0), (0, 90), 0.5): (math.pi / 2, 0, 45),
        ((0, 0), (60, 0), 0.5): (math.pi / 3, 30, 0),
        ((45, 0), (45, 90), 0.5): (math.pi / 3, 54.7356, 45),
        ((0, 170), (0, -170), 0.75): (math.pi / 9, 0, -175),
        ((0, 0), (0, 90), 1.5): (math.pi / 2, 0, 90),
        ((10, 20), (10, 20), 0.3): (0, 10, 20),
        ((0, 0), (0, 180), 0.5): (math.pi, None, None),
        ((0, 0), (0, 90), -0.1): (math.pi / 2, None, None),
    }
    assert interpolate_positions(spark, list(expected)) == [
        pytest.approx(row, abs=1e-4) for row in expected.values()
    ]


def test_interpolated_position_splits_arc_at_given_fraction(spark):
    rng = np.random.default_rng(1)
    trips = list(
        zip(
            generate_random_coordinates(rng, 300),
            generate_random_coordinates(rng, 300),
            rng.uniform(0, 1, 300),
        )
    )
    for (start, end, fraction), (angle, *position) in zip(
        trips, interpolate_positions(spark, trips)
    ):
        arc_length_km = angle * sphere.EARTH_RADIUS_KM
        assert sphere.km(start, position) == pytest.approx(
            fraction * arc_length_km, abs=1e-6
        )
        assert sphere.km(position, end) == pytest.approx(
            (1 - fraction) * arc_length_km, abs=1e-6
        )


def test_profile_has_inclusive_cruise_bounds_and_truncates_climb_and_descent_altitudes(
    spark,
):
    expected = [
        (None, None, None),
        (0.0, "climbing", 0),
        (0.1, "climbing", 24000),
        (0.15, "en_route", 34000),
        (0.85, "en_route", 34000),
        (0.9, "descending", 23999),
        (1.25, "descending", 0),
    ]
    progress_df = frame(
        spark, "route_progress", [{"fraction": row[0]} for row in expected]
    )
    fraction = routes.clamp_route_fraction()
    profile_columns = {
        "status": routes.phase(fraction),
        "altitude_ft": routes.profile_altitude(fraction, F.lit(34000)),
    }
    assert (
        collect_sorted_rows(
            progress_df.withColumns(profile_columns), "fraction", *profile_columns
        )
        == expected
    )


def test_waypoints_exclude_endpoints_regardless_of_step_size(spark):
    plans_df = frame(
        spark,
        "flight_routes",
        [{"step": step} for step in (0.25, 2**-14, 1.0, 0.0, -0.1, math.nan, None)],
    )
    waypoints_by_route = routes.generate_waypoints(
        plans_df, make_airports_df(spark, [])
    ).groupBy("route_id")
    stats_df = waypoints_by_route.agg(
        F.count("*"),
        F.count_distinct("waypoint_no"),
        F.min("waypoint_no"),
        F.max("waypoint_no"),
    )
    assert collect_sorted_rows(stats_df) == [
        (1, 3, 3, 1, 3),
        (2, 16383, 16383, 1, 16383),
    ]


@pytest.mark.parametrize("within_km", [math.inf, 500.0])
def test_airport_index_matches_brute_force_search(spark, within_km):
    rng = np.random.default_rng(2)
    airport_coordinates = generate_random_coordinates(rng, 150) * 2
    positions = [
        *generate_random_coordinates(rng, 3000),
        *airport_coordinates[:5],
        (90, 0),
        (-90, 10),
        (0, 180),
        (0, -180),
    ]
    history_df = frame(
        spark,
        "flight_history",
        [{"latitude": lat, "longitude": lon} for lat, lon in positions],
    )
    nearest_df = AirportIndex(
        make_airports_df(spark, airport_coordinates), within_km
    ).with_nearest(history_df)
    for position, (_, *nearest) in zip(
        positions,
        collect_sorted_rows(nearest_df, "id", "airport", "distance_km"),
        strict=True,
    ):
        distances_km = sphere.km(position, tuple(zip(*airport_coordinates)))
        expected = (
            [
                f"{distances_km.argmin():04d}",
                pytest.approx(distances_km.min(), abs=1e-6),
            ]
            if distances_km.min() <= within_km
            else [None, None]
        )
        assert nearest == expected
