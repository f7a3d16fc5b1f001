"""Test schedule metrics against hand-calculated results, using small sets of synthetic flight plans."""

from __future__ import annotations

import pytest

from skyledger.operators.schedules import (
    compute_planned_demand,
    compute_punctuality,
    trip_times,
)
from tests.building import at, frame, collect_sorted_rows

TRIP = {"flight_id": "AI101", "origin": "AAA", "destination": "BBB"}


@pytest.mark.parametrize("shift", [0, 15, 45])
def test_refiled_plans_are_deduplicated_and_allow_null_step(spark, shift):
    plans_df = frame(
        spark,
        "flight_routes",
        [{**TRIP, "planned_at": t} for t in (at(), at(minutes=shift), at(days=1))],
    )
    history_df = frame(
        spark, "flight_history", [{**TRIP, "event_time": at(minutes=shift + 5)}]
    )
    assert collect_sorted_rows(compute_punctuality(plans_df, history_df)) == [
        ("AI", at().date(), 1, 1, 1, 5.0, 5.0),
        ("AI", at(days=1).date(), 1, 0, 0, None, None),
    ]
    airports = [
        {"code": code, "latitude": 0.0, "longitude": lon}
        for code, lon in (("AAA", 0.0), ("BBB", 10.0))
    ]
    boxes_df = frame(
        spark,
        "watch_boxes",
        [{"lat_min": -1.0, "lat_max": 1.0, "lon_min": 0.5, "lon_max": 1.0}],
    )
    assert collect_sorted_rows(
        compute_planned_demand(plans_df, frame(spark, "airports", airports), boxes_df)
    ) == [(1, at(), 1), (1, at(days=1), 1)]


@pytest.mark.parametrize("spacing_km", [10.0, 900.0])
def test_planned_demand_counts_brief_box_crossing_in_correct_hour(spark, spacing_km):
    # The route is 157 km long, and passes 0.50006 north, 0.5 east six seconds before the hour ends.
    airports = [
        {"code": code, "latitude": degrees, "longitude": degrees}
        for code, degrees in (("AAA", 0.0), ("BBB", 1.0))
    ]
    corner_crossing_box = (0.499, 0.0, 1.0, 0.501)
    near_miss_box = (0.502, 0.0, 1.0, 0.501)
    next_hour_exit_box = (-1.0, -1.0, 1.0, 0.51)
    boxes = [
        dict(zip(("lat_min", "lon_min", "lat_max", "lon_max"), box))
        for box in (corner_crossing_box, near_miss_box, next_hour_exit_box)
    ]
    plans_df = frame(spark, "flight_routes", [{**TRIP, "planned_at": at(minutes=54)}])
    input_dfs = (
        plans_df,
        frame(spark, "airports", airports),
        frame(spark, "watch_boxes", boxes),
    )
    assert collect_sorted_rows(
        compute_planned_demand(*input_dfs, spacing_km=spacing_km)
    ) == [(1, at(), 1), (3, at(), 1), (3, at(hours=1), 1)]


def test_trip_times_use_only_trips_observed_from_climb_to_descent(spark):
    trips = [
        (60, "descending"),
        (70, "descending"),
        (110, "descending"),
        (20, "en_route"),
    ]
    reports = [
        {
            **TRIP,
            "event_time": at(days=day, minutes=minute),
            "status": last_status if minute else "climbing",
        }
        for day, (duration_minutes, last_status) in enumerate(trips)
        for minute in range(0, duration_minutes + 1, 10)
    ]
    assert collect_sorted_rows(trip_times(frame(spark, "flight_history", reports))) == [
        ("AAA", "BBB", 3, 80.0, 60.0, 70.0, 110.0)
    ]
