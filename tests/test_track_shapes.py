"""Test track simplification against a brute-force reference, and smoothing against synthetic ground truth."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from skyledger.operators.simplify import simplify_tracks
from skyledger.operators.skew import MIN_SLICE_ROWS
from skyledger.operators.smoothing import smooth_tracks
from skyledger.plans import tracks
from skyledger.session import overridden
from skyledger.sources.tables import read_table
from tests import sphere
from tests.building import at, frame, collect_sorted_rows, stored
from tests.comparing import assert_same_rows

_TRACK_COLUMNS = ("id", "flight_id", "event_time", "latitude", "longitude")


def journeys(data_dir: str) -> list[list[dict]]:
    reports_by_flight = defaultdict(dict)
    for row in (
        stored(data_dir, "flight_history")
        .sort_by("id")
        .select(_TRACK_COLUMNS)
        .drop_null()
        .to_pylist()
    ):
        if (
            row["flight_id"] not in ("", "UNKNOWN")
            and abs(row["latitude"]) <= 90
            and abs(row["longitude"]) <= 180
        ):
            reports_by_flight[row["flight_id"]][row["event_time"]] = row
    segments = []
    for reports_by_time in reports_by_flight.values():
        previous_time = None
        for event_time in sorted(reports_by_time):
            if previous_time is None or event_time - previous_time > timedelta(
                minutes=30
            ):
                segments.append([])
            segments[-1].append(reports_by_time[event_time])
            previous_time = event_time
    return segments


def simplify_segment(segment: list[dict]) -> list[dict]:
    if len(segment) < 3:
        return []
    points = sphere.to_unit_vector(
        [row["latitude"] for row in segment], [row["longitude"] for row in segment]
    )
    start_time = segment[0]["event_time"]
    end_time = segment[-1]["event_time"]
    arc = sphere.angle(points[0], points[-1])
    fractions = np.array(
        [
            [(row["event_time"] - start_time) / (end_time - start_time)]
            for row in segment[1:-1]
        ]
    )
    if min(arc, np.pi - arc) < 1e-6:
        interpolated = points[0]
    else:
        interpolated = (
            np.sin((1 - fractions) * arc) * points[0]
            + np.sin(fractions * arc) * points[-1]
        ) / np.sin(arc)
    errors_km = (
        sphere.angle(points[1:-1], interpolated) * sphere.EARTH_RADIUS_KM
    ).round(8)
    if errors_km.max() <= 2:
        return []
    split_index = errors_km.argmax() + 1
    return [
        *simplify_segment(segment[: split_index + 1]),
        segment[split_index],
        *simplify_segment(segment[split_index:]),
    ]


def compute_expected_simplified_tracks(data_dir: str) -> list[tuple]:
    retained_rows = (
        row
        for journey in journeys(data_dir)
        for row in (journey[0], *simplify_segment(journey), journey[-1])
    )
    return sorted({tuple(row.values()) for row in retained_rows})


def test_simplification_matches_brute_force(spark, any_dir):
    assert collect_sorted_rows(
        tracks.simplify_tracks(spark, any_dir)
    ) == compute_expected_simplified_tracks(any_dir)


def test_simplification_is_independent_of_rows_per_task(spark, awkward_dir, at_scale):
    history_df = read_table(spark, awkward_dir, "flight_history")
    assert collect_sorted_rows(
        simplify_tracks(history_df, rows_per_task=30)
    ) == compute_expected_simplified_tracks(awkward_dir)


def test_smoothing_recovers_path_from_noisy_stale_and_outlier_positions(spark):
    minutes = np.arange(120)
    true_path = np.column_stack(
        [np.zeros(120), (172 + minutes * 0.12 + 180) % 360 - 180]
    )
    observed_path = true_path + np.random.default_rng(5).normal(
        0, 0.002, true_path.shape
    )
    stale_indices = [41, 42, 43]
    jump_indices = [20, 90]
    observed_path[stale_indices], observed_path[jump_indices] = observed_path[40], [
        (0, 0),
        (3, 179),
    ]
    reports = [
        {
            "flight_id": "AI101",
            "event_time": at(minutes=minute),
            "latitude": lat,
            "longitude": lon,
            "speed_kmh": 800,
        }
        for minute, (lat, lon) in enumerate(observed_path)
    ]
    smoothed_pdf = (
        smooth_tracks(frame(spark, "flight_history", reports))
        .toArrow()
        .sort_by("id")
        .to_pandas()
    )

    untrusted_verdicts = smoothed_pdf["verdict"][
        smoothed_pdf["verdict"] != "trusted"
    ].to_dict()
    assert untrusted_verdicts == {
        **dict.fromkeys(stale_indices, "stale"),
        **dict.fromkeys(jump_indices, "jump"),
    }
    smoothed_errors_km, observed_errors_km = (
        sphere.km(path, true_path.T)
        for path in (
            (smoothed_pdf["latitude"], smoothed_pdf["longitude"]),
            observed_path.T,
        )
    )
    assert smoothed_errors_km.max() < 1
    assert (
        smoothed_errors_km.mean()
        < 0.8 * np.delete(observed_errors_km, stale_indices + jump_indices).mean()
    )
    assert smoothed_pdf["speed_kmh"].to_numpy() == pytest.approx(
        sphere.km((0, 0), (0, 0.12)) * 60, rel=0.05
    )
    assert smoothed_pdf["course_deg"].to_numpy() == pytest.approx(90, abs=3)


def test_smoothing_does_not_blend_aircraft_sharing_flight_id(spark):
    latitudes = [0] * 10 + [30, 30, 0, 30, 0, 0] + [30] * 10
    reports = [
        {
            "flight_id": "AI101",
            "event_time": at(minutes=minute),
            "latitude": latitude,
            "longitude": minute * 0.12,
        }
        for minute, latitude in enumerate(latitudes)
    ]
    for latitude, speed in collect_sorted_rows(
        smooth_tracks(frame(spark, "flight_history", reports)), "latitude", "speed_kmh"
    ):
        assert round(latitude, 1) in (0, 30)
        assert speed is None or 650 < speed < 850


def test_smoothing_estimates_every_position_and_is_independent_of_slice_size(
    spark, awkward_dir
):
    baseline = tracks.smooth_tracks(spark, awkward_dir).toArrow()
    assert sorted(baseline["id"].to_pylist()) == sorted(
        row["id"] for journey in journeys(awkward_dir) for row in journey
    )
    assert np.isfinite(baseline["latitude"].to_numpy()).all()
    with overridden(spark, {MIN_SLICE_ROWS: "1"}):
        assert_same_rows(tracks.smooth_tracks(spark, awkward_dir), baseline)


@pytest.mark.parametrize("slice_rows", ["1", "100000"])
def test_smoothing_interpolates_long_stale_runs_regardless_of_slice_size(
    spark, slice_rows
):
    true_longitudes = np.arange(400) * 0.02
    observed_longitudes = true_longitudes.copy()
    observed_longitudes[100:136], observed_longitudes[200:350] = (
        observed_longitudes[99],
        observed_longitudes[199],
    )
    reports = [
        {
            "flight_id": "AI101",
            "event_time": at(seconds=10 * step),
            "latitude": 0,
            "longitude": lon,
            "speed_kmh": 800,
        }
        for step, lon in enumerate(observed_longitudes)
    ]
    with overridden(spark, {MIN_SLICE_ROWS: slice_rows}):
        smoothed_pdf = (
            smooth_tracks(frame(spark, "flight_history", reports))
            .toArrow()
            .sort_by("id")
            .to_pandas()
        )
    assert smoothed_pdf["longitude"].to_numpy() == pytest.approx(
        true_longitudes, abs=0.02
    )
    assert smoothed_pdf["speed_kmh"].to_numpy() == pytest.approx(800, rel=0.01)
