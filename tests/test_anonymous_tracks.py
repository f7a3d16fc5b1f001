"""Anonymous track linking is exact and avoids row explosion in dense traffic. All reports are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from skyledger.operators import anonymous, graphs
from skyledger.plans import tracks
from tests.building import at, write_input_file, collect_sorted_rows
from tests.comparing import measure_max_output_rows


def flown(lat, lon, heading, distance_km):
    lat = np.radians(lat)
    lon = np.radians(lon)
    bearing = np.radians(heading)
    angle = distance_km / 6371
    dest_lat = np.arcsin(
        np.sin(lat) * np.cos(angle) + np.cos(lat) * np.sin(angle) * np.cos(bearing)
    )
    delta_lon = np.arctan2(
        np.sin(bearing) * np.sin(angle) * np.cos(lat),
        np.cos(angle) - np.sin(lat) * np.sin(dest_lat),
    )
    return np.degrees(dest_lat), (np.degrees(lon + delta_lon) + 180) % 360 - 180


def generate_clustered_reports(
    seed: int, centre: tuple, radius_km: float, num_aircraft: int, speeds: list[int]
) -> list[tuple]:
    """Generate four (seconds, latitude, longitude, speed, heading) reports per aircraft. Many share a timestamp."""
    rng, reports = np.random.default_rng(seed), []
    for _ in range(num_aircraft):
        position = np.round(
            flown(*centre, rng.uniform(0, 360), rng.uniform(0, radius_km)), 4
        )
        seconds = int(rng.integers(-200, 0))
        speed = int(rng.choice(speeds))
        heading = int(rng.integers(361))
        for gap_seconds in rng.choice(
            [7, 40, 300, 301], 4, p=[0.45, 0.35, 0.15, 0.05]
        ).tolist():
            reports.append((seconds, *position, speed, heading))
            seconds = seconds + gap_seconds
            position = np.round(
                flown(*position, heading, speed * gap_seconds / 3600), 4
            )
    return reports


def run_track_linking(spark, data_dir, reports: list[tuple]) -> list[tuple]:
    motion_columns = ("latitude", "longitude", "speed_kmh", "heading_deg")
    rows = [
        {
            "id": report_id,
            "event_time": at(seconds=seconds),
            "altitude_ft": 9000,
            **dict(zip(motion_columns, motion)),
        }
        for report_id, (seconds, *motion) in enumerate(reports)
    ]
    write_input_file(data_dir, "flight_history", rows)
    return collect_sorted_rows(tracks.link_anonymous_tracks(spark, str(data_dir)))


def link_tracks_brute_force(reports: list[tuple]) -> list[tuple]:
    ids = np.argsort([report[0] for report in reports], kind="stable")
    seconds, lat, lon, speed, heading = np.array(reports)[ids].T[:, :, None]
    gap_seconds = seconds.T - seconds
    dest_lat, dest_lon = np.radians(
        flown(lat, lon, heading, speed * gap_seconds / 3600)
    )
    lat, lon = np.radians(lat.T), np.radians(lon.T)
    haversine = (
        np.sin((lat - dest_lat) / 2) ** 2
        + np.cos(lat) * np.cos(dest_lat) * np.sin((lon - dest_lon) / 2) ** 2
    )
    is_candidate = (
        (gap_seconds > 0)
        & (gap_seconds <= 300)
        & (haversine <= np.sin(5 / 6371 / 2) ** 2)
    )
    assignments = []
    for b, report_id in enumerate(ids.tolist()):
        a = max(np.flatnonzero(is_candidate[:, b]), default=None)
        _, track_id, point_number = (
            assignments[a]
            if a is not None and is_candidate[a].argmax() == b
            else (None, report_id, 0)
        )
        assignments.append((report_id, track_id, point_number + 1))
    return sorted(assignments)


def test_dense_traffic_does_not_materialize_all_candidate_pairs(
    spark, tmp_path, monkeypatch
):
    reports = generate_clustered_reports(1, (20.0, 77.0), 3, 500, [130, 250])
    captured_edges = []

    def connected_components_spy(edges):
        captured_edges.append(edges)
        return graphs.connected_components(edges)

    monkeypatch.setattr(anonymous, "connected_components", connected_components_spy)
    assert run_track_linking(spark, tmp_path, reports) == link_tracks_brute_force(
        reports
    )
    assert measure_max_output_rows(captured_edges[0]) < 10 * len(reports)


@pytest.mark.usefixtures("at_scale")
def test_dense_tiles_grid_boundaries_and_extreme_speeds_match_brute_force(
    spark, tmp_path
):
    reports = [
        *generate_clustered_reports(2, (20.0, 77.0), 20, 100, [250, 830]),
        *generate_clustered_reports(3, (0.0, 180.0), 400, 60, [1, 830, 960, 7400]),
        *generate_clustered_reports(4, (-89.9, 0.0), 60, 40, [250, 830]),
        *generate_clustered_reports(5, (40.0, -30.0), 60, 4, [700_000, 2**31 - 1]),
    ]
    expected = link_tracks_brute_force(reports)
    assert sum(point_number > 1 for *_, point_number in expected) > 300
    assert run_track_linking(spark, tmp_path, reports) == expected


@pytest.mark.parametrize("count", [0, 1, 3])
def test_reports_with_same_timestamp_are_not_linked(spark, tmp_path, count):
    reports = [(0, 20.0, 77 + i / 1000, 600, 90) for i in range(count)]
    assert run_track_linking(spark, tmp_path, reports) == [
        (i, i, 1) for i in range(count)
    ]
