"""Test grid-based spatial joins against brute-force pairwise comparison, using synthetic traffic."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pytest

from skyledger.operators import encounters
from skyledger.plans import airspace, tracks
from tests import sphere
from tests.building import at, frame, write_input_file, collect_sorted_rows
from tests.comparing import assert_same_rows, measure_max_output_rows, run_sql

# An ordinary inland location, the antimeridian and the North Pole.
CROSSING_POINTS = [(20.0, 77.0), (-5.0, 179.99), (89.97, 0.0)]


def flown(start: tuple, heading: float, distance_km: float) -> tuple[float, float]:
    lat, lon, bearing, angle = *np.radians([*start, heading]), distance_km / 6371
    end_lat = np.arcsin(
        np.sin(lat) * np.cos(angle) + np.cos(lat) * np.sin(angle) * np.cos(bearing)
    )
    delta_lon = np.arctan2(
        np.sin(bearing) * np.sin(angle) * np.cos(lat),
        np.cos(angle) - np.sin(lat) * np.sin(end_lat),
    )
    return np.degrees(end_lat), (np.degrees(lon + delta_lon) + 180) % 360 - 180


def generate_crossing_traffic() -> list[dict]:
    """Generate reports for 30 aircraft whose paths cross near ``CROSSING_POINTS``."""
    rng, reports = np.random.default_rng(3), []
    for aircraft in range(30):
        start = flown(
            CROSSING_POINTS[aircraft % 3], rng.uniform(0, 360), rng.uniform(0, 12)
        )
        heading = rng.integers(361)
        for seconds in np.cumsum(
            rng.choice([30, 60, 300, 330], 8, p=[0.5, 0.3, 0.1, 0.1])
        ).tolist():
            lat, lon = np.round(flown(start, heading, seconds / 6), 4)
            motion = {
                "altitude_ft": int(rng.integers(1000, 4000)),
                "speed_kmh": 600,
                "heading_deg": int(heading),
            }
            reports.append(
                {
                    "event_time": at(seconds=seconds),
                    "latitude": lat,
                    "longitude": lon,
                    **motion,
                }
            )
    return [{**report, "id": report_id} for report_id, report in enumerate(reports)]


@pytest.mark.parametrize("reaches", [2, 16])
def test_encounters_are_independent_of_cell_size(spark, tmp_path, monkeypatch, reaches):
    monkeypatch.setattr(encounters, "_CELL_REACHES", [reaches])
    write_input_file(
        tmp_path,
        "flight_history",
        [
            {**report, "flight_id": f"AI{report['id'] // 8}"}
            for report in generate_crossing_traffic()
        ],
    )
    expected = run_sql(airspace.CLOSE_ENCOUNTERS_SQL, str(tmp_path))
    assert expected.num_rows > 10
    assert_same_rows(airspace.close_encounters(spark, str(tmp_path)), expected)


def fix(flight_id: str | None, seconds: float = 0, **overrides) -> dict:
    default_position = {"latitude": 20.0, "longitude": 80.0, "altitude_ft": 30_000}
    return {
        "flight_id": flight_id,
        "event_time": at(seconds=seconds),
        **default_position,
        **overrides,
    }


def test_position_pairs_across_cell_boundaries_are_compared_once(spark):
    """Place two flights in each of the 16 cells that meet at midnight, 16,000 ft, the equator and the antimeridian."""
    corners = product(
        (-1, 1), (15_900, 16_100), (-0.001, 0.001), (-179.999, 179.999), range(2)
    )
    reports = [
        fix(f"AI{i:02d}", seconds, altitude_ft=altitude_ft, latitude=lat, longitude=lon)
        for i, (seconds, altitude_ft, lat, lon, _) in enumerate(corners)
    ]
    encounters_df = encounters.close_encounters(frame(spark, "flight_history", reports))
    expected_pairs = [
        (a["flight_id"], b["flight_id"], 1, a["event_time"], b["event_time"])
        for a, b in combinations(reports, 2)
    ]
    assert collect_sorted_rows(encounters_df.drop("min_distance_km")) == expected_pairs
    assert measure_max_output_rows(encounters_df, "Join") == len(expected_pairs)


@pytest.mark.parametrize("repeats", [1, 40])
def test_encounters_exclude_invalid_and_duplicate_rows(spark, at_scale, repeats):
    superseded_rows = [fix("AI1", latitude=20.01), fix("AI3")]
    valid_rows = [fix("AI1"), fix("AI2", -30), fix("AI3", latitude=0)]
    invalid_rows = [
        *(fix(flight_id) for flight_id in (None, "", "UNKNOWN")),
        *(
            fix("AI1", **{column: None})
            for column in ("event_time", "latitude", "longitude", "altitude_ft")
        ),
        fix("AI1", altitude_ft=999),
        fix("AI4", longitude=440.0),
        {},
    ]
    rows = [
        {**row, "id": report_id}
        for report_id, row in enumerate(superseded_rows + valid_rows + invalid_rows)
    ]
    encounters_df = encounters.close_encounters(
        frame(spark, "flight_history", rows * repeats)
    )
    assert collect_sorted_rows(encounters_df) == [
        ("AI1", "AI2", 1, at(seconds=-30), at(), 0.0)
    ]
    for empty_or_invalid_rows in [], invalid_rows * repeats:
        assert (
            collect_sorted_rows(
                encounters.close_encounters(
                    frame(spark, "flight_history", empty_or_invalid_rows)
                )
            )
            == []
        )


def test_links_anonymous_reports_to_mutual_nearest_match(spark, tmp_path):
    def is_link_candidate(a: dict, b: dict) -> bool:
        seconds = (b["event_time"] - a["event_time"]).total_seconds()
        predicted_position = (
            flown((a["latitude"], a["longitude"]), a["heading_deg"], seconds / 6)
            if 0 < seconds <= 300
            else None
        )
        return (
            predicted_position is not None
            and sphere.km(predicted_position, (b["latitude"], b["longitude"])) <= 5
        )

    reports = sorted(
        generate_crossing_traffic(),
        key=lambda report: (report["event_time"], report["id"]),
    )
    assignments = {}
    for b in reports:
        a = next((a for a in reversed(reports) if is_link_candidate(a, b)), None)
        track_id, point_no = (
            assignments[a["id"]]
            if a and next(c for c in reports if is_link_candidate(a, c)) is b
            else (b["id"], 0)
        )
        assignments[b["id"]] = track_id, point_no + 1
    variants = [
        {"id": -1},
        {"id": 900, "flight_id": "AI1"},
        {"id": 901, "icao24": "abc"},
        {"id": 902, "speed_kmh": 0},
    ]
    write_input_file(
        tmp_path,
        "flight_history",
        [*reports, *({**reports[0], **overrides} for overrides in variants)],
    )
    assert {point_no for _, point_no in assignments.values()} >= set(range(1, 9))
    linked_df = tracks.link_anonymous_tracks(spark, str(tmp_path))
    assert collect_sorted_rows(linked_df) == sorted(
        (report_id, *assignment) for report_id, assignment in assignments.items()
    )
