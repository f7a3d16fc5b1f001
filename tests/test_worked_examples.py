"""Test jobs on small synthetic inputs against hand-calculated results. One degree along the equator is 111.195 km."""

from __future__ import annotations

import pytest

from skyledger.models.traffic_forecast import forecast_traffic
from skyledger.operators.quality import count_history_faults
from skyledger.operators.schedules import find_turnarounds
from skyledger.operators.tracks import route_efficiency
from skyledger.plans.monitors import stream_box_entries
from tests.building import at, frame, write_input_file, message, collect_sorted_rows

KM_PER_DEGREE = 111.195


@pytest.fixture
def airports(spark):
    longitude_by_code = {"AAA": 80.0, "BBB": 90.0, "CCC": 95.0}
    return frame(
        spark,
        "airports",
        [
            {"code": code, "latitude": 0.0, "longitude": lon}
            for code, lon in longitude_by_code.items()
        ],
    )


def test_turnaround_requires_landing_and_next_takeoff_at_same_airport(spark, airports):
    def build_flight_reports(icao24, start_minute, *endpoints):
        aircraft = {"source": "opensky", "icao24": icao24, "latitude": 0}
        return [
            {
                **aircraft,
                "event_time": at(minutes=start_minute + 20 * i),
                "longitude": lon,
                "altitude_ft": altitude_ft,
            }
            for i, (lon, altitude_ft) in enumerate(endpoints)
        ]

    history = [
        *build_flight_reports("stays", 0, (80, 900), (90, 800)),
        *build_flight_reports("stays", 65, (90, 700), (95, 600)),
        *build_flight_reports("stays", 205, (95, 700), (80, 600)),
        *build_flight_reports("moved", 0, (80, 900), (90, 800)),
        *build_flight_reports("moved", 65, (95, 700), (80, 600)),
        *build_flight_reports("high", 0, (80, 900), (90, 30_000)),
        *build_flight_reports("high", 65, (90, 700), (95, 600)),
    ]
    assert collect_sorted_rows(
        find_turnarounds(frame(spark, "flight_history", history), airports)
    ) == [
        ("stays", "BBB", at(minutes=20), at(minutes=65), 45.0),
        ("stays", "CCC", at(minutes=85), at(minutes=205), 120.0),
    ]


def test_route_efficiency_counts_backtracking_and_excludes_position_jumps(
    spark, airports
):
    trip = {"flight_id": "AI101", "origin": "AAA", "destination": "BBB", "latitude": 0}
    longitudes = [80, 81, 82, 81, 82, 89]
    history = [
        {**trip, "event_time": at(minutes=10 * i), "longitude": lon}
        for i, lon in enumerate(longitudes)
    ]
    routes = route_efficiency(frame(spark, "flight_history", history), airports)
    ((*route, leg_count, flown_km, progress_km, detour_ratio),) = collect_sorted_rows(
        routes
    )
    assert (route, leg_count) == (["AAA", "BBB"], 4)
    assert (flown_km, progress_km, detour_ratio) == pytest.approx(
        (4 * KM_PER_DEGREE, 2 * KM_PER_DEGREE, 1.0), rel=1e-5
    )


def test_history_faults_are_counted_by_type(spark, airports):
    valid_report = {
        "flight_id": "AI101",
        "event_time": at(),
        "ingested_at": at(minutes=1),
        "latitude": 20,
        "longitude": 80,
    }
    faults = {
        "no_time": {"event_time": None},
        "timed_after_storage": {"event_time": at(minutes=2)},
        "no_flight_id": {"flight_id": "UNKNOWN"},
        "padded_flight_id": {"flight_id": "AI101 "},
        "no_position": {"latitude": None},
        "off_the_globe": {"latitude": 91},
        "zero_position": {"latitude": 0, "longitude": 0},
        "swapped_position": {"latitude": 80, "longitude": 20},
        "absurd_altitude_ft": {"altitude_ft": 99_999},
        "absurd_speed_kmh": {"speed_kmh": -1},
        "absurd_heading_deg": {"heading_deg": 400},
        "unknown_status": {"status": "taxiing"},
        "unlisted_airport": {"origin": "AAA", "destination": "ZZZ"},
    }
    history = frame(
        spark,
        "flight_history",
        [valid_report] * 7 + [valid_report | fault for fault in faults.values()],
    )
    actual = collect_sorted_rows(
        count_history_faults(history, airports),
        "fault",
        "ingested_date",
        "reports",
        "share",
    )
    assert actual == [(name, at().date(), 1, 0.05) for name in sorted(faults)]


def test_box_entry_is_emitted_on_inbound_crossing_or_after_long_gap(spark, tmp_path):
    write_input_file(
        tmp_path,
        "watch_boxes",
        [{"lat_min": 10.0, "lat_max": 20.0, "lon_min": 80.0, "lon_max": 81.0}],
    )
    longitude_by_minute = {0: 79.9, 1: 80.1, 2: 80.9, 3: 81.1, 4: 80.9, 60: 80.5}
    messages = [
        message(m, at(minutes=m), flight_id="AI101", latitude=15, longitude=lon)
        for m, lon in longitude_by_minute.items()
    ]
    for batch in messages[:2], messages[2:]:
        write_input_file(tmp_path, "report_messages", batch)
        entries = stream_box_entries(spark, str(tmp_path), str(tmp_path / "work"))
    assert collect_sorted_rows(entries, "message_id", "box_id") == [
        (1, 1),
        (4, 1),
        (60, 1),
    ]


def test_baseline_is_hourly_mean_of_previous_three_days(spark, airports):
    # Day -4 is outside the lookback window; day 0 is the forecast date.
    departures_by_day = {-4: 50, -3: 6, -2: 12, -1: 18, 0: 5}
    times = [
        at(days=day, hours=8)
        for day, count in departures_by_day.items()
        for _ in range(count)
    ]
    history = frame(
        spark,
        "flight_history",
        [{"origin": "AAA", "event_time": time} for time in times],
    )
    forecast = forecast_traffic(history, airports, at().date())
    assert set(collect_sorted_rows(forecast, "code", "baseline")) == {
        ("AAA", 0.5),
        ("BBB", 0.0),
        ("CCC", 0.0),
    }
    assert collect_sorted_rows(forecast.filter("forecast > 0 OR departures > 0")) == [
        ("AAA", at(hours=8), 5, 0.5, 12.0)
    ]
