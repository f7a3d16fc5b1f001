"""Test that shared flight IDs are detected exactly without aggregating every flight minute. Reports are synthetic."""

from __future__ import annotations

import pytest

from skyledger.operators import quality
from tests.building import at, frame, collect_sorted_rows
from tests.comparing import measure_max_output_rows


def report(
    flight_id: str | None, minutes: float, icao24: str | None, *route: str | None
) -> dict:
    endpoints = dict(zip(("origin", "destination"), route))
    return {
        "flight_id": flight_id,
        "event_time": at(minutes=minutes),
        "icao24": icao24,
        **endpoints,
    }


def test_hours_without_overlap_are_not_grouped_by_minute(spark, monkeypatch):
    # Two ICAO addresses alternate under each flight ID and overlap in only one minute of one flight.
    reports = [
        report(f"AI{i}", minute, "ab"[minute % 2], "AAA", "BBB")
        for i in range(20)
        for minute in range(120)
    ]
    monkeypatch.setattr(quality, "stage", lambda df, purpose: df)
    shared_ids_df = quality.find_shared_flight_ids(
        frame(spark, "flight_history", [*reports, report("AI7", 61.5, "a")])
    )
    assert collect_sorted_rows(shared_ids_df) == [
        ("AI7", 1, at(minutes=61), at(minutes=61), 2, 1)
    ]
    assert measure_max_output_rows(shared_ids_df, "Aggregate") < len(reports) / 10


@pytest.mark.usefixtures("at_scale")
def test_counts_are_exact_at_hour_boundaries_and_for_skewed_id(spark):
    pre_epoch_minute = -60 * 24 * 365 * 60 - 1
    reports = [
        *(
            report("AI1", minute, icao24)
            for minute in (pre_epoch_minute, 0, 31, 32, 59.9, 60)
            for icao24 in "aab"
        ),
        *(
            report("AI2", 5, "a", *route)
            for route in [("A", "BC"), ("AB", "C"), ("A", ""), (None, "C")]
        ),
        *(
            report("AI3", minute, icao24)
            for minute, icao24 in [(59.9, "a"), (60, "b"), (60, ""), (60, None)]
        ),
        *(report("", 7, f"a{i}", "A", "B") for i in range(300)),
        *(report(None, 7, icao24) for icao24 in "ab"),
    ]
    assert collect_sorted_rows(
        quality.find_shared_flight_ids(frame(spark, "flight_history", reports))
    ) == [
        ("", 1, at(minutes=7), at(minutes=7), 300, 1),
        ("AI1", 6, at(minutes=pre_epoch_minute), at(minutes=60), 2, 0),
        ("AI2", 1, at(minutes=5), at(minutes=5), 1, 2),
    ]
