"""Tests for parsing feed snapshots into reports. The snapshots are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import json

from skyledger.functions.reports import BoundingBox
from skyledger.operators.live_feed import extract_live_reports, compute_poll_health
from tests.building import at, frame, collect_sorted_rows

STATE_VECTORS = [
    [
        "800abc",
        "AIC101  ",
        "Veldoria",
        0,
        0,
        77.12341,
        28.56785,
        10000,
        False,
        250,
        359.6,
    ],
    ["800abd", None, "Veldoria", 0, 0, 72.8, 19.1, None, True, None, None],
    ["800abe", "        ", "Veldoria", 0, 0, 68, 6, -30.48, False, 1.25, 2.5],
    [None, "", "Veldoria", 0, 0, 98, 37, 1e12, False, 3.75, 3.5],
    ["800abf", "NOWHERE", "Veldoria", 0, 0, "80", 20, 100, False, 1, 1],
    ["800ac0", "OUTSIDE", "Drevnor", 0, 0, 67.99999, 20, 100, False, 1, 1],
    ["800ac1", "SHORT"],
    None,
]
RESPONSE_BODY = json.dumps({"states": STATE_VECTORS})


def make_snapshots_df(spark, *responses: tuple[int | None, str | None]):
    polls = [
        {"observed_at": at(), "http_status": status, "body": body}
        for status, body in responses
    ]
    return frame(spark, "feed_snapshots", polls)


def test_parses_state_vectors_into_reports(spark):
    reports_df = extract_live_reports(make_snapshots_df(spark, (200, RESPONSE_BODY)))
    assert collect_sorted_rows(
        reports_df,
        "flight_id",
        "latitude",
        "longitude",
        "altitude_ft",
        "speed_kmh",
        "heading_deg",
    ) == [
        ("", 6.0, 68.0, -100, 4, 2),
        ("800abd", 19.1, 72.8, 0, 0, 0),
        ("AIC101", 28.5678, 77.1234, 32808, 900, 360),
        ("UNKNOWN", 37.0, 98.0, None, 14, 4),
    ]
    assert set(collect_sorted_rows(reports_df, "source", "status", "event_time")) == {
        ("opensky", "en_route", at())
    }


def test_custom_bounding_box_can_cross_the_antimeridian(spark):
    reports_df = extract_live_reports(
        make_snapshots_df(spark, (200, RESPONSE_BODY)),
        BoundingBox(lat_min=10, lon_min=170, lat_max=30, lon_max=70),
    )
    assert collect_sorted_rows(reports_df, "flight_id") == [("OUTSIDE",)]


def test_poll_health_counts_every_poll_and_state_vector(spark):
    failed = [(503, RESPONSE_BODY), (None, None)]
    malformed = [(200, RESPONSE_BODY[:-1]), (200, "<html>"), (200, None)]
    empty = [
        (200, "{}"),
        (200, '{"states": null}'),
        (200, '{"states": []}'),
        (200, '{"states": {"a": [1]}}'),
    ]
    assert extract_live_reports(
        make_snapshots_df(spark, *failed, *malformed, *empty)
    ).isEmpty()
    (health,) = (
        compute_poll_health(
            make_snapshots_df(spark, (200, RESPONSE_BODY), *failed, *malformed, *empty)
        )
        .drop("window_start")
        .collect()
    )
    expected_poll_counts = {
        "polls": 10,
        "failed": 2,
        "unreadable": 3,
        "without_states": 4,
    }
    assert health.asDict() == {
        **expected_poll_counts,
        "vectors": 8,
        "no_position": 3,
        "kept": 4,
        "outside_box": 1,
    }
