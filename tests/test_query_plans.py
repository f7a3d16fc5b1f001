"""Test that physical plans retain the optimisations that keep jobs efficient on large inputs."""

from __future__ import annotations

import re

import pytest

from tests.comparing import JOBS, get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (?:hash|range|RoundRobin|Single)", plan))


def get_scanned_columns(plan: str, table_name: str) -> set[str]:
    (scan,) = {
        line for line in plan.splitlines() if "FileScan" in line and table_name in line
    }
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: struct")[2]))


@pytest.mark.parametrize(
    "name", ["decode_reports", "rejected_reports", "explode_states", "feed_poll_health"]
)
def test_json_is_parsed_once(spark, small_dir, name):
    assert get_physical_plan(JOBS[name](spark, small_dir)).count("from_json(") == 1


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("decode_reports", 0),
        ("merge_feeds", 0),
        ("nearest_airport", 0),
        ("route_positions", 0),
        ("arrival_estimates", 1),
        ("box_visits", 1),
        ("phase_segments", 1),
        ("position_jumps", 1),
        ("route_deviation", 1),
        ("smooth_tracks", 1),
    ],
)
def test_shuffle_count_is_within_limit(spark, small_dir, name, most):
    assert count_shuffles(get_physical_plan(JOBS[name](spark, small_dir))) <= most


def test_encounters_shuffle_coordinates_and_compute_vectors_after_join(
    spark, small_dir, at_scale
):
    post_join_plan, _, pre_join_plan = get_physical_plan(
        JOBS["close_encounters"](spark, small_dir)
    ).partition("SortMergeJoin")
    assert (
        "SIN(RADIANS(" in post_join_plan
        and "Exchange" in pre_join_plan
        and "SIN(RADIANS(" not in pre_join_plan
    )


def test_latest_positions_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(JOBS["latest_positions"](spark, small_dir)),
    )


def test_bounding_box_filter_is_pushed_down_to_scan(spark, small_dir):
    pushed_filters = get_physical_plan(
        JOBS["reports_within_box"](spark, small_dir)
    ).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(latitude,6" in pushed_filters
        and "LessThanOrEqual(longitude,98" in pushed_filters
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("busiest_origins", {"event_time", "origin"}),
        ("position_jumps", {"id", "flight_id", "event_time", "latitude", "longitude"}),
        (
            "frozen_positions",
            {"id", "icao24", "event_time", "latitude", "longitude", "speed_kmh"},
        ),
        ("nearest_airport", {"id", "latitude", "longitude"}),
    ],
)
def test_scan_prunes_unused_columns(spark, small_dir, name, columns):
    assert (
        get_scanned_columns(
            get_physical_plan(JOBS[name](spark, small_dir)), "flight_history"
        )
        == columns
    )
